"""Check queries on external TFRecord files against a sequential parser and the protobuf library."""

import math
from collections import Counter, defaultdict

import pytest

from clickmill.presets import DISPLAY_ADS_SPEC
from clickmill.queries import files
from tests.brute_force import decode_example, parse_record_file
from tests.comparison import assert_same_rows

DEFAULTS = (
    {"label": ("int64", [0])}
    | dict.fromkeys(DISPLAY_ADS_SPEC.numbers, ("float", [0.0]))
    | dict.fromkeys(DISPLAY_ADS_SPEC.categories, ("bytes", [b""]))
)


def iter_examples(record_files):
    for file in record_files:
        for record_no, payload in enumerate(parse_record_file(file["content"])[0], 1):
            if (example := decode_example(payload)) is not None:
                yield file["path"], record_no, example


def apply_record_schema(example):
    """Return the example's values conformed to the schema, or None if the record is invalid."""
    row = []
    for name, default in DEFAULTS.items():
        kind, values = example.get(name, default)
        if kind != default[0] or len(values) != 1:
            return None
        if kind != "bytes":
            row.append(0.0 if math.isnan(values[0]) else values[0])
            continue
        try:
            row.append(values[0].decode())
        except UnicodeDecodeError:
            return None
    return row


@pytest.mark.parametrize("query", [files.audit_record_files])
def test_audit_stops_at_first_corrupt_record_in_each_file(rows, read):
    expected = []
    for file in read("record_files"):
        payloads, status = parse_record_file(file["content"])
        valid_bytes = sum(16 + len(payload) for payload in payloads)
        expected.append(
            (file["path"], status, len(payloads), valid_bytes, len(file["content"]))
        )
    assert_same_rows([row.values() for row in rows], expected)


@pytest.mark.parametrize("query", [files.scan_records])
def test_scan_preserves_record_numbers_and_applies_defaults(rows, read):
    records = (
        (path, record_no, apply_record_schema(example))
        for path, record_no, example in iter_examples(read("record_files"))
    )
    expected = [
        (path, record_no, *values) for path, record_no, values in records if values
    ]
    assert_same_rows([row.values() for row in rows], expected)


@pytest.mark.parametrize("query", [files.infer_record_schema])
def test_inferred_schema_counts_types_missing_features_and_nans(rows, read):
    examples = [example for _, _, example in iter_examples(read("record_files"))]
    feature_counts = Counter(name for example in examples for name in example)
    values_by_feature = defaultdict(list)
    for example in examples:
        for name, (kind, values) in example.items():
            values_by_feature[name, kind].append(values)
    expected = []
    for (name, kind), value_lists in values_by_feature.items():
        nan_count = sum(
            kind == "float" and any(map(math.isnan, values)) for values in value_lists
        )
        lengths = [len(values) for values in value_lists]
        missing_count = len(examples) - feature_counts[name]
        expected.append(
            (
                name,
                kind,
                len(value_lists),
                missing_count,
                nan_count,
                min(lengths),
                max(lengths),
            )
        )
    assert_same_rows([row.values() for row in rows], expected)
