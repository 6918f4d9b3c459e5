import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import texts
from clickmill.llm.texts import (
    Words,
    as_bytes,
    character_offsets,
    iter_text_slices,
    with_analysis,
)
from tests.comparison import get_physical_plan
from tests.llm.corpora import words_of


@settings(deadline=None)
@given(st.lists(st.text("aB é\n\v\x00😀 ", max_size=8), max_size=6))
def test_words_and_offsets_match_regex_tokenization(values):
    words = Words.of(pa.array(["skipped", *values], pa.string())[1:])
    assert [word.decode() for word in as_bytes(words.lowered)] == sum(
        map(words_of, values), []
    )
    for i, value in enumerate(values):
        offsets = character_offsets(value.encode(), words.starts[words.owners() == i])
        assert offsets.tolist() == [
            match.start() for match in re.finditer(r"[^ \n\v]+", value)
        ]


def test_slices_are_size_bounded_without_splitting_long_texts(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 10)
    values = [b"", b"abcdef", b"ghijkl", b"x" * 50, b"", b"y"]
    slices = [
        as_bytes(text_slice)
        for text_slice in iter_text_slices(
            [pa.array(values), pa.array([], pa.binary())]
        )
    ]
    assert slices == [values[:3], values[3:4], values[4:]]


def test_filter_on_analysis_columns_does_not_reevaluate_udf(documents):
    def analyze_lengths(values):
        lengths = np.array([len(value) for value in as_bytes(values)])
        return lengths, lengths % 2 == 1

    analyzed_df = with_analysis(
        documents([None, "éa"]),
        "text",
        "n bigint, odd boolean",
        lambda: analyze_lengths,
    )
    filtered_df = analyzed_df.filter("odd AND n > 0")
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.collect() == [(1, "éa", 3, True)]
