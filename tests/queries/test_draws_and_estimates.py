"""Property checks for queries with random or approximate results, or a data-dependent schema."""

import bisect
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickmill.presets import DISPLAY_ADS_SPEC
from clickmill.queries import cleaning, encoding, evaluation, profiling, splitting
from clickmill.spec import natural_sort
from tests import brute_force
from tests.comparison import assert_same_rows


def is_within_binomial_tolerance(count, trials, probability):
    return (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def get_sorted_row_keys(rows):
    return sorted((row["row_id"], row["shard"], str(row["label"])) for row in rows)


def present(rows, field):
    return [row[field] for row in rows if row[field] is not None]


def triage(rows):
    def get_null_action(field):
        null_percent = (
            math.floor((len(rows) - len(present(rows, field))) / len(rows) * 10000)
            / 100
        )
        return "drop" if null_percent > 70 else "flag" if null_percent > 40 else "fill"

    return {field: get_null_action(field) for field in DISPLAY_ADS_SPEC.fields}


def to_presence_flags(rows):
    flag_fields = [field for field, action in triage(rows).items() if action == "flag"]
    return [
        row | {field: str(int(row[field] is not None)) for field in flag_fields}
        for row in rows
    ]


def index_by_row_id(rows):
    return {row["row_id"]: row for row in rows}


@pytest.mark.parametrize("query", [cleaning.drop_sparse_columns])
def test_drops_columns_with_high_null_rate(result, read):
    log_rows = read("train_log")
    actions = triage(log_rows)
    assert result.schema.names == [
        name for name in log_rows[0] if actions.get(name) != "drop"
    ]
    assert len(result) == len(log_rows) and len(result.schema) < len(log_rows[0])


@pytest.mark.parametrize("query", [cleaning.presence_flags])
def test_converts_columns_with_moderate_null_rate_to_presence_flags(rows, read):
    assert (
        index_by_row_id(rows)
        == index_by_row_id(to_presence_flags(read("train_log")))
        != index_by_row_id(read("train_log"))
    )


@pytest.mark.parametrize("query", [splitting.balance_classes])
def test_balance_classes_keeps_positives_and_downsamples_negatives(rows, read):
    log_rows = read("train_log")
    counts_before, counts_after = (
        Counter(row["label"] for row in dataset) for dataset in (log_rows, rows)
    )
    assert len(index_by_row_id(rows)) == len(rows) and set(
        get_sorted_row_keys(rows)
    ) <= set(get_sorted_row_keys(log_rows))
    assert set(counts_after) == {0, 1} and counts_after[1] == counts_before[1]
    assert is_within_binomial_tolerance(
        counts_after[0], counts_before[0], counts_before[1] / counts_before[0]
    )


@pytest.mark.parametrize("query", [splitting.random_folds])
def test_random_folds_assigns_each_row_exactly_once(rows, read):
    assert get_sorted_row_keys(rows) == get_sorted_row_keys(read("train_log"))
    fold_sizes = Counter(row["fold"] for row in rows)
    assert set(fold_sizes) == set(range(1, 11))
    assert all(
        is_within_binomial_tolerance(size, len(rows), 0.1)
        for size in fold_sizes.values()
    )


@pytest.mark.parametrize("query", [splitting.shuffle_rows])
def test_epochs_are_uncorrelated_permutations(result, read):
    row_ids = sorted(index_by_row_id(read("train_log")))
    sorted_result = result.sort_by([("epoch", "ascending"), ("row_id", "ascending")])
    assert sorted_result["row_id"].to_pylist() == row_ids * 5
    positions = sorted_result["place"].to_numpy().reshape(5, -1)
    assert (np.sort(positions) == np.arange(len(row_ids))).all()
    correlations = np.corrcoef([*positions, np.arange(len(row_ids))]) - np.eye(6)
    assert np.abs(correlations).max() <= 5 / math.sqrt(len(row_ids))


@pytest.mark.parametrize("query", [evaluation.trivial_baselines])
def test_baseline_log_loss_equals_error_rate_times_clipped_loss(rows, read):
    labels = [row["label"] for row in read("train_log") if row["label"] in (0, 1)]
    (actual,), clipped_loss, positive_rate = (
        rows,
        -math.log(1e-15),
        statistics.fmean(labels),
    )
    assert actual["row_count"] == len(labels)
    assert actual["always_zero"] == pytest.approx(clipped_loss * positive_rate)
    assert actual["always_one"] == pytest.approx(clipped_loss * (1 - positive_rate))
    assert is_within_binomial_tolerance(
        actual["coin"] / clipped_loss * len(labels), len(labels), 0.5
    )


@pytest.mark.parametrize("query", [encoding.hash_features])
def test_hashed_slot_depends_only_on_field_and_token(rows, read):
    log_by_id = index_by_row_id(read("train_log"))
    slots = {}
    assert len(rows) == len(log_by_id)
    for row in rows:
        assert row["slots"] == sorted(
            {row[field] for field in DISPLAY_ADS_SPEC.categories} - {None}
        )
        for field in DISPLAY_ADS_SPEC.categories:
            token = log_by_id[row["row_id"]][field]
            assert (token is None) == (row[field] is None)
            assert slots.setdefault((field, token), row[field]) == row[field]
    tokens_per_slot = Counter(slot for slot in slots.values() if slot is not None)
    load_factor = tokens_per_slot.total() / 1000
    assert set(tokens_per_slot) <= set(range(1000))
    assert max(tokens_per_slot.values()) <= load_factor + 6 * math.sqrt(load_factor) + 3


@pytest.mark.parametrize("query", [profiling.approx_quartiles])
def test_approx_quartiles_are_within_rank_tolerance(rows, read):
    log_rows = read("train_log")
    assert len(rows) == 13 * (len({row["shard"] for row in log_rows}) + 1)
    for actual in rows:
        shard_rows = [
            row for row in log_rows if actual["shard"] in (None, row["shard"])
        ]
        values = sorted(present(shard_rows, actual["field"]))
        assert actual["present"] == len(values)
        for k in (1, 2, 3):
            value = actual[f"q{k}"]
            rank = math.ceil(k * len(values) / 4)
            if values:
                assert value in values
                assert (
                    bisect.bisect_left(values, value)
                    <= rank
                    <= bisect.bisect(values, value) + 1
                )
            else:
                assert value is None


@pytest.mark.parametrize("query", [profiling.approx_vocab_sizes])
def test_approx_vocab_sizes_are_within_tolerance(rows, read):
    log_rows = read("train_log")
    seen_by_field = defaultdict(set)
    assert len(rows) == 26 * len({row["shard"] for row in log_rows})
    for actual in sorted(rows, key=lambda row: row["shard"]):
        tokens = present(
            [row for row in log_rows if row["shard"] == actual["shard"]],
            actual["field"],
        )
        seen = seen_by_field[actual["field"]]
        seen.update(tokens)
        assert actual["present"] == len(tokens)
        assert actual["shard_tokens"] == pytest.approx(len(set(tokens)), rel=0.05)
        assert actual["cumulative_tokens"] == pytest.approx(len(seen), rel=0.05)


@pytest.mark.parametrize("query", [profiling.approx_frequent_tokens])
def test_approx_frequent_tokens_includes_heavy_hitters_and_excludes_rare_tokens(
    rows, read
):
    log_rows = read("train_log")
    for field in DISPLAY_ADS_SPEC.categories:
        counts = Counter(present(log_rows, field))
        rows_by_token, total = {
            row["token"]: row for row in rows if row["field"] == field
        }, counts.total()
        assert {
            token for token, count in counts.items() if count >= 0.01 * total
        } <= set(rows_by_token)
        for token, row in rows_by_token.items():
            assert row["present"] == total and counts[token] >= 0.008 * total
            assert abs(row["est_count"] - counts[token]) <= total / 1000


def fit_cleaner(values):
    q1, median, q3 = (
        brute_force.quantile(values, probability) for probability in (0.25, 0.5, 0.75)
    )
    mean = brute_force.round_to_two_decimals(statistics.mean(values))
    stddev = brute_force.round_to_two_decimals(statistics.stdev(values))

    def clean(value):
        value = median if value is None else max(value, 0)
        if not q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1):
            value = median
        return (value - mean) / stddev if stddev else 0.0

    return clean


@pytest.mark.parametrize("query", [encoding.clean_encode_job])
def test_cleans_and_encodes_each_field_of_sampled_rows(rows, read):
    actions = triage(read("train_log"))
    log_rows = to_presence_flags(read("train_log"))
    folds = {row["row_id"]: row["fold"] for row in rows}
    sampled_rows = [row for row in log_rows if row["row_id"] in folds]
    counts_before, counts_after = (
        Counter(row["label"] for row in dataset) for dataset in (log_rows, sampled_rows)
    )
    assert set(counts_after) == {0, 1} and counts_after[1] == counts_before[1]
    assert is_within_binomial_tolerance(
        counts_after[0], counts_before[0], counts_before[1] / counts_before[0]
    )
    assert set(folds.values()) == set(range(1, 11))

    numeric_fields = [
        field for field in DISPLAY_ADS_SPEC.numbers if actions[field] == "fill"
    ]
    categorical_fields = natural_sort(
        f for f, a in actions.items() if a != "drop" and f not in numeric_fields
    )
    entries, slot_offset = [], len(numeric_fields)
    for slot, field in enumerate(numeric_fields):
        clean = fit_cleaner(present(log_rows, field))
        entries += [(row, field, None, slot, clean(row[field])) for row in sampled_rows]
    for field in categorical_fields:
        tokens_by_label = (
            present([row for row in sampled_rows if row["label"] == y], field)
            for y in (0, 1)
        )
        modes = [
            [*brute_force.rank_tokens_by_frequency(tokens), "__MISSING__"][0]
            for tokens in tokens_by_label
        ]
        tokens = [
            modes[row["label"]] if row[field] is None else row[field]
            for row in sampled_rows
        ]
        vocab = brute_force.rank_tokens_by_frequency(tokens)
        entries += [
            (row, field, t, slot_offset + vocab.index(t), 1.0)
            for row, t in zip(sampled_rows, tokens)
        ]
        slot_offset += len(vocab)
    expected = [
        (r["row_id"], f, r["label"], folds[r["row_id"]], *rest)
        for r, f, *rest in entries
    ]
    assert_same_rows([row.values() for row in rows], expected)
