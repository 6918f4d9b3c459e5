"""Test that each training query scores exactly the expected rows, including edge cases.

These tables are too small to learn from; ``test_learning`` uses tables with a learnable signal.
"""

import math
from collections import Counter

import numpy as np
import pytest

from clickmill.presets import DISPLAY_ADS_SPEC
from clickmill.queries import evaluation, training
from clickmill.queries.statements import RAW_LOG
from tests import brute_force


def assign_folds(log, folds=10, label="label"):
    """Return the labelled rows, each with the fold assigned to its shard."""
    shards = sorted({row["shard"] for row in log})
    labelled = (row for row in log if row[label] in (0, 1))
    return [row | {"fold": shards.index(row["shard"]) % folds} for row in labelled]


def assert_scored(rows, expected_rows):
    columns = [name for name in rows[0] if not name.endswith("score")]
    actual, expected = (
        sorted([row[c] for c in columns] for row in side)
        for side in (rows, expected_rows)
    )
    assert actual == expected
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert len({row["score"] for row in rows}) > 1


def assert_fold_report(rows, log, folds):
    sizes = Counter(row["fold"] for row in assign_folds(log, folds))
    shard_counts = Counter(
        i % folds for i, _ in enumerate({row["shard"] for row in log})
    )
    actual = {
        row["fold"]: (row["shards"], row["train_rows"], row["test_rows"])
        for row in rows
    }
    assert actual == {
        f: (shard_counts[f], sizes.total() - size, size) for f, size in sizes.items()
    }
    assert all(0 < row["log_loss"] < math.inf and 0 <= row["auc"] <= 1 for row in rows)


@pytest.mark.parametrize(
    "query", [training.cross_validate_job, training.logistic_baseline]
)
def test_cross_validation_scores_every_labelled_row(rows, read):
    assert_scored(rows, assign_folds(read("train_log")))


@pytest.mark.parametrize("query", [training.cross_validate_search_job])
def test_search_cross_validation_deduplicates_impressions_and_assigns_folds_by_day(
    rows, read
):
    impressions = {row["impression_id"]: row for row in read("search_log")}.values()
    labelled = (row for row in impressions if row["clicked"] in (0, 1))
    log = [row | {"shard": row["shown_at"].date()} for row in labelled]
    assert_scored(rows, assign_folds(log, label="clicked"))


@pytest.mark.parametrize(
    "query",
    [
        training.train_model,
        training.train_plain_model,
        training.resume_training,
        training.factorization_baseline,
        training.boosted_counts_baseline,
        training.boosted_hashed_baseline,
    ],
)
def test_single_model_scores_holdout_fold(rows, read):
    assert_scored(
        rows, [row for row in assign_folds(read("train_log")) if row["fold"] == 0]
    )


@pytest.mark.parametrize("query", [training.resume_training])
def test_resumed_training_matches_uninterrupted_run(rows):
    assert all(row["score"] == row["resumed_score"] for row in rows)


@pytest.mark.parametrize("query", [training.train_epochs_job])
def test_epochs_are_reshuffled_and_best_epoch_has_lowest_loss(rows, read):
    log = sorted(assign_folds(read("train_log")), key=lambda row: row["row_id"])
    train_ids = [row["row_id"] for row in log if row["fold"]]
    orders, losses = [list(range(len(train_ids)))], []
    for epoch in range(5):
        epoch_rows = [row for row in rows if row["epoch"] == epoch]
        positions = {
            row["row_id"]: row["place"] for row in epoch_rows if row["score"] is None
        }
        orders.append([positions[row_id] for row_id in train_ids])
        assert sorted(orders[-1]) == orders[0] and len(epoch_rows) == len(log)
        holdout = [
            {c: r[c] for c in ("row_id", "label", "score")}
            for r in epoch_rows
            if r["place"] is None
        ]
        assert_scored(holdout, [row for row in log if row["fold"] == 0])
        labels, scores = np.transpose([(row["label"], row["score"]) for row in holdout])
        losses.append(
            -np.where(labels, 0.75 * np.log(scores), 0.25 * np.log1p(-scores)).mean()
        )
    assert np.abs(np.corrcoef(orders) - np.eye(6)).max() <= 5 / math.sqrt(
        len(train_ids)
    )
    assert {row["best_epoch"] for row in rows} == {np.argmin(losses)}


@pytest.mark.parametrize("query", [training.update_model_job])
def test_each_batch_is_scored_by_model_trained_only_on_earlier_batches(rows, read):
    log = read("train_log")
    log = [
        row | {"delivery": row["fold"] // 4}
        for row in assign_folds(log, folds=len(log))
    ]
    expected, seen_tokens, trained_rows = [], set(), 0
    for batch_id in sorted({row["delivery"] for row in log}):
        batch = [row for row in log if row["delivery"] == batch_id]
        tokens = [
            {(f, row[f]) for f in DISPLAY_ADS_SPEC.categories if row[f] is not None}
            for row in batch
        ]
        for row, row_tokens in zip(batch, tokens) if trained_rows else ():
            counts = {
                "trained_rows": trained_rows,
                "unknown_fields": len(row_tokens - seen_tokens),
            }
            expected.append(row | counts)
        seen_tokens = seen_tokens.union(*tokens)
        trained_rows = trained_rows + len(batch)
    assert_scored(rows, expected)


@pytest.mark.parametrize("query", [evaluation.calibrate_scores])
def test_calibrates_each_run_with_isotonic_regression(rows, read):
    holdout = read("holdout_scores")
    valid_rows = [
        row for row in holdout if row["score"] is not None and 0 <= row["score"] <= 1
    ]
    expected = dict.fromkeys(row["score_id"] for row in holdout)
    for run in {row["run_name"] for row in valid_rows if row["label"] in (0, 1)}:
        run_rows = [row for row in valid_rows if row["run_name"] == run]
        labelled = [
            (row["label"], row["score"]) for row in run_rows if row["label"] in (0, 1)
        ]
        calibrator = brute_force.fit_isotonic_regression(*zip(*labelled))
        expected |= {row["score_id"]: calibrator(row["score"]) for row in run_rows}
    assert len(rows) == len(holdout)
    assert {row["score_id"]: row["calibrated"] for row in rows} == expected


@pytest.mark.parametrize("query", [training.export_predictions])
def test_exported_predictions_cover_test_log(rows, read):
    assert sorted(row["Id"] for row in rows) == sorted(
        row["row_id"] for row in read("test_log")
    )
    assert all(0 < row["Predicted"] < 1 for row in rows)


@pytest.mark.parametrize("query", [training.raw_to_model_job])
def test_pipeline_evaluates_both_folds_of_raw_logs(rows, duck):
    log = duck.sql(f"SELECT shard, label FROM {RAW_LOG}").to_arrow_table().to_pylist()
    assert_fold_report(rows, log, folds=2)


@pytest.mark.parametrize("query", [training.cross_validate])
def test_cross_validation_reports_every_fold(rows, read):
    assert_fold_report(rows, read("train_log"), folds=10)


@pytest.mark.parametrize("query", [training.training_history])
def test_training_history_records_each_full_batch_once(rows, read):
    assert sorted(row["step"] for row in rows) == list(range(1, len(rows) + 1))
    assert (
        sum(row["row_count"] for row in rows)
        == 5 * len(assign_folds(read("train_log"))) // 128 * 128
    )
    for row in rows:
        assert row["learning_rate"] == 0.001
        assert 0 < row["loss"] < math.inf and 0 <= row["auc"] <= 1


@pytest.mark.parametrize("query", [training.fit_linear_weights])
def test_linear_weights_minimize_logistic_objective(rows, read):
    log = assign_folds(read("train_log"))
    columns = {("bias", ""): np.ones(len(log))}
    counts = {("bias", ""): len(log)}
    for field in DISPLAY_ADS_SPEC.numbers:
        values = np.array([row[field] for row in log], float)
        non_null = values[~np.isnan(values)]
        stddev = non_null.std(ddof=1) if len(non_null) > 1 else 0
        scaled = (values - non_null.mean()) / stddev if stddev else np.zeros(len(log))
        columns[field, ""], counts[field, ""] = np.nan_to_num(scaled), len(non_null)
    for field in DISPLAY_ADS_SPEC.categories:
        tokens = np.array(
            ["__MISSING__" if r[field] is None else r[field] for r in log], object
        )
        for token, count in Counter(tokens).items():
            columns[field, token], counts[field, token] = tokens == token, count

    actual = {(row["field"], row["token"]): row for row in rows}
    assert len(actual) == len(rows)
    assert {key: row["row_count"] for key, row in actual.items()} == counts
    features = np.column_stack(list(columns.values()))
    labels = [row["label"] for row in log]
    objective, minimum = brute_force.build_logistic_objective(
        features, labels, (0.25, 0.75), 0.0001
    )
    assert (
        objective(np.array([actual[key]["weight"] for key in columns]))
        <= 1.001 * minimum
    )


@pytest.mark.parametrize("query", [training.boosted_baseline])
def test_boosted_baseline_evaluates_both_feature_sets_on_holdout_fold(rows, read):
    holdout_count = sum(row["fold"] == 0 for row in assign_folds(read("train_log")))
    row_counts = {row["features"]: row["row_count"] for row in rows}
    assert row_counts == {"numbers": holdout_count, "numbers_and_hashed": holdout_count}
    assert all(0 < row["log_loss"] < math.inf and 0 <= row["auc"] <= 1 for row in rows)


@pytest.mark.parametrize("query", [training.tune_boosted_trees])
def test_tree_hyperparameters_are_ranked_by_mean_loss(rows):
    ranked = sorted(rows, key=lambda row: row["loss_rank"])
    assert [row["loss_rank"] for row in ranked] == [1, 2, 3, 4, 5, 6]
    assert [row["mean_loss"] for row in ranked] == sorted(
        row["mean_loss"] for row in rows
    )
    assert all(
        0 < row["min_loss"] <= row["mean_loss"] <= row["max_loss"] for row in rows
    )


@pytest.mark.parametrize("query", [training.compare_numeric_binnings])
def test_binning_strategies_are_ranked_on_same_holdout_rows(rows, read):
    split_sizes = Counter(row["fold"] == 0 for row in assign_folds(read("train_log")))
    ranked = sorted(rows, key=lambda row: row["loss_rank"])
    assert {row["binning"] for row in rows} == {"log_square", "quantile", "skew_aware"}
    assert [row["log_loss"] for row in ranked] == sorted(
        row["log_loss"] for row in rows
    )
    assert {(r["train_rows"], r["test_rows"]) for r in rows} == {
        (split_sizes[False], split_sizes[True])
    }
