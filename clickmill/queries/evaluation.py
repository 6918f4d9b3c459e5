"""Queries that compute evaluation metrics for logged scores and training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import metrics
from clickmill.plans.calibrate import apply_calibration, store_calibration
from clickmill.plans.history_report import best_metrics_by_run, learning_curves
from clickmill.queries.shared import CLASS_WEIGHTS, KEY, LABEL, new_store, train_log
from clickmill.sources.store import Overwrite
from clickmill.sources.tables import read_table

RUN_AND_FOLD = ("run_name", "fold")

_CLIPPED = "least(greatest(score, 1e-7), 1 - 1e-7)"
ROW_LOSS = f"-ln(if(label = 1, {_CLIPPED}, 1 - {_CLIPPED}))"
_VALIDATED_SCORES = """(
    SELECT run_name, fold, score,
           if(label IN (0, 1) AND score BETWEEN 0 AND 1, label, NULL) AS label
    FROM holdout_scores)"""


def threshold_auc_subquery(scores_table: str, by: str) -> str:
    """Build a DuckDB subquery for each group's upper, trapezoidal and lower AUC on a threshold grid."""
    return f"""(
    WITH rates AS (
        SELECT {by}, i, avg((score > t)::INT) FILTER (label = 1) AS tpr,
               avg((score > t)::INT) FILTER (label = 0) AS fpr
        FROM (SELECT *, CASE i WHEN 0 THEN -1e-7 WHEN thresholds - 1 THEN 1 + 1e-7
                            ELSE i / (thresholds - 1) END AS t
              FROM (SELECT *, unnest(range(thresholds)) AS i FROM {scores_table}))
        GROUP BY ALL
    ), strips AS (
        SELECT *, fpr - lead(fpr) OVER w AS fall, lead(tpr) OVER w AS next_tpr FROM rates
        WINDOW w AS (PARTITION BY {by} ORDER BY i)
    )
    SELECT {by}, sum(fall * tpr) AS auc_upper, sum(fall * (tpr + next_tpr) / 2) AS auc_trapezoid,
           sum(fall * next_tpr) AS auc_lower
    FROM strips GROUP BY ALL)"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted and class-weighted log loss for each run and fold."""
    scores = read_table(spark, data_dir, "holdout_scores")
    losses = metrics.log_loss(scores, RUN_AND_FOLD, CLASS_WEIGHTS)
    return losses.select(
        *RUN_AND_FOLD, "row_count", "skipped", "log_loss", "weighted_loss"
    )


LOG_LOSS_SQL = f"""
SELECT run_name, fold, count(label) AS row_count, count(*) - count(label) AS skipped,
       avg({ROW_LOSS}) FILTER (label IS NOT NULL) AS log_loss,
       avg({ROW_LOSS} * (0.25 + 0.5 * label)) AS weighted_loss
FROM {_VALIDATED_SCORES} GROUP BY ALL"""


def threshold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC for each run and fold on grids of 5, 10 and 200 thresholds."""
    scores = read_table(spark, data_dir, "holdout_scores")
    scores_per_grid = scores.selectExpr("*", "explode(array(5, 10, 200)) AS thresholds")
    group_columns = [*RUN_AND_FOLD, "thresholds"]
    auc_metrics = metrics.evaluate(
        scores_per_grid, group_columns, thresholds="thresholds"
    )
    return auc_metrics.select(*group_columns, "auc_upper", "auc_trapezoid", "auc_lower")


_SCORES_PER_GRID = (
    f"(SELECT *, unnest([5, 10, 200]) AS thresholds FROM {_VALIDATED_SCORES})"
)

THRESHOLD_AUC_SQL = f"SELECT * FROM {threshold_auc_subquery(_SCORES_PER_GRID, 'run_name, fold, thresholds')}"


def exact_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run and fold."""
    return metrics.exact_auc(
        read_table(spark, data_dir, "holdout_scores"), RUN_AND_FOLD
    )


EXACT_AUC_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_name, fold, label IS NULL ORDER BY score)
              + (count(*) OVER (PARTITION BY run_name, fold, label IS NULL, score) - 1) / 2 AS place
    FROM {_VALIDATED_SCORES}
)
SELECT run_name, fold, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (avg(place) FILTER (label = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM ranked GROUP BY run_name, fold"""


def evaluate_chunks(
    spark: SparkSession,
    data_dir: str,
    chunk_size: int = 128,
    drop_remainder: bool = False,
) -> DataFrame:
    """Store the log loss and AUC of each fold's consecutive chunks, stopping at the first NaN."""
    scores = read_table(spark, data_dir, "holdout_scores")
    store = new_store(spark, "evaluation")
    chunk_metrics = metrics.evaluate_chunks(
        scores,
        RUN_AND_FOLD,
        "score_id",
        chunk_size,
        thresholds=5,
        drop_remainder=drop_remainder,
    )
    partition_expr = "concat_ws('.', sha2(run_name, 256), concat('fold', fold))"
    store.commit({"chunks": Overwrite(chunk_metrics, partition_expr)})
    return store.read("chunks")


CHUNK_METRICS_SQL = f"""
WITH chunked AS (
    SELECT *, 5 AS thresholds,
           (row_number() OVER (PARTITION BY run_name, fold ORDER BY score_id) - 1) // 128
               AS chunk_no
    FROM holdout_scores WHERE label IN (0, 1) AND score IS NOT NULL
), losses AS (
    SELECT run_name, fold, chunk_no, count(*) AS row_count, avg({ROW_LOSS}) AS log_loss,
           bool_and(score BETWEEN 0 AND 1) AS sound
    FROM chunked GROUP BY ALL
)
SELECT run_name, fold, chunk_no, row_count, log_loss, auc_upper
FROM losses
JOIN {threshold_auc_subquery("chunked", "run_name, fold, chunk_no")} USING (run_name, fold, chunk_no)
QUALIFY bool_and(sound) OVER (PARTITION BY run_name, fold ORDER BY chunk_no)"""


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean, min and max fold loss with a constant click-through rate baseline."""
    return metrics.compare_folds(
        read_table(spark, data_dir, "holdout_scores"), ["run_name"]
    )


RUN_COMPARISON_SQL = f"""
WITH usable AS (SELECT * FROM {_VALIDATED_SCORES} WHERE label IS NOT NULL),
constant AS (SELECT run_name, label, avg(label) OVER (PARTITION BY run_name) AS score FROM usable)
SELECT * FROM (
    SELECT run_name, count(*) AS folds, avg(log_loss) AS mean_loss, min(log_loss) AS min_loss,
           max(log_loss) AS max_loss
    FROM ({LOG_LOSS_SQL}) WHERE row_count > 0 GROUP BY run_name
)
JOIN (SELECT run_name, avg({ROW_LOSS}) AS pooled_loss FROM usable GROUP BY 1) USING (run_name)
JOIN (SELECT run_name, avg({ROW_LOSS}) AS baseline_loss FROM constant GROUP BY 1) USING (run_name)
"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each run's isotonic calibration and use it to convert scores to click probabilities."""
    scores = read_table(spark, data_dir, "holdout_scores")
    store = new_store(spark, "calibration")
    store_calibration(store, scores, ["run_name"])
    return apply_calibration(store, scores).select("score_id", "run_name", "calibrated")


def trivial_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of the always-click, never-click and random baselines."""
    return metrics.trivial_baselines(train_log(spark, data_dir), LABEL, KEY)


def history_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning curve for each past run and fold, with its best loss and AUC."""
    return learning_curves(read_table(spark, data_dir, "history_lines"))


LEARNING_CURVES_SQL = r"""
WITH files AS (
    SELECT path, split_part(path, '/', 1) AS run_name, split_part(path, '/', 2)[5:]::INT AS fold,
           split_part(path, '/', 4)[8:-5]::BIGINT AS file_no,
           max(try_cast(split_part(line, ',', 1) AS DOUBLE)) FILTER (line_no = 1) AS loss,
           max(try_cast(split_part(line, ',', 2) AS DOUBLE)) FILTER (line_no = 1) AS second
    FROM history_lines
    WHERE regexp_full_match(path, '[^/]+/fold[0-9]+/history/history[0-9]+\.csv') GROUP BY path
    QUALIFY row_number() OVER (PARTITION BY run_name, fold ORDER BY file_no, path) <= 51
)
SELECT run_name, fold, row_number() OVER (curve ORDER BY file_no, path)::INT AS point, file_no,
       loss, if(isfinite(second), second, NULL) AS auc, min(loss) OVER curve AS min_loss,
       max(auc) OVER curve AS max_auc
FROM files WHERE isfinite(loss) WINDOW curve AS (PARTITION BY run_name, fold)"""


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best loss and AUC across all folds of each past run."""
    return best_metrics_by_run(history_report_job(spark, data_dir))


BEST_METRICS_BY_RUN_SQL = f"""
SELECT run_name, count(DISTINCT fold) AS folds, count(*) AS points, min(loss) AS min_loss,
       max(auc) AS max_auc
FROM ({LEARNING_CURVES_SQL}) GROUP BY run_name"""
