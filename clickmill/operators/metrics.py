"""Log loss and ROC AUC for DataFrames with ``label`` and ``score`` columns.

A row is valid if its label is 0 or 1 and its score lies in [0, 1]. Invalid rows are counted as
``skipped``, so that their group still appears in the output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from clickmill.functions.draws import DEFAULT_SEED, uniform
from clickmill.functions.losses import (
    class_weight,
    is_binary,
    is_probability,
    row_loss,
    threshold_band,
)
from clickmill.functions.sql import named_expressions, literal, quote, with_expressions
from clickmill.operators.ordering import SLICE, running_sums, with_slices
from clickmill.operators.splitting import filter_labelled

# Log loss of an incorrect prediction of exactly 0 or 1, after clipping by 1e-15.
MAX_LOG_LOSS = -math.log(1e-15)

_IS_VALID_ROW = f"({is_binary('label')} AND {is_probability('score')})"
_SUM_COLUMNS = (
    "positives",
    "negatives",
    "skipped",
    "score_sum",
    "loss_sum",
    "weighted_sum",
)


def log_loss(
    predictions: DataFrame,
    by: Sequence[str] = (),
    weights: tuple[float, float] = (1.0, 1.0),
) -> DataFrame:
    """Compute row_count, skipped, click_rate, mean_score, log_loss and weighted_loss per group.

    The weighted loss is divided by the number of rows, not by the sum of the weights.
    """
    return _with_means(_aggregate_sums(predictions, by, weights))


def evaluate(
    predictions: DataFrame,
    by: Sequence[str] = (),
    thresholds: int | str = 200,
    weights: tuple[float, float] = (1.0, 1.0),
) -> DataFrame:
    """Compute the :func:`log_loss` metrics and ROC AUC over evenly spaced thresholds in one pass.

    The exact AUC lies between ``auc_lower`` and ``auc_upper``, whose mean is ``auc_trapezoid``.
    ``thresholds`` is the number of thresholds, or the name of a grouping column that holds it.
    """
    binned_df = with_expressions(
        predictions,
        _band=f"if({_IS_VALID_ROW}, {threshold_band('score', thresholds)}, NULL)",
    )
    descending_window = Window.partitionBy(*by).orderBy(desc("_band"))
    bin_sums = _aggregate_sums(binned_df, [*by, "_band"], weights).withColumn(
        "_reached", F.sum("positives").over(descending_window)
    )
    pair_count = "(double(sum(positives)) * sum(negatives))"

    def build_auc_expr(tie_weight: float) -> str:
        true_positives = f"_reached - {literal(1 - tie_weight)} * positives"
        return f"try_divide(sum(negatives * ({true_positives})), {pair_count})"

    totals = bin_sums.groupBy(*by).agg(
        *named_expressions(
            auc_upper=build_auc_expr(1.0),
            auc_trapezoid=build_auc_expr(0.5),
            auc_lower=build_auc_expr(0.0),
        ),
        *named_expressions(
            {name: f"coalesce(sum({name}), 0)" for name in _SUM_COLUMNS}
        ),
    )
    return _with_means(totals)


def exact_auc(
    predictions: DataFrame, by: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    """Compute positives, negatives and the exact ROC ``auc`` per group, weighting ties by 0.5.

    Rows are pre-aggregated by score, so that ties cannot cause partition skew. Passing a known
    ``row_count`` avoids counting the rows.
    """
    masked_df = predictions.select(
        *by,
        *named_expressions(
            label=f"if({_IS_VALID_ROW}, label, NULL)",
            score=f"if({_IS_VALID_ROW}, score, NULL)",
        ),
    )
    counts_by_score = (
        with_slices(masked_df, by, ["score"], row_count)
        .groupBy(*by, SLICE, "score")
        .agg(
            *named_expressions(
                positives="count_if(label = 1)", negatives="count_if(label = 0)"
            )
        )
    )
    cumulative_df = running_sums(
        counts_by_score, by, ["score"], {"beaten": "negatives"}
    )
    u_statistic = "sum(positives * (beaten - negatives / 2))"
    return cumulative_df.groupBy(*by).agg(
        *named_expressions(
            positives="coalesce(sum(positives), 0)",
            negatives="coalesce(sum(negatives), 0)",
            auc=f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))",
        )
    )


def evaluate_chunks(
    predictions: DataFrame,
    by: Sequence[str],
    order_by: str,
    chunk_size: int,
    thresholds: int,
    drop_remainder: bool = False,
) -> DataFrame:
    """Compute log loss and upper-bound ROC AUC for consecutive chunks of each group.

    Only labelled, scored rows are used. The first chunk with a score that is NaN or outside [0, 1]
    is dropped, along with all later chunks in its group. A partial final chunk is kept unless
    ``drop_remainder`` is set.
    """
    df = (
        filter_labelled(predictions, "label")
        .filter("score IS NOT NULL")
        .select(*by, order_by, "label", "score")
    )
    sum_exprs = {"seen": "1", "faults": f"if({is_probability('score')}, 0, 1)"}
    cumulative_df = running_sums(
        with_slices(df, by, [quote(order_by)]), by, [quote(order_by)], sum_exprs
    )
    chunked_df = with_expressions(
        cumulative_df,
        chunk_no=f"(seen - 1) div {chunk_size}",
        score="if(faults = 0, score, NULL)",
    )
    chunk_metrics = evaluate(chunked_df, [*by, "chunk_no"], thresholds).filter(
        "skipped = 0"
    )
    if drop_remainder:
        chunk_metrics = chunk_metrics.filter(f"row_count = {chunk_size}")
    return chunk_metrics.select(*by, "chunk_no", "row_count", "log_loss", "auc_upper")


def compare_folds(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean, min, max and pooled loss across folds, and the best constant baseline loss."""
    fold_metrics = log_loss(predictions, [*by, "fold"]).filter("row_count > 0")
    summary_df = fold_metrics.groupBy(*by).agg(
        *named_expressions(
            folds="count(*)",
            mean_loss="avg(log_loss)",
            min_loss="min(log_loss)",
            max_loss="max(log_loss)",
            pooled_loss="sum(log_loss * row_count) / sum(row_count)",
            click_rate="sum(click_rate * row_count) / sum(row_count)",
        )
    )
    baseline_loss = row_loss("click_rate", "click_rate")
    return with_expressions(summary_df, baseline_loss=baseline_loss).drop("click_rate")


def trivial_baselines(
    df: DataFrame, label: str, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the log loss of always predicting 1, always predicting 0, and guessing at random."""
    random_prediction = f"int({uniform('coin', seed, key)} * 2)"
    baselines = {"always_one": "1", "always_zero": "0", "coin": random_prediction}
    losses = {
        name: f"avg(int({quote(label)} != {prediction})) * {literal(MAX_LOG_LOSS)}"
        for name, prediction in baselines.items()
    }
    return filter_labelled(df, label).agg(
        *named_expressions(row_count="count(*)", **losses)
    )


def _aggregate_sums(
    predictions: DataFrame, by: Sequence[str], weights: tuple[float, float]
) -> DataFrame:
    df = with_expressions(predictions, label=f"if({_IS_VALID_ROW}, label, NULL)")
    df = with_expressions(df, _loss=row_loss("label", "score"))
    return df.groupBy(*by).agg(
        *named_expressions(
            positives="count_if(label = 1)",
            negatives="count_if(label = 0)",
            skipped="count_if(label IS NULL)",
            score_sum="sum(if(label IS NULL, NULL, score))",
            loss_sum="sum(_loss)",
            weighted_sum=f"sum(_loss * {class_weight('label', weights)})",
        )
    )


def _with_means(sums: DataFrame) -> DataFrame:
    return with_expressions(
        with_expressions(sums, row_count="positives + negatives"),
        click_rate="try_divide(positives, row_count)",
        mean_score="try_divide(score_sum, row_count)",
        log_loss="try_divide(loss_sum, row_count)",
        weighted_loss="try_divide(weighted_sum, row_count)",
    ).drop("positives", "negatives", "score_sum", "loss_sum", "weighted_sum")
