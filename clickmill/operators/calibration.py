"""Isotonic calibration: fit the non-decreasing function of a score that is closest to the labels.

Adjacent scores whose click rates do not increase share one value in the optimal fit, regardless of
pooling order. Pool adjacent violators (PAV) can therefore run on each slice of the sort order, then
on groups of slices, and still give an exact result. Tasks emit only pools. Their rates are distinct
fractions, so n rows yield at most about n ** (2/3) pools, or about n ** (1/3) with noisy labels.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickmill.functions.losses import is_binary, is_probability
from clickmill.functions.sql import named_expressions, with_expressions
from clickmill.operators.joins import attach
from clickmill.operators.ordering import SLICE, slice_bits, with_slices
from clickmill.sources.workspace import materialize

# Each merge combines the pools of 2 ** MERGE_BITS adjacent slices in one task.
MERGE_BITS = 5


def fit_calibration(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit each group's step function as ``(by..., from_score, row_count, clicks, calibrated)``.

    Only rows with a ``label`` of 0 or 1 and a ``score`` in [0, 1] are used. Equal scores are
    aggregated before the shuffle, so ties do not cause skew.
    """
    valid_df = scored_df.filter(f"{is_binary('label')} AND {is_probability('score')}")
    valid_df = valid_df.select(
        *by, "label", *named_expressions(from_score="double(score)")
    )
    row_count = valid_df.count()
    pools_df = (
        with_slices(valid_df, by, ["from_score"], row_count)
        .groupBy(*by, SLICE, "from_score")
        .agg(*named_expressions(row_count="count(*)", clicks="count_if(label = 1)"))
    )
    for _ in range(
        0, slice_bits(scored_df.sparkSession, row_count) + MERGE_BITS, MERGE_BITS
    ):
        merged_df = pools_df.groupBy(*by, SLICE).applyInArrow(
            _pool_adjacent_violators, pools_df.schema
        )
        pools_df = with_expressions(
            merged_df, {SLICE: f"shiftright({SLICE}, {MERGE_BITS})"}
        )
    return with_expressions(pools_df.drop(SLICE), calibrated="clicks / row_count")


def with_calibrated_score(
    rows: DataFrame, steps: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``calibrated``: the value of the last step that starts at or below the row's ``score``.

    Scores below all steps use the first step. The value is null if the score is not in [0, 1], or
    if the row's group has no steps or a null in its key. Steps are found by binary search, and rows
    are not shuffled as long as the steps are small enough to broadcast.
    """
    sorted_steps_sql = "sort_array(collect_list(struct(from_score, calibrated)))"
    curves_df = steps.groupBy(*by).agg(*named_expressions(_steps=sorted_steps_sql))
    curves_df = materialize(curves_df, "calibration")
    max_steps = curves_df.selectExpr("max(size(_steps))").first()[0] or 0
    # Without grouping columns there is exactly one curve.
    df = (
        attach(rows, curves_df, by)
        if by
        else rows.withColumn("_steps", curves_df.scalar())
    )
    df = with_expressions(df, _step="0")
    for stride in (2**bit for bit in reversed(range(max_steps.bit_length()))):
        can_advance = f"score >= get(_steps, _step + {stride}).from_score"
        df = with_expressions(df, _step=f"_step + if({can_advance}, {stride}, 0)")
    calibrated_sql = (
        f"if({is_probability('score')}, get(_steps, _step).calibrated, NULL)"
    )
    return with_expressions(df, calibrated=calibrated_sql).drop("_steps", "_step")


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent pools until their click rates are strictly increasing."""
    pools = pools.sort_by("from_score")
    cum_rows, cum_clicks = (
        np.cumulative_sum(pools[name].to_numpy(), include_initial=True)
        for name in ("row_count", "clicks")
    )
    vertices = _lower_hull(cum_rows, cum_clicks)
    merged = pools.drop_columns(["row_count", "clicks"]).take(vertices[:-1])
    merged = merged.append_column("row_count", pa.array(np.diff(cum_rows[vertices])))
    return merged.append_column("clicks", pa.array(np.diff(cum_clicks[vertices])))


def _lower_hull(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the vertex indices of the lower convex hull of points with increasing ``x``.

    Vectorized passes prune nearly all points; a stack-based scan then finishes in linear time.
    """

    def slope(start, end):
        return (y[end] - y[start]) / (x[end] - x[start])

    indices, prev_count = np.arange(len(x)), np.inf
    while len(indices) < 0.9 * prev_count:
        is_convex = np.diff(slope(indices[:-1], indices[1:])) > 0
        indices, prev_count = indices[np.r_[True, is_convex, True]], len(indices)
    vertices = []
    for index in indices.tolist():
        while len(vertices) > 1 and slope(*vertices[-2:]) >= slope(vertices[-1], index):
            vertices.pop()
        vertices.append(index)
    return np.array(vertices)
