"""Distributed row numbers and running sums that avoid shuffling a whole group to one task.

Rows are range-partitioned by sort key into *slices*. A prefix sum over the per-slice totals gives
each slice an offset, and every slice then computes its own running sum starting from that offset.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, from_json, lit, sort_array, to_json
from pyspark.sql.types import ArrayType

from clickmill.functions.sql import named_expressions, quote, with_expressions

SLICE = "_slice"
ROWS_PER_SLICE = 1_000_000
# Slices are hash-partitioned across tasks, so several per core are needed to balance the load.
SLICES_PER_CORE = 4
# The slice count is capped at 2 ** MAX_SLICE_BITS; larger inputs get larger slices.
MAX_SLICE_BITS = 15
SAMPLES_PER_SLICE = 24


def slice_bits(spark: SparkSession, row_count: int) -> int:
    """Return log2 of a slice count that keeps slices small and uses all cores."""
    num_cores = spark.sparkContext.defaultParallelism
    num_slices = max(SLICES_PER_CORE * num_cores, row_count / ROWS_PER_SLICE)
    return min(math.ceil(math.log2(num_slices)), MAX_SLICE_BITS)


def with_slices(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add a slice ID that is non-decreasing in ``by`` and then the SQL expressions ``order_by``.

    The range boundaries come from a bounded sample and are embedded in the plan as literals, so a
    recomputed row is always assigned to the same slice. A large group spans many slices. Passing a
    known ``row_count`` avoids counting the rows.
    """
    row_count = df.count() if row_count is None else row_count
    num_bits = slice_bits(df.sparkSession, row_count)
    sort_exprs = [*map(quote, by), *order_by]
    sort_key = F.expr(
        f"struct({', '.join(f'{expr} AS k{i}' for i, expr in enumerate(sort_exprs))})"
    )
    keys_df = df.select(sort_key.alias("key"))
    sample_size = SAMPLES_PER_SLICE * 2**num_bits
    sample_df = (
        keys_df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
        .orderBy("key")
        .limit(2 * sample_size)
    )
    sample = [key_json for (key_json,) in sample_df.select(to_json("key")).collect()]
    boundaries = [
        sample[i * len(sample) >> num_bits] for i in range(1, 2**num_bits) if sample
    ]
    boundary_array = from_json(
        lit(f"[{','.join(boundaries)}]"), ArrayType(keys_df.schema[0].dataType)
    )
    sorted_boundaries = sort_array(boundary_array)

    sliced_df = df.withColumns(
        {"_key": sort_key, "_boundaries": sorted_boundaries, SLICE: lit(0)}
    )
    for stride in (2**bit for bit in reversed(range(num_bits))):
        in_upper_half = f"_key >= get(_boundaries, {SLICE} + {stride - 1})"
        sliced_df = with_expressions(
            sliced_df, {SLICE: f"{SLICE} + if({in_upper_half}, {stride}, 0)"}
        )
    return sliced_df.drop("_key", "_boundaries")


def running_sums(
    sliced_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Compute per-group running sums of integer expressions over rows that have a slice ID.

    For each entry in ``sum_exprs``, column ``<name>`` holds the sum up to and including the current
    row, and ``<name>_total`` holds the group total.
    """
    df = with_expressions(
        sliced_df, {name: f"bigint({sql})" for name, sql in sum_exprs.items()}
    )
    slice_totals = df.groupBy(*by, SLICE).agg(
        *named_expressions({n: f"sum({n})" for n in sum_exprs})
    )
    # This window has only one row per slice, so it stays small even without grouping columns.
    slice_window = Window.partitionBy(*by).orderBy(SLICE)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = slice_totals.select(
        *by,
        SLICE,
        lit(True).alias("_carried"),
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_exprs),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_exprs),
    )

    # Insert each slice's offset as the first row of its window to avoid a join.
    cumulative_window = (
        Window.partitionBy(*by, SLICE)
        .orderBy(desc_nulls_last("_carried"), *map(F.expr, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {name: F.sum(name).over(cumulative_window) for name in sum_exprs}
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(cumulative_window)
        for name in sum_exprs
    }
    return (
        df.unionByName(slice_offsets, allowMissingColumns=True)
        .withColumns({**sums, **totals})
        .filter("_carried IS NULL")
        .drop(SLICE, "_carried")
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a zero-based row number per group, ascending by the SQL expressions ``order_by``.

    Unless ``df`` already has slice IDs, its sort keys are scanned several times, so it should
    be materialized or cheap to compute.
    """
    sliced_df = df if SLICE in df.columns else with_slices(df, by, order_by)
    ranked_df = running_sums(sliced_df, by, order_by, {"_rank": "1"})
    return ranked_df.withColumn(name, F.expr("_rank - 1")).drop("_rank", "_rank_total")


def top_n_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest keys; a per-partition top-N avoids a global sort."""
    return df.orderBy(key).limit(n)
