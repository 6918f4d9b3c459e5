"""Approximate profiling with fixed-size mergeable sketches, for logs too large to rank exactly.

Sketches are merged in two stages so that no single task receives a sketch from every scan task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, spark_partition_id

from clickmill.functions.sql import array_of, named_expressions, literal, quote
from clickmill.operators.counting import common_type, field_name

MERGE_GROUPS = 256
# Maximum KLL sketch size: exact up to 65,535 values, with rank error within 0.005% beyond that.
QUANTILE_SKETCH_SIZE = 65_535
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
FREQUENT_ITEMS_ERROR = 3.5


def approximate_quartiles(
    df: DataFrame, fields: Sequence[str], shard: str = "shard"
) -> DataFrame:
    """Return ``(shard, field, present, q1, q2, q3)`` per shard and overall (null shard)."""

    def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
        return sketches.groupBy(*keys, "field").agg(
            *named_expressions(
                present="sum(present)", sketch="kll_merge_agg_double(sketch)"
            )
        )

    sketch_template = f"kll_sketch_agg_double(double({{x}}), {QUANTILE_SKETCH_SIZE})"
    per_shard = merge_sketches(
        _build_partial_sketches(df, fields, sketch_template, [shard]), shard
    )
    bucketed = per_shard.withColumn("_group", pmod(F.hash(shard), lit(MERGE_GROUPS)))
    overall = merge_sketches(merge_sketches(bucketed, "_group"))
    dtype = common_type(df, fields)
    quantile_expr = "kll_sketch_get_quantile_double(sketch, array(.25D, .5D, .75D))"
    quartiles = f"if(present > 0, {quantile_expr}, NULL)"
    return (
        per_shard.unionByName(overall, allowMissingColumns=True)
        .selectExpr(
            quote(shard),
            "field",
            "present",
            f"cast({quartiles} AS array<{dtype}>) AS q",
        )
        .select(
            shard,
            "field",
            "present",
            *named_expressions(q1="q[0]", q2="q[1]", q3="q[2]"),
        )
    )


def token_sketches(
    df: DataFrame, fields: Sequence[str], shard: str = "shard"
) -> DataFrame:
    """Return ``(shard, field, present, sketch)`` with HLL token sketches of a few KB each."""
    # Hash tokens first because the sketch ignores empty strings.
    template = f"hll_sketch_agg(if({{x}} IS NULL, NULL, xxhash64({{x}})), {DISTINCT_SKETCH_BITS})"
    return (
        _build_partial_sketches(df, fields, template, [shard])
        .groupBy(shard, "field")
        .agg(*named_expressions(present="sum(present)", sketch="hll_union_agg(sketch)"))
    )


def vocabulary_growth(sketches: DataFrame, shard: str = "shard") -> DataFrame:
    """Estimate per-shard and cumulative distinct token counts, in ascending shard order."""
    window = f"PARTITION BY field ORDER BY {quote(shard)} ROWS UNBOUNDED PRECEDING"
    return sketches.select(
        shard,
        "field",
        "present",
        *named_expressions(
            shard_tokens="hll_sketch_estimate(sketch)",
            cumulative_tokens=f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window}))",
        ),
    )


def frequent_tokens(
    df: DataFrame, fields: Sequence[str], support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Return ``(field, token, present, est_count)`` for each field's approximate heavy hitters.

    The count error is at most ``error`` times the field's non-null count. Every token with a
    relative frequency of at least ``support`` is reported, and none below ``support - 2 * error``.
    """
    counters = math.ceil(FREQUENT_ITEMS_ERROR / error)
    top_k = math.ceil(1 / (support - 2 * error))
    # The sketch counts null as a token, so filter out nulls for each field.
    sketch_template = (
        f"approx_top_k_accumulate({{x}}, {counters}) FILTER (WHERE {{x}} IS NOT NULL)"
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {top_k})"
    )
    return (
        _build_partial_sketches(df, fields, sketch_template)
        .groupBy("field")
        .agg(*named_expressions(present="sum(present)", leaders=top_k_expr))
        .selectExpr("field", "present", "inline(leaders) AS (token, est_count)")
        .filter(f"est_count >= present * {literal(support - error)}")
        .select("field", "token", "present", "est_count")
    )


def _build_partial_sketches(
    df: DataFrame, fields: Sequence[str], sketch_template: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build partial sketches ``(by..., field, present, sketch)``, several per group and field."""
    per_field = array_of(
        f"struct(count({col}) AS present, {sketch_template.format(x=col)} AS sketch)"
        for col in map(quote, fields)
    )
    return (
        df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy(*by, "_group")
        .agg(*named_expressions(per_field=per_field))
        .select(*by, expr("posexplode(per_field) AS (field_no, entry)"))
        .select(*by, *named_expressions(field=field_name(fields)), "entry.*")
    )
