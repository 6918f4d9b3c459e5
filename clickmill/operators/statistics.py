"""Exact statistics for numeric fields, computed from value counts.

Quantiles use the nearest-rank method: the value at ascending rank ``ceil(p * n)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from clickmill.functions.features import nan_as_null
from clickmill.functions.sql import (
    array_of,
    named_expressions,
    literal,
    quote,
    with_expressions,
)
from clickmill.operators.counting import (
    ValueCountProfile,
    value_counts,
    pad_missing_fields,
)
from clickmill.operators.joins import attach
from clickmill.operators.ordering import SLICE, running_sums, with_slices
from clickmill.sources.workspace import materialize

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}
# A value is an outlier if it lies more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5
# Means and standard deviations are rounded to this many decimals before they are stored or used.
STATISTIC_DECIMALS = 2

_NARROW_INTEGERS = ("tinyint", "smallint", "int")
_MODE = "min(struct(-row_count, value)) FILTER (WHERE value IS NOT NULL).value"


def describe(
    df: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    decimals: int | None = STATISTIC_DECIMALS,
) -> DataFrame:
    """Compute the :func:`describe_counts` statistics for numeric fields of a wide DataFrame."""
    return describe_counts(_count_values(df, fields, by), by, decimals)


def describe_counts(
    counts: DataFrame, by: Sequence[str] = (), decimals: int | None = STATISTIC_DECIMALS
) -> DataFrame:
    """Compute summary statistics per group and field from value counts, treating NaN as null.

    The columns are total, present, nulls, min_value, max_value, q1, median, q3, mode (smallest
    value on ties), mean, stddev (sample), lower_fence and upper_fence.
    """
    keys = [*by, "field"]
    dtype = dict(counts.dtypes)["value"]
    if dtype in _NARROW_INTEGERS:
        # Sum 32-bit integers exactly so that rounding does not depend on row order.
        sum_type = "decimal(10, 0)"
        ranked = with_expressions(_with_ranks(counts, by), _origin="0")
    else:
        # Shift other types by the mode to avoid catastrophic cancellation when values are large
        # relative to their spread.
        counts = _materialize_without_nan(counts)
        origins = modes(counts, by).select(*keys, *named_expressions(_origin="mode"))
        sum_type = "double"
        ranked = attach(_with_ranks(counts, by), materialize(origins, "modes"), keys)
    offset = f"cast(cast(value AS {sum_type}) - _origin AS {sum_type})"
    weighted_offset = f"{offset} * cast(row_count AS decimal(16, 0))"
    summary = ranked.groupBy(*keys).agg(
        *named_expressions(
            total="sum(row_count)",
            present="max(rank_total)",
            nulls="sum(row_count) - max(rank_total)",
            min_value="min(value)",
            max_value="max(value)",
            **{name: _quantile(share) for name, share in QUARTILES.items()},
            mode=_MODE,
            _origin="max(_origin)",
            _sum=f"sum({weighted_offset})",
            _squares=f"sum({weighted_offset} * {offset})",
        )
    )
    iqr_margin = f"{literal(IQR_MULTIPLIER)} * (double(q3) - q1)"
    fences = {"lower_fence": f"q1 - {iqr_margin}", "upper_fence": f"q3 + {iqr_margin}"}
    return with_expressions(_with_moments(summary, sum_type, decimals), fences)


def quantiles(
    df: DataFrame, fields: Sequence[str], probabilities: Sequence[Fraction]
) -> DataFrame:
    """Return ``(field, quantiles)`` with an array of exact quantiles, one per probability."""
    counts = _count_values(df, fields)
    quantiles_expr = array_of(map(_quantile, probabilities))
    if dict(counts.dtypes)["value"] not in _NARROW_INTEGERS:
        counts = _materialize_without_nan(counts)
    return (
        _with_ranks(counts, ())
        .groupBy("field")
        .agg(*named_expressions(quantiles=quantiles_expr))
    )


def moments(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return unrounded ``(field, present, mean, stddev)``; much cheaper than order statistics."""
    per_field = array_of(
        f"struct({literal(field)} AS field, count({col}) AS present, avg(double({col})) AS mean,"
        f" stddev_samp({col}) AS stddev)"
        for field, col in zip(fields, map(quote, fields))
    )
    return df.agg(*named_expressions(per_field=per_field)).selectExpr(
        "inline(per_field)"
    )


def modes(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., field, mode, nulls)`` from value counts, breaking ties by smallest value."""
    aggs = named_expressions(mode=_MODE, nulls="sum(if(value IS NULL, row_count, 0))")
    return counts.groupBy(*by, "field").agg(*aggs)


def count_outliers(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return per-field statistics with outlier counts ``below`` and ``above`` the IQR fences."""
    counts = materialize(_count_values(df, fields), "value-counts")
    # Safe to broadcast: the statistics have one row per field.
    statistics = describe_counts(counts).hint("broadcast")
    outlier_aggs = named_expressions(
        below="sum(if(value < lower_fence, row_count, 0))",
        above="sum(if(value > upper_fence AND NOT isnan(value), row_count, 0))",
    )
    return (
        counts.join(statistics, "field").groupBy(*statistics.columns).agg(*outlier_aggs)
    )


def column_profile(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute each column's cardinality, distinct/null/zero ratios and population skewness."""
    common_aggs = named_expressions(
        distinct_values="count(value)",
        unique_share="count(value) / sum(row_count) FILTER (WHERE value IS NOT NULL)",
        missing_share="try_divide(sum(if(value IS NULL, row_count, 0)), sum(row_count))",
    )
    profile = ValueCountProfile.of(df, (*numeric_cols, *categorical_cols))
    counts = with_expressions(
        profile.numbers(numeric_cols), present="if(value IS NULL, 0, row_count)"
    )
    mean_agg = named_expressions(
        mean="try_divide(sum(double(value) * present), sum(present))"
    )
    moment2, moment3 = (
        f"sum(present * pow(value - mean, {n})) / sum(present)" for n in (2, 3)
    )
    numeric_aggs = named_expressions(
        zero_share="try_divide(sum(if(value = 0, row_count, 0)), sum(row_count))",
        skewness=f"if(count(value) > 1, try_divide({moment3}, pow({moment2}, 1.5)), NULL)",
    )
    # Safe to broadcast: the means have one row per field.
    means = counts.groupBy("field").agg(*mean_agg).hint("broadcast")
    numeric_stats = counts.join(means, "field").groupBy("field").agg(*numeric_aggs)
    return (
        profile.counts.groupBy("field")
        .agg(*common_aggs)
        .join(numeric_stats, "field", "left")
    )


def ranges(df: DataFrame, fields: Sequence[str]) -> Mapping[str, tuple]:
    """Return ``(min, max)`` for each field, or ``(None, None)`` if it has no values."""
    value_exprs = {field: nan_as_null(quote(field)) for field in fields}
    range_aggs = {
        field: f"struct(min({expr}), max({expr}))"
        for field, expr in value_exprs.items()
    }
    result = df.agg(*named_expressions(range_aggs, _rows="count(*)")).first()
    return {field: tuple(result[field]) for field in fields}


def _count_values(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute value counts. Ungrouped results include every field, even for empty input."""
    counts = value_counts(df, fields, by)
    return counts if by else pad_missing_fields(counts, fields)


def _materialize_without_nan(counts: DataFrame) -> DataFrame:
    return materialize(
        with_expressions(counts, value=nan_as_null("value")), "value-counts"
    )


def _with_ranks(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each value's maximum ``rank`` and the group's non-null count as ``rank_total``."""
    keys = [*by, "field"]
    if dict(counts.dtypes)["value"] in _NARROW_INTEGERS:
        # At most 65,536 slices of at most 65,536 distinct values each, regardless of skew.
        sliced = with_expressions(counts, {SLICE: "shiftright(value, 16)"})
    else:
        sliced = with_slices(counts, keys, ["value"])
    return running_sums(
        sliced, keys, ["value"], {"rank": "if(value IS NULL, 0, row_count)"}
    )


def _with_moments(sums: DataFrame, sum_type: str, decimals: int | None) -> DataFrame:
    """Derive mean and stddev from the ``_sum`` and ``_squares`` of offsets from ``_origin``."""
    # Re-centre the sum of squares near the mean in ``sum_type``, before casting to double.
    centred = with_expressions(
        sums, _centre=f"cast(double(_sum) / present AS {sum_type})"
    )
    centred = with_expressions(centred, _rest="_sum - present * _centre")
    sum_sq_dev = (
        "double(_squares - _centre * (_sum + _rest)) - pow(double(_rest), 2) / present"
    )
    stat_exprs = {
        "mean": "_origin + double(_sum) / present",
        "stddev": f"if(present > 1, sqrt(greatest({sum_sq_dev}, 0D) / (present - 1)), NULL)",
    }
    if decimals is not None:
        stat_exprs = {
            name: f"round({expr}, {decimals})" for name, expr in stat_exprs.items()
        }
    temp_cols = ("_origin", "_sum", "_squares", "_centre", "_rest")
    return with_expressions(centred, stat_exprs).drop(*temp_cols)


def _quantile(share: Fraction) -> str:
    rank_condition = f"rank * {share.denominator} >= rank_total * {share.numerator}"
    return f"min(if({rank_condition}, value, NULL))"
