"""Histograms, correlations and pairwise densities, aggregated for plotting."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from clickmill.functions.features import equal_width_bin, nan_as_null
from clickmill.functions.sql import (
    array_of,
    named_expressions,
    literal,
    quote,
    with_expressions,
)
from clickmill.operators.counting import common_type, field_name, unpivot

Ranges = Mapping[str, tuple]


def histograms(df: DataFrame, ranges: Ranges, resolutions: Sequence[int]) -> DataFrame:
    """Compute equal-width histograms over each field's range for several numbers of bins at once.

    Empty bins are included, and fields with no values are omitted. The input is aggregated once,
    into fine-grained bins that roll up to every resolution.
    """
    binned_df = unpivot(
        df, _bin_expressions(ranges, math.lcm(*resolutions))
    ).withColumn("row_count", lit(1))
    return _histograms(binned_df, ranges, resolutions, common_type(df, list(ranges)))


def histograms_from_counts(
    counts: DataFrame, ranges: Ranges, resolutions: Sequence[int]
) -> DataFrame:
    """Compute :func:`histograms` from precomputed value counts."""
    value_expr = nan_as_null("value")
    num_fine_bins = math.lcm(*resolutions)
    bin_exprs = [
        f"if(field = {literal(field)}, {equal_width_bin(value_expr, *bounds, num_fine_bins)}, NULL)"
        for field, bounds in ranges.items()
    ]
    binned_df = with_expressions(
        counts,
        field_no=f"int(array_position(cast({literal(list(ranges))} AS array<string>), field) - 1)",
        value=f"coalesce({', '.join([*bin_exprs, 'int(NULL)'])})",
    )
    return _histograms(binned_df, ranges, resolutions, dict(counts.dtypes)["value"])


def _histograms(
    binned_df: DataFrame, ranges: Ranges, resolutions: Sequence[int], value_type: str
) -> DataFrame:
    fields = list(ranges)
    num_fine_bins = math.lcm(*resolutions)
    fine_bin_counts = (
        binned_df.filter("value IS NOT NULL")
        .groupBy("field_no", "value")
        .agg(F.sum("row_count").alias("count"))
        .groupBy("field_no")
        .agg(
            *named_expressions(cells="collect_list(struct(int(value) AS cell, count))")
        )
    )
    bin_grid = fine_bin_counts.selectExpr(
        "*", f"explode({literal(resolutions)}) AS bins"
    ).selectExpr("*", "explode(sequence(0, bins - 1)) AS bin")
    array_type = f"array<{value_type}>"
    min_values, max_values = ([bounds[i] for bounds in ranges.values()] for i in (0, 1))
    count_in_bin = f"if(c.cell * bins div {num_fine_bins} = bin, c.count, 0)"
    return bin_grid.select(
        *named_expressions(
            field=field_name(fields),
            bins="bins",
            bin="bin",
            min_value=f"cast({literal(min_values)} AS {array_type})[field_no]",
            max_value=f"cast({literal(max_values)} AS {array_type})[field_no]",
            row_count=f"aggregate(cells, 0L, (total, c) -> total + {count_in_bin})",
        )
    )


def pair_density(df: DataFrame, ranges: Ranges, bins: int = 10) -> DataFrame:
    """Compute a 2D histogram per pair of fields for a scatter matrix, omitting empty bins.

    Rows with the same bin in every field are pre-aggregated before being exploded into pairs.
    """
    fields = list(ranges)
    bin_counts = df.groupBy(
        *named_expressions(
            entries=f"cast({array_of(_bin_expressions(ranges, bins))} AS array<int>)"
        )
    ).count()
    pairs_df = _field_pairs(
        bin_counts, list(itertools.combinations(range(len(fields)), 2))
    )
    return (
        pairs_df.filter("x IS NOT NULL")
        .groupBy("x_no", "y_no", "x", "y")
        .agg(F.sum("count").alias("row_count"))
        .select(
            *_pair_names(fields), *named_expressions(bin_x="x", bin_y="y"), "row_count"
        )
    )


def correlations(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of fields over pairwise-complete rows.

    ``pairs`` is the number of rows used, and ``r`` is null where it is undefined. Only one triangle
    of the matrix is computed and then mirrored.
    """
    values_expr = array_of(nan_as_null(quote(field)) for field in fields)
    numeric_df = df.selectExpr(f"cast({values_expr} AS array<double>) AS entries")
    upper_triangle = list(
        itertools.combinations_with_replacement(range(len(fields)), 2)
    )
    pair_stats = (
        _field_pairs(numeric_df, upper_triangle)
        .groupBy("x_no", "y_no")
        .agg(
            *named_expressions(
                pairs="count(x)",
                r="try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))",
            )
        )
    )
    clipped_r = "CASE WHEN r IS NULL THEN NULL WHEN x_no = y_no OR abs(r) > 1 THEN sign(r) ELSE r END"
    symmetric_pairs = "array_distinct(array(array(x_no, y_no), array(y_no, x_no)))"
    matrix_df = pair_stats.selectExpr(
        f"explode({symmetric_pairs}) AS pair", "pairs", f"{clipped_r} AS r"
    )
    matrix_df = with_expressions(matrix_df, x_no="pair[0]", y_no="pair[1]")
    return matrix_df.select(*_pair_names(fields), "pairs", "r")


def _bin_expressions(ranges: Ranges, bins: int) -> list[str]:
    return [
        equal_width_bin(nan_as_null(quote(f)), *bounds, bins)
        for f, bounds in ranges.items()
    ]


def _field_pairs(df: DataFrame, index_pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Explode ``entries`` into ``x`` and ``y`` per index pair; both are null if either is null."""
    x_indices, y_indices = (
        f"cast({literal([pair[i] for pair in index_pairs])} AS array<int>)"
        for i in (0, 1)
    )
    pairs_df = df.selectExpr("*", f"posexplode({x_indices}) AS (pair_no, x_no)")
    pairs_df = with_expressions(pairs_df, y_no=f"{y_indices}[pair_no]")
    pairs_df = with_expressions(pairs_df, x="entries[x_no]", y="entries[y_no]")
    return with_expressions(
        pairs_df, x="if(y IS NULL, NULL, x)", y="if(x IS NULL, NULL, y)"
    )


def _pair_names(fields: Sequence[str]) -> list:
    return named_expressions(
        field_x=field_name(fields, "x_no"), field_y=field_name(fields, "y_no")
    )
