"""Imputation, cleaning and scaling with fitted statistics.

Statistics are tables with one row per field, or per group and field. Fitting them on one dataset
and applying them to another keeps held-out rows from leaking into the fit.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from clickmill.functions.features import fill_missing_token
from clickmill.functions.losses import is_binary
from clickmill.functions.sql import (
    named_expressions,
    literal,
    quote,
    quote_all,
    with_expressions,
)
from clickmill.operators.counting import value_counts
from clickmill.operators.joins import attach
from clickmill.operators.statistics import modes
from clickmill.sources.workspace import materialize
from clickmill.spec import MISSING_TOKEN

# Null-rate thresholds: impute counts with zero below the low one, with the mean above the high one.
LOW_NULL_RATE = 0.1
HIGH_NULL_RATE = 0.6

# SQL templates for scaling a numeric field {x}; a constant field scales to 0.
SCALINGS = {
    "none": "double({x})",
    "standard": "if({stddev} > 0, ({x} - {mean}) / {stddev}, if({x} IS NULL, NULL, 0D))",
    "minmax": "if({max_value} > {min_value},"
    " (double({x}) - {min_value}) / (double({max_value}) - {min_value}),"
    " if({x} IS NULL, NULL, 0D))",
}
IMPUTE_AND_CLIP_SQL = "if({x} IS NULL, coalesce({median}, 0), greatest({x}, 0))"
REPLACE_OUTLIERS_SQL = "if({x} < {lower_fence} OR {x} > {upper_fence}, {median}, {x})"


def chain(*templates: str) -> str:
    """Compose SQL templates over ``{x}`` into one that applies them in order."""
    combined = "{x}"
    for template in templates:
        combined = template.replace("{x}", combined)
    return combined


def attach_statistics(
    df: DataFrame,
    stats_df: DataFrame,
    fields: Sequence[str],
    stat_names: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Join the named statistics of each row's group, as columns such as ``mean(i1)``.

    The job fails if a row's group has no statistics at all, since any result would be a guess.
    """
    per_field = f"map_from_entries(collect_list(struct(field, struct({quote_all(stat_names)}))))"
    columns = {
        f"{n}({f})": f"per_field[{literal(f)}].{n}" for f in fields for n in stat_names
    }
    wide_df = stats_df.groupBy(*by).agg(*named_expressions(per_field=per_field))
    wide_df = materialize(
        wide_df.select(*by, *named_expressions(columns, _fitted="true")), "statistics"
    )
    message_sql = (
        f"concat('no statistics are stored for ', to_json(struct({quote_all(by)})))"
    )
    validated_df = attach(df, wide_df, by).filter(
        f"if(_fitted, true, raise_error({message_sql}))"
    )
    return validated_df.drop("_fitted")


def apply_statistics(
    df: DataFrame,
    stats_df: DataFrame,
    fields: Sequence[str],
    template: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Transform each field with a SQL template over ``{x}`` and statistics such as ``{mean}``.

    Without grouping columns, the statistics have one row per field and are inlined as literals in
    the query plan. Otherwise they are joined as one row per group. A missing statistic is null.
    """
    stat_names = sorted(
        {n for _, n, _, _ in string.Formatter().parse(template) if n} - {"x"}
    )
    if by:
        source_df = attach_statistics(df, stats_df, fields, stat_names, by)
        values = {
            field: {n: quote(f"{n}({field})") for n in stat_names} for field in fields
        }
    else:
        source_df, values = df, _statistics_to_literals(
            stats_df.select("field", *stat_names), fields
        )
    expressions = {
        field: template.format(x=quote(field), **values[field]) for field in fields
    }
    return source_df.selectExpr(
        *(
            f"{expressions.get(name, quote(name))} AS {quote(name)}"
            for name in df.columns
        )
    )


def plan_imputation(stats_df: DataFrame, truncate: bool = False) -> DataFrame:
    """Add the imputation ``strategy`` and ``fill_value`` for each field.

    Missing counts are imputed with zero if the mode is not zero or the null rate is low. Otherwise
    the median is used, or the mean if the null rate is high. ``truncate`` truncates the mean to an
    integer.
    """
    null_rate = "try_divide(nulls, total)"
    strategy = (
        f"CASE WHEN NOT mode <=> 0 OR {null_rate} < {literal(LOW_NULL_RATE)} THEN 'zero'"
        f" WHEN {null_rate} > {literal(HIGH_NULL_RATE)} THEN 'mean' ELSE 'median' END"
    )
    mean = "bigint(mean)" if truncate else "mean"
    fill_sql = f"double(CASE strategy WHEN 'mean' THEN {mean} WHEN 'median' THEN median ELSE 0 END)"
    return with_expressions(
        with_expressions(stats_df, strategy=strategy), fill_value=fill_sql
    )


def fill_numbers(
    df: DataFrame,
    stats_df: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    scaling: str = "none",
    truncate: bool = False,
) -> DataFrame:
    """Impute nulls and NaN per :func:`plan_imputation`, then apply a method from ``SCALINGS``."""
    fill_sql = "coalesce(nanvl(double({x}), NULL), {fill_value}, 0D)"
    template = chain(fill_sql, _get_scaling_formula(scaling))
    return apply_statistics(
        df, plan_imputation(stats_df, truncate), fields, template, by
    )


def scale_numeric(
    df: DataFrame,
    stats_df: DataFrame,
    fields: Sequence[str],
    scaling: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Scale numeric fields without imputation, preserving nulls."""
    return apply_statistics(df, stats_df, fields, _get_scaling_formula(scaling), by)


def replace_outliers(
    df: DataFrame,
    stats_df: DataFrame,
    fields: Sequence[str],
    scaling: str | None = None,
) -> DataFrame:
    """Impute nulls with the median, clip negatives to 0, then replace outliers with the median."""
    steps = [
        IMPUTE_AND_CLIP_SQL,
        REPLACE_OUTLIERS_SQL,
        *([_get_scaling_formula(scaling)] if scaling else []),
    ]
    return apply_statistics(df, stats_df, fields, chain(*steps))


def impute_categorical(
    df: DataFrame, fields: Sequence[str], token: str = MISSING_TOKEN
) -> DataFrame:
    """Replace nulls in categorical fields with the missing-value token."""
    return with_expressions(
        df, {field: fill_missing_token(quote(field), token) for field in fields}
    )


def label_modes(counts_df: DataFrame, label: str) -> dict[tuple[int, str], str]:
    """Return the most frequent token per label (0 or 1) and field, from per-label value counts."""
    mode_rows = modes(counts_df.filter("value IS NOT NULL"), [label]).collect()
    return {(row[label], row.field): row.mode for row in mode_rows}


def impute_categorical_by_label(
    df: DataFrame, fields: Sequence[str], label: str, mode_map: Mapping | None = None
) -> DataFrame:
    """Impute null categories with the most frequent token among rows with the same label.

    This leaks the label into the features, so use it on training rows only. Rows whose label is not
    0 or 1 keep their nulls. Pass ``mode_map`` to reuse precomputed :func:`label_modes`.
    """
    if mode_map is None:
        counts_df = value_counts(df.filter(is_binary(quote(label))), fields, [label])
        mode_map = label_modes(counts_df, label)

    def build_impute_sql(field: str) -> str:
        cases = (
            f"WHEN {y} THEN {literal(mode_map.get((y, field), MISSING_TOKEN))}"
            for y in (0, 1)
        )
        return f"coalesce({quote(field)}, CASE {quote(label)} {' '.join(cases)} END)"

    return with_expressions(df, {field: build_impute_sql(field) for field in fields})


def drop_sparse(df: DataFrame, actions: Mapping[str, str]) -> DataFrame:
    """Remove the fields whose action is ``drop``."""
    return df.drop(*(field for field, action in actions.items() if action == "drop"))


def flag_sparse(df: DataFrame, actions: Mapping[str, str]) -> DataFrame:
    """Replace fields whose action is ``flag`` with an indicator: '0' if null, otherwise '1'."""
    flagged = [field for field, action in actions.items() if action == "flag"]
    return with_expressions(
        df, {f: f"if({quote(f)} IS NULL, '0', '1')" for f in flagged}
    )


def nan_to_zero(df: DataFrame) -> DataFrame:
    """Replace NaN with 0 in all floating-point columns and arrays, preserving nulls."""
    expressions = {}
    for field in df.schema:
        is_array = isinstance(field.dataType, ArrayType)
        dtype = field.dataType.elementType if is_array else field.dataType
        if isinstance(dtype, (FloatType, DoubleType)):
            name = quote(field.name)
            zero = f"{dtype.simpleString()}(0)"
            array_sql = f"transform({name}, x -> nanvl(x, {zero}))"
            expressions[field.name] = (
                array_sql if is_array else f"nanvl({name}, {zero})"
            )
    return with_expressions(df, expressions)


def _statistics_to_literals(
    stats_df: DataFrame, fields: Sequence[str]
) -> dict[str, dict[str, str]]:
    stats = {row.field: row.asDict() for row in stats_df.collect()}
    dtypes = stats_df.dtypes
    return {
        field: {
            n: f"cast({literal(stats.get(field, {}).get(n))} AS {dtype})"
            for n, dtype in dtypes
        }
        for field in fields
    }


def _get_scaling_formula(name: str) -> str:
    if name not in SCALINGS:
        raise ValueError(f"unknown scaling {name!r}; choose from {sorted(SCALINGS)}")
    return SCALINGS[name]
