"""Label, value and null counts, each computed for all fields in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from clickmill.functions.losses import is_binary
from clickmill.functions.parsing import FLOATING_TYPES
from clickmill.functions.sql import (
    array_of,
    named_expressions,
    literal,
    quote,
    with_expressions,
)
from clickmill.sources.workspace import materialize

# Null percentages above which a field is dropped, or reduced to a presence flag.
DROP_THRESHOLD_PCT = 70
FLAG_THRESHOLD_PCT = 40
_NULL_PERCENTAGE = "floor(try_divide(nulls, total) * 10000) / 100D"


def field_name(fields: Sequence[str], index_column: str = "field_no") -> str:
    """Build a SQL expression that maps a zero-based field index to the field name."""
    return f"cast({literal(fields)} AS array<string>)[{index_column}]"


def common_type(df: DataFrame, numeric_fields: Sequence[str]) -> str:
    """Return the common SQL type that the given numeric fields widen to."""
    return df.selectExpr(array_of(["0Y", *map(quote, numeric_fields)]) + "[0]").dtypes[
        0
    ][1]


def unpivot(
    df: DataFrame, values: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the SQL expressions in ``values`` into ``(keep..., field_no, value)`` rows."""
    return df.select(
        *keep, expr(f"posexplode({array_of(values)}) AS (field_no, value)")
    )


def value_counts(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(by..., field, value, row_count)`` for fields of the same type, including nulls.

    Values are aggregated before the shuffle, so a skewed value shuffles only one row per task.
    """
    counts = (
        unpivot(df, [*map(quote, fields)], by).groupBy(*by, "field_no", "value").count()
    )
    return counts.select(
        *by,
        *named_expressions(field=field_name(fields), value="value", row_count="count"),
    )


@dataclass(frozen=True)
class ValueCountProfile:
    """Materialized value counts for fields of any type, used to derive summary statistics."""

    counts: DataFrame
    header: DataFrame  # Empty DataFrame that preserves the source schema

    @classmethod
    def of(cls, df: DataFrame, fields: Sequence[str]) -> ValueCountProfile:
        """Count all values in one scan. Every field gets a row, even if there are no values."""
        string_df = df.select(
            *named_expressions({field: f"string({quote(field)})" for field in fields})
        )
        counts = pad_missing_fields(value_counts(string_df, fields), fields)
        return cls(materialize(counts, "value-counts"), df.limit(0))

    def texts(self, fields: Sequence[str]) -> DataFrame:
        """Return ``(field, value, row_count)`` for the given fields, with values as strings."""
        return self.counts.filter(col("field").isin(*fields))

    def numbers(self, fields: Sequence[str]) -> DataFrame:
        """Return value counts for numeric fields, with values cast to their common type."""
        value_type = common_type(self.header, fields)
        return self.texts(fields).withColumn("value", col("value").try_cast(value_type))

    def nulls(self, fields: Sequence[str]) -> DataFrame:
        """Derive the result of :func:`null_counts` from the materialized value counts."""
        sums = named_expressions(
            total="sum(row_count)", nulls="sum(if(value IS NULL, row_count, 0))"
        )
        index_expr = (
            f"int(array_position(cast({literal(fields)} AS array<string>), field) - 1)"
        )
        return with_expressions(
            self.texts(fields).groupBy("field").agg(*sums), field_no=index_expr
        )


def pad_missing_fields(counts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Append a zero-count row per field so that every field appears in the value counts."""
    field_expr = f"explode(cast({literal(fields)} AS array<string>)) AS field"
    zero_counts = counts.sparkSession.sql(
        f"SELECT {field_expr}, NULL AS value, 0L AS row_count"
    )
    return counts.unionByName(zero_counts)


def label_counts(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., total, clicked, non_clicked)``; invalid labels count only in the total."""
    return df.groupBy(*by).agg(
        *named_expressions(
            total="count(*)",
            clicked=f"count_if({quote(label)} = 1)",
            non_clicked=f"count_if({quote(label)} = 0)",
        )
    )


def label_ratio(df: DataFrame, label: str) -> DataFrame:
    """Return each label value's ``row_count`` and ``ratio`` of all rows, including null labels."""
    counts = df.groupBy(label).agg(count("*").alias("row_count"))
    return counts.withColumn("ratio", col("row_count") / df.select(count("*")).scalar())


def null_counts(
    df: DataFrame, fields: Sequence[str], count_nan: bool = False
) -> DataFrame:
    """Return ``(field_no, field, total, nulls)``, optionally counting NaN as null."""
    dtypes = dict(df.dtypes)

    def build_null_condition(field: str) -> str:
        check_nan = count_nan and dtypes[field] in FLOATING_TYPES
        return f"{quote(field)} IS NULL" + (
            f" OR isnan({quote(field)})" if check_nan else ""
        )

    null_counts_expr = array_of(
        f"count_if({build_null_condition(field)})" for field in fields
    )
    return (
        df.agg(*named_expressions(total="count(*)", nulls=null_counts_expr))
        .selectExpr("total", "posexplode(nulls) AS (field_no, nulls)")
        .selectExpr("field_no", f"{field_name(fields)} AS field", "total", "nulls")
    )


def null_percentages(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return null counts with ``null_pct``, which is truncated, not rounded, to two decimals."""
    return with_expressions(null_counts(df, fields), null_pct=_NULL_PERCENTAGE)


def classify_by_null_rate(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Rank fields by their null percentage and decide whether to drop, flag or fill each."""
    return triage(null_counts(df, fields))


def triage(null_counts_df: DataFrame) -> DataFrame:
    """Compute :func:`classify_by_null_rate` from precomputed null counts."""
    return with_expressions(null_counts_df, null_pct=_NULL_PERCENTAGE).select(
        "field",
        "nulls",
        "null_pct",
        *named_expressions(
            null_rank="row_number() OVER (PARTITION BY total ORDER BY null_pct DESC, field_no)",
            action=f"CASE WHEN null_pct > {DROP_THRESHOLD_PCT} THEN 'drop'"
            f" WHEN null_pct > {FLAG_THRESHOLD_PCT} THEN 'flag' ELSE 'fill' END",
        ),
    )


def get_null_actions(df: DataFrame, fields: Sequence[str]) -> dict[str, str]:
    """Map each field to the action assigned by :func:`classify_by_null_rate`."""
    return dict(classify_by_null_rate(df, fields).select("field", "action").collect())


def missing_by_label(df: DataFrame, fields: Sequence[str], label: str) -> DataFrame:
    """Compute clicks, non-clicks and click rate for each field's null and non-null rows."""
    # Grouping by label needs only one counter per field during the scan. The small global
    # aggregation that follows ensures every field has output rows even if a label never occurs.
    non_null_counts = array_of(f"count({quote(field)})" for field in fields)
    counts_by_label = (
        df.filter(is_binary(quote(label)))
        .groupBy(col(label).alias("label"))
        .agg(*named_expressions(total="count(*)", present=non_null_counts))
    )
    pivoted_df = counts_by_label.agg(
        *named_expressions(
            {
                f"total{y}": f"coalesce(max(total) FILTER (WHERE label = {y}), 0)"
                for y in (0, 1)
            }
            | {
                f"present{y}": f"max(present) FILTER (WHERE label = {y})"
                for y in (0, 1)
            }
        )
    )
    groups = pivoted_df.selectExpr(
        "*", f"posexplode({literal(fields)}) AS (no, field)"
    ).selectExpr("*", "explode(array(true, false)) AS is_missing")

    def build_count_expr(y: int) -> str:
        non_null_count = f"coalesce(present{y}[no], 0)"
        return f"if(is_missing, total{y} - {non_null_count}, {non_null_count})"

    counts = groups.select(
        "field",
        "is_missing",
        *named_expressions(
            clicked=build_count_expr(1), non_clicked=build_count_expr(0)
        ),
    )
    return with_expressions(
        counts, click_rate="try_divide(clicked, clicked + non_clicked)"
    )


def top_tokens(df: DataFrame, fields: Sequence[str], keep: int = 20) -> DataFrame:
    """Return ``(field, token_rank, token, row_count)`` for each field's most frequent tokens.

    Nulls are excluded and ties are broken by UTF-8 byte order. Spark applies the top-N limit within
    each task before shuffling by field.
    """
    return _top_tokens(_token_counts(value_counts(df, fields)), keep)


def top_token_coverage(
    df: DataFrame, fields: Sequence[str], keep: int = 20
) -> DataFrame:
    """Return top tokens with their ``share`` of non-null rows and cumulative ``coverage_pct``."""
    return top_token_coverage_from_counts(value_counts(df, fields), keep)


def top_token_coverage_from_counts(counts: DataFrame, keep: int) -> DataFrame:
    """Compute :func:`top_token_coverage` from precomputed value counts."""
    token_counts = _token_counts(counts)
    totals = token_counts.groupBy("field").agg(F.sum("row_count").alias("present"))
    cumulative_count = "sum(row_count) OVER (PARTITION BY field ORDER BY token_rank)"
    return with_expressions(
        _top_tokens(token_counts, keep).join(totals, "field"),
        share="row_count / present",
        coverage_pct=f"100 * {cumulative_count} / present",
    ).drop("present")


def total_coverage(coverage_df: DataFrame) -> DataFrame:
    """Return the total ``coverage_pct`` per field from :func:`top_token_coverage` output."""
    return coverage_df.groupBy("field").agg(F.max("coverage_pct").alias("coverage_pct"))


def _token_counts(counts: DataFrame) -> DataFrame:
    non_null_counts = counts.filter("value IS NOT NULL")
    return non_null_counts.selectExpr("field", "string(value) AS token", "row_count")


def _top_tokens(counts: DataFrame, keep: int) -> DataFrame:
    rank_window = Window.partitionBy("field").orderBy(desc("row_count"), "token")
    ranked_df = counts.withColumn("token_rank", row_number().over(rank_window))
    return ranked_df.filter(f"token_rank <= {keep}").select(
        "field", "token_rank", "token", "row_count"
    )
