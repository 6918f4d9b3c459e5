"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

from collections.abc import Sequence

from clickmill.queries.shared import CATEGORIES, FIELDS, FOLDS, LABEL, NUMBERS


def for_each_field(template: str, fields: Sequence[str], separator: str = ", ") -> str:
    """Render a SQL template for each field ``{f}`` and its 1-based index ``{n}``, and join the results."""
    return separator.join(
        template.format(f=field, n=n) for n, field in enumerate(fields, 1)
    )


def cells(table: str, fields: Sequence[str], id_columns: str = "") -> str:
    """Build a DuckDB subquery that unpivots ``fields`` into ``(id_columns..., field, value)`` rows."""
    names = for_each_field("'{f}'", fields)
    values = for_each_field("{f}", fields)
    select_prefix = f"{id_columns}, " if id_columns else ""
    return f"(SELECT {select_prefix}unnest([{names}]) AS field, unnest([{values}]) AS value FROM {table})"


def pivot_fields(value_expr: str, fields: Sequence[str]) -> str:
    """Build DuckDB aggregates that pivot one row per field into one column per field."""
    return for_each_field(
        f"max({value_expr}) FILTER (field = '{{f}}') AS {{f}}", fields
    )


def numeric_statistics(table: str = "train_log", by: str = "") -> str:
    """Build a DuckDB subquery of statistics, IQR fences and fill values per numeric field and group."""
    return f"""(
    WITH sorted AS (
        SELECT {by and by + ","} field, count(*) AS total, count(value) AS present,
               count(*) - count(value) AS nulls, sum(value) AS value_sum,
               round(stddev_samp(value), 2) AS stddev, histogram(value) AS frequencies,
               list(value ORDER BY value) FILTER (value IS NOT NULL) AS vs
        FROM {cells(table, NUMBERS, by)} GROUP BY ALL
    ), picked AS (
        SELECT *, vs[1] AS min_value, vs[-1] AS max_value, vs[(present + 3) // 4] AS q1,
               vs[(present + 1) // 2] AS median, vs[(3 * present + 3) // 4] AS q3,
               list_min([[-e.value::BIGINT, e.key] FOR e IN map_entries(frequencies)])[2]::INT
                   AS mode,
               sign(value_sum) * ((abs(value_sum) * 200 + present) // (2 * present)) / 100 AS mean
        FROM sorted
    ), planned AS (
        SELECT *, q1 - 1.5 * (q3::DOUBLE - q1) AS lower_fence,
               q3 + 1.5 * (q3::DOUBLE - q1) AS upper_fence,
               CASE WHEN mode IS DISTINCT FROM 0 OR 10 * nulls < total THEN 'zero'
                    WHEN 10 * nulls > 6 * total THEN 'mean' ELSE 'median' END AS strategy
        FROM picked
    )
    SELECT *, CASE strategy WHEN 'zero' THEN 0 WHEN 'mean' THEN mean ELSE median END AS fill_value
    FROM planned)"""


def strict_integer(text_expr: str, sql_type: str = "INT") -> str:
    """Build DuckDB SQL that casts optionally signed ASCII digits to an integer, and other text to null."""
    return f"CASE WHEN regexp_full_match({text_expr}, '[+-]?[0-9]+') THEN try_cast({text_expr} AS {sql_type}) END"


RAW_LOG_LINES = r"""(
    SELECT *, regexp_extract(path, '[0-9]+')::INT AS shard, string_split(line, chr(9)) AS parts,
           regexp_full_match(line, '[ \t]*') AS blank
    FROM raw_lines WHERE regexp_full_match(path, 'part[0-9]+/raw/part[^/]*\.txt'))"""

RAW_LOG = f"""(
    SELECT path, shard, {for_each_field(strict_integer("parts[{n}]") + " AS {f}", (LABEL, *NUMBERS))},
           {for_each_field("nullif(parts[14 + {n}], '') AS {f}", CATEGORIES)}
    FROM {RAW_LOG_LINES} WHERE NOT blank)"""

LOG_WITH_FOLDS = f"""(
    SELECT *, ((dense_rank() OVER (ORDER BY shard) - 1) % {FOLDS})::INT AS fold FROM train_log)"""

LOG_AS_TEXT = f"(SELECT row_id, label, {for_each_field('{f}::VARCHAR AS {f}', FIELDS)} FROM train_log)"

NULL_ACTIONS = f"""(
    SELECT field, nulls, floor(nulls / total * 10000) / 100 AS null_pct,
           row_number() OVER (ORDER BY null_pct DESC, list_position({list(FIELDS)}, field))::INT
               AS null_rank,
           CASE WHEN null_pct > 70 THEN 'drop' WHEN null_pct > 40 THEN 'flag' ELSE 'fill' END
               AS action
    FROM (SELECT field, count(*) AS total, count(*) - count(value) AS nulls
          FROM {cells(LOG_AS_TEXT, FIELDS)} GROUP BY field))"""

RANKED_TOKENS = f"""(
    SELECT field, value AS token, count(*) AS row_count,
           row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value)::INT AS token_rank,
           sum(count(*)) OVER (PARTITION BY field) AS present
    FROM {cells("train_log", CATEGORIES)} WHERE value IS NOT NULL GROUP BY field, value)"""
