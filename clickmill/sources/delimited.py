"""Parse and format impression logs (headerless TSV in shard folders), and parse quoted exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from clickmill.functions import parsing
from clickmill.functions.sql import (
    array_of,
    named_expressions,
    literal,
    quote,
    with_expressions,
)
from clickmill.sources.lines import read_lines
from clickmill.spec import RecordField

# Matches a log file's relative path and captures the shard number from its top-level folder.
LOG_FILE_PATTERN = r"part([0-9]+)/raw/part[^/]*\.txt"
TAB = "\t"


def shard_folder(shard_expr: str) -> str:
    """Return SQL for a shard's folder name, zero-padded to at least two digits."""
    return f"concat(if({shard_expr} BETWEEN 0 AND 9, 'part0', 'part'), {shard_expr})"


def shard_from_path(path_expr: str) -> str:
    """Return SQL that extracts the shard number from a relative path."""
    return f"try_cast(substring(substring_index({path_expr}, '/', 1), 5) AS int)"


def filter_log_lines(lines_df: DataFrame) -> DataFrame:
    """Keep only the lines whose path matches ``LOG_FILE_PATTERN``."""
    return lines_df.filter(parsing.matches("path", LOG_FILE_PATTERN))


def scan_logs(
    spark: SparkSession,
    root: str,
    schema: StructType,
    missing_columns: Sequence[str] = (),
    numbered: bool = False,
) -> DataFrame:
    """Read the logs of all shard folders under ``root``; see :func:`parse_logs`.

    ``missing_columns`` lists schema columns absent from the files, such as the label of a test log.
    """
    file_schema = StructType(
        [field for field in schema if field.name not in missing_columns]
    )
    return parse_logs(read_lines(spark, root, LOG_FILE_PATTERN, numbered), file_schema)


def parse_logs(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines permissively into typed rows with a ``shard`` column.

    Blank lines are skipped. Empty, malformed or missing fields become null, and extra fields are
    ignored. Tokens are preserved byte for byte.
    """
    non_blank_df = lines_df.filter(f"NOT {parsing.is_blank('line')}")
    return _with_typed_columns(non_blank_df, schema).drop("line", "_texts")


def validate_logs(
    lines_df: DataFrame, schema: StructType, label_column: str
) -> DataFrame:
    """Add typed columns, a quarantine ``reason`` and the invalid ``field`` to every line.

    The reason is null if permissive parsing accepts the line unchanged and its label is 0 or 1.
    """
    parse_error_exprs = [
        f"if({quote(field.name)} IS NULL AND _texts[{i}] != '', {literal(field.name)}, NULL)"
        for i, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    structure_error_expr = (
        f"CASE WHEN {parsing.is_blank('line')} THEN 'blank'"
        f" WHEN size(_texts) != {len(schema)} THEN 'field_count' END"
    )
    validated_df = with_expressions(
        _with_typed_columns(lines_df, schema), reason=structure_error_expr
    )
    validated_df = with_expressions(
        validated_df,
        field=f"if(reason IS NULL, coalesce({', '.join([*parse_error_exprs, 'NULL'])}), NULL)",
    )
    has_bad_label = (
        f"reason IS NULL AND NOT coalesce({quote(label_column)} IN (0, 1), false)"
    )
    return with_expressions(
        validated_df,
        reason=f"CASE WHEN field IS NOT NULL THEN 'bad_integer'"
        f" WHEN {has_bad_label} THEN 'bad_label' ELSE reason END",
        field=f"coalesce(field, if({has_bad_label}, {literal(label_column)}, NULL))",
    ).drop("_texts")


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each column's type and role from schemaless logs, and include the supporting counts."""
    values_df = lines_df.filter(f"NOT {parsing.is_blank('line')}").selectExpr(
        f"posexplode({parsing.split_plain('line', TAB)}) AS (place, text)"
    )
    counts_df = values_df.groupBy(*named_expressions(column_no="place + 1")).agg(
        *named_expressions(
            filled="count_if(text != '')",
            integers=f"count({parsing.parse('text', 'bigint')})",
            numbers=f"count_if({parsing.matches('text', parsing.NUMBER_PATTERN)})",
        )
    )
    types_df = with_expressions(
        counts_df,
        inferred_type="CASE WHEN filled = 0 OR filled > numbers THEN 'string'"
        " WHEN integers = filled THEN 'bigint' ELSE 'double' END",
    )
    return with_expressions(
        types_df,
        role="CASE WHEN column_no = 1 THEN 'label'"
        " WHEN inferred_type = 'string' THEN 'categorical' ELSE 'numeric' END",
    )


def infer_schema(
    spark: SparkSession, root: str, column_names: Sequence[str]
) -> StructType:
    """Infer the schema of the logs under ``root``, using the given column names."""
    types_df = infer_column_types(
        read_lines(spark, root, LOG_FILE_PATTERN, numbered=False)
    )
    selected_df = types_df.filter(f"column_no <= {len(column_names)}").select(
        "column_no", "inferred_type"
    )
    column_types = dict(selected_df.collect())
    ddl_fields = (
        f"{quote(name)} {column_types.get(i, 'string')}"
        for i, name in enumerate(column_names, 1)
    )
    return StructType.fromDDL(", ".join(ddl_fields))


def shard_inventory(lines_df: DataFrame) -> DataFrame:
    """Aggregate non-blank log lines into ``(shard, files, row_count, text_bytes)``."""
    non_blank_df = lines_df.filter(f"NOT {parsing.is_blank('line')}")
    return non_blank_df.groupBy(*named_expressions(shard=shard_from_path("path"))).agg(
        *named_expressions(
            files="count(DISTINCT path)",
            row_count="count(*)",
            text_bytes="sum(octet_length(line))",
        )
    )


def parse_quoted(
    lines_df: DataFrame, fields: Sequence[RecordField], delimiter: str = ","
) -> DataFrame:
    """Parse lines that may contain double quotes, adding typed fields and a rejection ``reason``.

    All fields of a rejected line are null.
    """
    split_df = with_expressions(
        lines_df, _texts=parsing.split_quoted("line", delimiter)
    )
    text_exprs = {
        f"_text_{i}": parsing.unquote(f"get(_texts, {i})") for i in range(len(fields))
    }
    parse_exprs = {
        f.name: parsing.parse(column, f.element_type)
        for f, column in zip(fields, text_exprs)
    }
    typed_df = with_expressions(with_expressions(split_df, text_exprs), parse_exprs)
    parse_error_cases = " ".join(
        f"WHEN {quote(f.name)} IS NULL AND {column} != '' THEN {literal(f'bad_number: {f.name}')}"
        for f, column in zip(fields, text_exprs)
    )
    validated_df = with_expressions(
        typed_df,
        reason=f"CASE WHEN NOT {parsing.is_well_quoted('line', delimiter)} THEN 'broken_quoting'"
        f" WHEN size(_texts) != {len(fields)} THEN 'field_count' {parse_error_cases} END",
    )
    null_if_rejected = {
        f.name: f"if(reason IS NULL, {quote(f.name)}, NULL)" for f in fields
    }
    return with_expressions(validated_df, null_if_rejected).drop("_texts", *text_exprs)


def format_log_line(columns: Sequence[str]) -> str:
    """Return SQL that formats a row as a newline-terminated log line, with nulls as empty fields.

    The format has no quoting, so a tab or line break inside a token is written as a space.
    """
    array_expr = _texts(columns)
    sanitized_expr = (
        rf"transform({array_expr}, text -> translate(text, '\t\n\r', '   '))"
    )
    return rf"concat(array_join(if({_contains_separator(array_expr)}, {sanitized_expr}, {array_expr}), '\t', ''), '\n')"


def changed_tokens(columns: Sequence[str]) -> str:
    """Return SQL for the ``field`` and ``original`` of each token :func:`format_log_line` alters.

    Tokens that are empty or contain a tab or line break do not round-trip. The expression is null
    for rows with no such tokens.
    """
    array_expr = _texts(columns)
    tokens_expr = f"zip_with({literal(columns)}, {array_expr}, (field, original) -> struct(field, original))"
    changed_expr = (
        rf"filter({tokens_expr}, token -> token.original RLIKE '\\A\\z|[\\t\\n\\r]')"
    )
    return f"if(array_contains({array_expr}, '') OR {_contains_separator(array_expr)}, {changed_expr}, NULL)"


def _texts(columns: Sequence[str]) -> str:
    return array_of(f"string({quote(column)})" for column in columns)


def _contains_separator(array_expr: str) -> str:
    return " OR ".join(rf"contains(concat_ws('', {array_expr}), '\{c}')" for c in "tnr")


def _with_typed_columns(lines_df: DataFrame, schema: StructType) -> DataFrame:
    split_df = with_expressions(
        lines_df, shard=shard_from_path("path"), _texts=parsing.split_plain("line", TAB)
    )
    parse_exprs = {
        field.name: parsing.parse(f"get(_texts, {i})", field.dataType.simpleString())
        for i, field in enumerate(schema)
    }
    return with_expressions(split_df, parse_exprs)
