"""Read impressions from the configured source as typed rows and convert them to model input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.config import JobConfig
from clickmill.functions.losses import is_binary
from clickmill.functions.sql import (
    named_expressions,
    quote,
    quote_all,
    with_expressions,
)
from clickmill.operators.click_history import with_click_history
from clickmill.operators.conforming import with_defaults
from clickmill.operators.joins import attach
from clickmill.sources.delimited import (
    LOG_FILE_PATTERN,
    infer_schema,
    scan_logs,
    shard_from_path,
)
from clickmill.sources.lines import list_files
from clickmill.sources.tables import RowCost, read_parquet, read_table
from clickmill.spec import FeatureSpec

# Text logs have no natural key, so rows are identified by file path and line number.
LINE_KEY = ("path", "line_no")
COMBINED_KEY = "row_id"
_FILE_METADATA = (
    "(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
)
SEARCH_TABLES = ("search_log", "ad_catalog", "keyword_vectors")


def read_impressions(
    spark: SparkSession,
    config: JobConfig,
    row_cost: RowCost | None = None,
    labelled: bool = True,
) -> DataFrame:
    """Read the configured source into a DataFrame with a ``shard`` column.

    Row-level jobs pass ``row_cost`` and get the configured key columns. Aggregation-only jobs
    omit it, which avoids computing line numbers for text logs.
    """
    if config.source == "table":
        return read_parquet(spark, config.input, config.key, row_cost or RowCost.LIGHT)
    if config.source == "search":
        log = with_click_history(read_table(spark, config.input, "search_log"))
        if labelled:
            log = log.filter(is_binary(quote(config.roles.label)))
        enriched = with_ad_details(log, config.input)
        return with_expressions(enriched, shard="unix_date(date(shown_at))")
    schema = log_schema(spark, config, labelled)
    excluded_columns = () if labelled else [config.roles.label]
    needs_line_numbers = row_cost is not None and "line_no" in config.key
    return scan_logs(spark, config.input, schema, excluded_columns, needs_line_numbers)


def input_fingerprint(spark: SparkSession, config: JobConfig) -> str:
    """Return a checksum of the input files' paths, sizes and modification times."""
    patterns = {
        "logs": LOG_FILE_PATTERN,
        "search": rf"({'|'.join(SEARCH_TABLES)})\.parquet(/.*)?",
    }
    files = list_files(spark, config.input, patterns.get(config.source, ".*"))
    return str(checksums(files, [_FILE_METADATA], by=()).first().checksum)


def shard_fingerprints(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Return ``(shard, checksum)`` rows that fingerprint each shard's source files.

    Text logs are not opened, and only the ``shard`` column is read from a table.
    """
    if config.source == "logs":
        files = with_expressions(
            list_files(spark, config.input, LOG_FILE_PATTERN),
            shard=shard_from_path("path"),
        )
        return checksums(files, [_FILE_METADATA])
    state_expr = (
        _FILE_METADATA
        if config.source == "table"
        else f"'{input_fingerprint(spark, config)}'"
    )
    files = (
        read_impressions(spark, config)
        .selectExpr("shard", f"{state_expr} AS state")
        .distinct()
    )
    return checksums(files, ["state"])


def checksums(
    df: DataFrame, expressions: Sequence[str], by: Sequence[str] = ("shard",)
) -> DataFrame:
    """Compute a ``checksum`` of the SQL expressions for each group, independent of row order."""
    checksum_expr = f"sum(cast(xxhash64({', '.join(expressions)}) AS decimal(20, 0)))"
    return df.groupBy(*by).agg(*named_expressions(checksum=checksum_expr))


def log_schema(
    spark: SparkSession, config: JobConfig, labelled: bool = True
) -> StructType:
    """Return the configured text log schema, or infer one for the columns in ``config.roles``."""
    column_names = (
        (config.roles.label, *config.roles.fields) if labelled else config.roles.fields
    )
    return config.schema or infer_schema(spark, config.input, column_names)


def read_identified(
    spark: SparkSession, config: JobConfig, row_cost: RowCost, labelled: bool = True
) -> tuple[DataFrame, str]:
    """Return the impressions and their key column name, concatenating a composite key if needed."""
    key_columns = config.key or LINE_KEY
    df = read_impressions(spark, replace(config, key=key_columns), row_cost, labelled)
    if len(key_columns) == 1:
        return df, key_columns[0]
    keyed = with_expressions(df, _key=f"concat_ws(':', {quote_all(key_columns)})").drop(
        *key_columns
    )
    return keyed.withColumnRenamed("_key", COMBINED_KEY), COMBINED_KEY


def with_ad_details(impressions: DataFrame, data_dir: str) -> DataFrame:
    """Enrich search impressions with any matching business codes and headline and keyword vectors."""
    spark = impressions.sparkSession
    log, ads, keywords = (read_table(spark, data_dir, name) for name in SEARCH_TABLES)
    with_ads = attach(impressions, ads.drop("bid_keywords"), ["ad_id"], skewed_like=log)
    return attach(with_ads, keywords, ["keyword"], skewed_like=log)


def model_spec(config: JobConfig) -> FeatureSpec:
    """Return the selected feature spec with vectors flattened to one numeric feature per element."""
    spec = config.selected
    return FeatureSpec(
        spec.label,
        (*spec.numbers, *_vector_element_expressions(config)),
        spec.categories,
    )


def model_input(df: DataFrame, config: JobConfig) -> DataFrame:
    """Apply the declared types and defaults, then flatten vectors to match :func:`model_spec`."""
    conformed = with_defaults(df, config.feature_fields)
    return with_expressions(conformed, _vector_element_expressions(config)).drop(
        *config.selected.vectors
    )


def _vector_element_expressions(config: JobConfig) -> dict[str, str]:
    return {
        f"{field.name}_{index}": f"{quote(field.name)}[{index}]"
        for field in config.feature_fields
        if field.name in config.selected.vectors
        for index in range(field.length)
    }
