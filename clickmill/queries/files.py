"""Queries that read, validate, convert and write log files and TFRecord files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.sql import named_expressions
from clickmill.operators.splitting import with_new_shard
from clickmill.plans import convert, inspect_records
from clickmill.plans.inputs import LINE_KEY
from clickmill.presets import preset
from clickmill.queries.shared import (
    FIELDS,
    KEY,
    LABEL,
    NUMBERS,
    new_store,
    raw_logs_config,
    train_log,
)
from clickmill.queries.statements import (
    RAW_LOG,
    RAW_LOG_LINES,
    for_each_field,
    strict_integer,
)
from clickmill.sources import delimited, records
from clickmill.sources.archives import unpack_contents, unpack_lines, with_archived_path
from clickmill.sources.lines import read_lines
from clickmill.sources.tables import RowCost, read_table
from clickmill.sources.workspace import new_scratch_path
from clickmill.spec import RecordField

# Schema of the search-ad CSV exports.
EXPORT_FIELDS = (
    RecordField("clicked", "int64"),
    RecordField("ad_id", "int64"),
    RecordField("channel_id", "string"),
    RecordField("keyword", "string"),
    RecordField("ad_position", "int64"),
    RecordField("biz_ctgr_nm", "string"),
    RecordField("bid", "float32"),
)


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tab-separated logs from all shard directories as typed rows."""
    config = raw_logs_config(spark, data_dir)
    return with_archived_path(delimited.scan_logs(spark, config.input, config.schema))


TYPED_LOG_LINES_SQL = f"SELECT * FROM {RAW_LOG}"


def scan_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, row and byte counts for each shard directory that contains logs."""
    input_dir = raw_logs_config(spark, data_dir).input
    return delimited.shard_inventory(
        read_lines(spark, input_dir, delimited.LOG_FILE_PATTERN, numbered=False)
    )


SHARD_INVENTORY_SQL = f"""
SELECT shard, count(DISTINCT path) AS files, count(*) AS row_count,
       sum(strlen(line))::BIGINT AS text_bytes
FROM {RAW_LOG_LINES} WHERE NOT blank GROUP BY shard"""


def validate_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid log lines to a typed table and return the quarantined lines."""
    lines_df = delimited.filter_log_lines(
        read_table(spark, data_dir, "raw_lines", LINE_KEY, RowCost.HEAVY)
    )
    store = new_store(spark, "validated")
    convert.validate_and_store_lines(store, lines_df, preset("display").schema, LABEL)
    return store.read("quarantine").drop("shard")


_UNPARSABLE_FIELD = (
    "if(parts[{n}] != '' AND " + strict_integer("parts[{n}]") + " IS NULL, '{f}', NULL)"
)

VALIDATED_LOG_LINES = f"""(
    SELECT *, coalesce({for_each_field(_UNPARSABLE_FIELD, (LABEL, *NUMBERS))}) AS unreadable,
           {strict_integer("parts[1]")} AS label,
           CASE WHEN blank THEN 'blank' WHEN len(parts) != 40 THEN 'field_count'
                WHEN unreadable IS NOT NULL THEN 'bad_integer'
                WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label' END AS reason
    FROM {RAW_LOG_LINES})"""

QUARANTINED_LINES_SQL = f"""
SELECT path, line_no, reason,
       CASE reason WHEN 'bad_integer' THEN unreadable WHEN 'bad_label' THEN 'label' END AS field,
       line
FROM {VALIDATED_LOG_LINES} WHERE reason IS NOT NULL"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and role of each log column from the raw text alone."""
    lines_df = read_table(spark, data_dir, "raw_lines", LINE_KEY, RowCost.MODERATE)
    return delimited.infer_column_types(delimited.filter_log_lines(lines_df))


_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

COLUMN_TYPES_SQL = f"""
SELECT column_no::INT AS column_no, count(nullif(text, '')) AS filled,
       count({strict_integer("text", "BIGINT")}) AS integers,
       count(*) FILTER (regexp_full_match(text, '{_NUMBER_PATTERN}')) AS numbers,
       CASE WHEN filled = 0 OR filled > numbers THEN 'string'
            WHEN integers = filled THEN 'bigint' ELSE 'double' END AS inferred_type,
       CASE WHEN column_no = 1 THEN 'label'
            WHEN inferred_type = 'string' THEN 'categorical' ELSE 'numeric' END AS role
FROM (SELECT unnest(parts) AS text, generate_subscripts(parts, 1) AS column_no
      FROM {RAW_LOG_LINES} WHERE NOT blank)
GROUP BY column_no"""


def split_log_job(spark: SparkSession, data_dir: str, lines: int = 10_000) -> DataFrame:
    """Write the ordered log as fixed-size shards and return each row's shard and line number."""
    log_df = train_log(spark, data_dir, RowCost.MODERATE)
    output_dir = new_scratch_path(spark, "shards")
    sharded_df = convert.split_log(log_df, output_dir, lines, KEY, (LABEL, *FIELDS))
    return sharded_df.withColumnRenamed("new_line_no", "line_no")


NEW_SHARDS_SQL = """
SELECT row_id, (place // 10000)::INT AS new_shard, (place % 10000 + 1)::INT AS line_no
FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS place FROM train_log)"""


def split_shards(spark: SparkSession, data_dir: str, lines: int = 10_000) -> DataFrame:
    """Return the line count and row ID range of each planned shard without writing any files."""
    sharded_df = with_new_shard(train_log(spark, data_dir).select(KEY), [KEY], lines)
    agg_exprs = named_expressions(
        lines="count(*)", first_row_id=f"min({KEY})", last_row_id=f"max({KEY})"
    )
    return sharded_df.groupBy("new_shard").agg(*agg_exprs)


SHARD_RANGES_SQL = f"""
SELECT new_shard, count(*) AS lines, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM ({NEW_SHARDS_SQL}) GROUP BY new_shard"""


def convert_delimited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV exports to TFRecord files, rejecting malformed lines."""
    input_dir = unpack_lines(
        read_table(spark, data_dir, "csv_lines"), new_scratch_path(spark, "exports")
    )
    lines_df = with_archived_path(read_lines(spark, input_dir))
    converted_df = convert.convert_lines(
        lines_df, EXPORT_FIELDS, new_scratch_path(spark, "converted")
    )
    is_rejected = converted_df["reason"].isNotNull()
    return converted_df.withColumn("reason", is_rejected).withColumnRenamed(
        "reason", "rejected"
    )


_EXPORT_NAMES = [field.name for field in EXPORT_FIELDS]
_EXPORT_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 7)

CONVERTED_LINES_SQL = f"""
WITH split AS (
    SELECT path, line_no, regexp_full_match(line, '{_EXPORT_LINE_PATTERN}') AS well_formed,
           [nullif(if(t[1] = '"', replace(t[2:-2], '""', '"'), t), '')
            FOR t IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM csv_lines WHERE line_no > 1 AND line != ''
), typed AS (
    SELECT *, {strict_integer("f[1]", "BIGINT")} AS clicked,
           {strict_integer("f[2]", "BIGINT")} AS ad_id, f[3] AS channel_id, f[4] AS keyword,
           {strict_integer("f[5]", "BIGINT")} AS ad_position, f[6] AS biz_ctgr_nm,
           CASE WHEN regexp_full_match(f[7], '{_NUMBER_PATTERN}') AND isfinite(try_cast(f[7] AS FLOAT))
                THEN try_cast(f[7] AS FLOAT) END AS bid,
           NOT well_formed OR {for_each_field("(f[{n}] IS NULL) != ({f} IS NULL)", _EXPORT_NAMES, " OR ")}
               AS rejected
    FROM split
)
SELECT path, line_no, rejected,
       if(rejected, NULL,
          parse_filename(path, true) || '.' || (line_no - 2) // 200000 || '.tfrecord') AS out_file,
       {for_each_field("if(rejected, NULL, {f}) AS {f}", _EXPORT_NAMES)}
FROM typed"""


def convert_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV lines to TFRecord files and read all records back."""
    lines_df = read_table(spark, data_dir, "csv_lines", LINE_KEY, RowCost.MODERATE)
    output_dir = new_scratch_path(spark, "converted")
    convert.convert_lines(lines_df, EXPORT_FIELDS, output_dir)
    return records.read_sound_records(spark, f"{output_dir}/records", EXPORT_FIELDS)


CONVERTED_RECORDS_SQL = f"""
SELECT out_file AS record_file,
       row_number() OVER (PARTITION BY out_file ORDER BY path, line_no) AS record_no,
       {for_each_field("{f}", _EXPORT_NAMES)}
FROM ({CONVERTED_LINES_SQL}) WHERE NOT rejected"""


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ad catalog as TFRecord files and return one row per written feature value."""
    output_dir = new_scratch_path(spark, "ad-records")
    records.write_records(read_table(spark, data_dir, "ad_catalog"), output_dir)
    return inspect_records.explode_feature_values(
        records.read_features(spark, output_dir), "ad_id"
    )


EXPORTED_VALUES_SQL = """
WITH features AS (
    SELECT ad_id, 'ad_id' AS feature, 'int64' AS kind, [ad_id] AS ints FROM ad_catalog
    UNION ALL BY NAME
    SELECT ad_id, 'headline_embedding' AS feature, 'float' AS kind,
           [x FOR x IN headline_embedding IF x IS NOT NULL] AS floats FROM ad_catalog
    UNION ALL BY NAME
    SELECT ad_id, feature, 'bytes' AS kind, [x FOR x IN listed IF x IS NOT NULL] AS texts
    FROM (SELECT ad_id, unnest(['biz_ctgr_nm', 'biz_cd', 'bid_keywords']) AS feature,
                 unnest([[biz_ctgr_nm], [biz_cd], bid_keywords]) AS listed FROM ad_catalog)
)
SELECT ad_id, feature, unnest(range(coalesce(len(ints), len(floats), len(texts))))::INT AS value_no,
       kind, unnest(ints) AS int_value, unnest(floats) AS float_value, unnest(texts) AS text_value
FROM features"""


def scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read external TFRecord files as typed model input, using defaults for missing features."""
    input_dir = unpack_contents(
        read_table(spark, data_dir, "record_files"), new_scratch_path(spark, "records")
    )
    store = new_store(spark, "record-faults")
    valid_df = inspect_records.import_records(
        store, input_dir, preset("display").records
    )
    return with_archived_path(valid_df.withColumnRenamed("record_file", "path"))


def audit_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each TFRecord file has valid framing and checksums."""
    return records.audit_contents(read_table(spark, data_dir, "record_files"))


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each TFRecord feature's type and length, and report missing and NaN values."""
    files_df = read_table(spark, data_dir, "record_files", ["path"], RowCost.HEAVY)
    return inspect_records.infer_record_schema(records.features_of_contents(files_df))
