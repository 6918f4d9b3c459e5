"""File preparation jobs: shard logs, quarantine invalid lines and convert exports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.config import JobConfig
from clickmill.functions.sql import named_expressions, quote, with_expressions
from clickmill.operators.ordering import SLICE, with_slices
from clickmill.operators.splitting import with_new_shard
from clickmill.plans.inputs import log_schema
from clickmill.sources.delimited import (
    LOG_FILE_PATTERN,
    changed_tokens,
    format_log_line,
    parse_quoted,
    shard_folder,
    validate_logs,
)
from clickmill.sources.files import FILE_COLUMN, write_column
from clickmill.sources.lines import glob_to_regex, read_lines
from clickmill.sources.records import write_record_files
from clickmill.sources.store import Append, TableWrite, Overwrite, Store
from clickmill.sources.tables import create_local_dataframe
from clickmill.sources.workspace import cached, materialize
from clickmill.spec import RecordField

LINES_PER_RECORD_FILE = 200_000
CHANGED_TOKENS = "changed_tokens"
_LINE_IF_INVALID = "if(reason IS NULL, NULL, line)"

logger = logging.getLogger(__name__)


def split_log(
    df: DataFrame, output: str, lines: int, key: str, columns: Sequence[str]
) -> DataFrame:
    """Write a log in key order to shard folders of ``lines`` lines, returning each row's location.

    Original values of tokens that the format cannot represent are saved alongside the shards in
    the ``changed_tokens`` table.
    """
    columns = {"_text": format_log_line(columns), "_changed": changed_tokens(columns)}
    sharded = _write_shards(df, [key], columns, output, lines)
    path = f"{output}/{CHANGED_TOKENS}"
    location_cols = quote(key), "new_shard", "new_line_no AS line_no"
    sharded.selectExpr(*location_cols, "inline(_changed)").write.parquet(path)
    changed_count = df.sparkSession.read.parquet(path).count()
    logger.info("recorded %d changed tokens in %s", changed_count, path)
    return sharded.drop("_changed")


def split_files(
    spark: SparkSession, root: str, pattern: str, output: str, lines: int
) -> DataFrame:
    """Shard the text files under ``root`` that match ``pattern``, as in :func:`split_log`."""
    lines_df = read_lines(spark, root, glob_to_regex(pattern))
    columns = {"_text": r"concat(line, '\n')"}
    return _write_shards(lines_df, ["path", "line_no"], columns, output, lines)


def run_validate(spark: SparkSession, config: JobConfig) -> Store:
    """Write valid log lines to a typed table and quarantine invalid ones with a reason."""
    store = Store(spark, config.folder("validated"))
    lines = read_lines(spark, config.input, LOG_FILE_PATTERN)
    validate_and_store_lines(
        store, lines, log_schema(spark, config), config.roles.label, Overwrite
    )
    return store


def validate_and_store_lines(
    store: Store,
    lines: DataFrame,
    schema: StructType,
    label: str,
    write_mode: type[TableWrite] = Append,
    **notes,
) -> None:
    """Parse valid lines into ``accepted`` and write the rest to ``quarantine`` with a reason."""
    lineage_cols = [name for name in lines.columns if name != "line"]
    validated = with_expressions(
        validate_logs(lines, schema, label), line=_LINE_IF_INVALID
    )
    accepted = validated.filter("reason IS NULL").select(
        *lineage_cols, "shard", *schema.names
    )
    rejected = validated.filter("reason IS NOT NULL").select(
        *lineage_cols, "shard", "reason", "field", "line"
    )
    with cached(validated):
        store.commit(
            {
                "accepted": write_mode(accepted, "shard"),
                "quarantine": write_mode(rejected),
            },
            **notes,
        )


def lines_per_shard(store: Store, label: str) -> DataFrame:
    """Return ``(shard, accepted, clicked, quarantined)`` counts for all lines validated so far."""
    # Accepted lines always have label 0 or 1, so a null label marks a quarantined line.
    lines = create_local_dataframe(store.spark, [], "shard int, label bigint")
    if store.version:
        accepted = store.read("accepted").select("shard", label)
        lines = lines.union(accepted).union(
            store.read("quarantine").selectExpr("shard", "NULL")
        )
    counts = named_expressions(
        accepted="count(label)",
        clicked="count_if(label = 1)",
        quarantined="count_if(label IS NULL)",
    )
    return lines.groupBy("shard").agg(*counts)


def convert_files(
    spark: SparkSession,
    root: str,
    pattern: str,
    fields: Sequence[RecordField],
    output: str,
    delimiter: str = ",",
    skip_lines: int = 1,
    lines_per_file: int = LINES_PER_RECORD_FILE,
) -> DataFrame:
    """Convert files under ``root`` that match a glob such as ``export/*.csv`` to TFRecords."""
    lines = read_lines(spark, root, glob_to_regex(pattern))
    return convert_lines(lines, fields, output, delimiter, skip_lines, lines_per_file)


def convert_lines(
    lines: DataFrame,
    fields: Sequence[RecordField],
    output: str,
    delimiter: str = ",",
    skip_lines: int = 1,
    lines_per_file: int = LINES_PER_RECORD_FILE,
) -> DataFrame:
    """Write numbered lines to ``<output>/records`` and malformed ones to ``<output>/rejected``.

    Each chunk of ``lines_per_file`` lines in an input file produces one TFRecord file, in line
    order. Returns every line that is neither skipped nor empty, with its fields and ``out_file``
    or a rejection ``reason``.
    """
    field_names = [field.name for field in fields]
    parsed = parse_quoted(
        lines.filter(f"line_no > {skip_lines} AND line != ''"), fields, delimiter
    )
    stem = "regexp_replace(substring_index(path, '/', -1), '(?<=.)[.][^.]*$', '')"
    file_no = f"(line_no - {skip_lines + 1}) div {lines_per_file}"
    out_file = f"if(reason IS NULL, concat({stem}, '.', {file_no}, '.tfrecord'), NULL)"
    validated = with_expressions(parsed, out_file=out_file, line=_LINE_IF_INVALID)
    validated = materialize(validated, "converted-lines")

    accepted = validated.filter("reason IS NULL").withColumnRenamed(
        "out_file", FILE_COLUMN
    )
    ordered = accepted.repartition(FILE_COLUMN).sortWithinPartitions(
        FILE_COLUMN, "path", "line_no"
    )
    row_count = write_record_files(
        ordered.select(FILE_COLUMN, *field_names), f"{output}/records"
    )
    rejected = validated.filter("reason IS NOT NULL").select(
        "path", "line_no", "reason", "line"
    )
    rejected.write.json(f"{output}/rejected")
    logger.info(
        "converted %d lines; rejected ones are listed in %s/rejected", row_count, output
    )
    return validated.select("path", "line_no", "reason", "out_file", *field_names)


def _write_shards(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    output: str,
    lines: int,
) -> DataFrame:
    """Write the ``_text`` expression in ``columns`` to shards, shuffling and sorting it only once.

    A shard that spans multiple sort slices gets one file per slice, with file names that sort in
    line order.
    """
    sliced = with_slices(df, (), [*map(quote, keys)])
    formatted = sliced.select(*keys, SLICE, *named_expressions(columns, _file_no=SLICE))
    sharded = with_new_shard(formatted, keys, lines)
    folder = shard_folder("new_shard")
    path_expr = (
        f"concat({folder}, '/raw/', {folder}, '-', lpad(_file_no, 5, '0'), '.txt')"
    )
    ordered = sharded.sortWithinPartitions(*keys)
    with_paths = with_expressions(ordered, {FILE_COLUMN: path_expr}).drop("_file_no")
    return write_column(with_paths, output, "_text")
