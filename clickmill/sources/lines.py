"""Read directories of text files as ``(path, line_no, line)``, with paths relative to the root.

A very large file may continue in chunks named ``<file>@<first line number>``, so that multiple
tasks can write it in parallel. The chunks are read back as a single logical file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.parsing import matches
from clickmill.functions.sql import named_expressions, with_expressions
from clickmill.operators.joins import attach
from clickmill.session import set_defaults, configure_session
from clickmill.sources import folders
from clickmill.sources.files import relative_to
from clickmill.sources.workspace import materialize

CHUNK_MARKER = "@"
_LINE = "value AS line"
_CHUNK_SUFFIX = f"'{CHUNK_MARKER}([0-9]+)$'"


def glob_to_regex(glob: str) -> str:
    """Convert a glob such as ``export/*.csv`` to a regex; only ``**`` spans directories."""
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    return "".join(
        wildcards.get(part, re.escape(part)) for part in re.split(r"(\*\*|\*|\?)", glob)
    )


def read_lines(
    spark: SparkSession, root: str, pattern: str = ".*", numbered: bool = True
) -> DataFrame:
    """Read the lines of all files whose relative path fully matches a regex.

    Files are read in parallel splits. Assigning line numbers takes an extra pass to count the
    lines in each split.
    """

    def scan() -> DataFrame:
        text_df = (
            configure_session(spark).read.option("recursiveFileLookup", True).text(root)
        )
        return _filter_by_path(text_df, root, pattern, _LINE)

    if not numbered:
        return scan().select("path", "line")

    # Both passes must use the same splits, even if executors are added or removed in between.
    parallelism = spark.sparkContext.defaultParallelism
    set_defaults(spark, {"spark.sql.files.minPartitionNum": str(parallelism)})
    position_cols = named_expressions(
        _file="_metadata.file_path",
        _split="_metadata.file_block_start",
        _id="monotonically_increasing_id()",
    )
    splits = scan().select(*position_cols).groupBy("_file", "_split")
    splits = splits.agg(*named_expressions(_lines="count(*)", _first_id="min(_id)"))
    first_line = (
        f"coalesce(try_cast(regexp_extract(_file, {_CHUNK_SUFFIX}) AS bigint), 1)"
    )
    offset = "sum(_lines) OVER (PARTITION BY _file ORDER BY _split) - _lines"
    offsets_df = materialize(
        with_expressions(splits, _first_no=f"{first_line} + {offset}"), "splits"
    )
    lines_df = attach(
        scan().select("path", "line", *position_cols), offsets_df, ["_file", "_split"]
    )
    error_expr = "raise_error(concat(path, ' was changed or split anew while it was being read'))"
    in_split_range = "_id >= _first_id AND _id < _first_id + _lines"
    line_no = f"if({in_split_range}, _first_no + _id - _first_id, {error_expr})"
    return lines_df.select("path", *named_expressions(line_no=line_no), "line")


def list_files(spark: SparkSession, root: str, pattern: str = ".*") -> DataFrame:
    """Return the ``path`` and ``_metadata`` of matching non-empty files without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return _filter_by_path(files_df, root, pattern)


def stream_lines(
    spark: SparkSession, root: str, pattern: str = ".*", files_per_batch: int = 1000
) -> DataFrame:
    """Stream ``(path, line)`` rows from matching files as they arrive under ``root``."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return _filter_by_path(reader.text(root), root, pattern, _LINE).select(
        "path", "line"
    )


def _filter_by_path(df: DataFrame, root: str, pattern: str, *columns: str) -> DataFrame:
    """Filter by path using only file metadata, so Spark prunes other files without opening them."""
    decoded_path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    relative_path = relative_to(
        decoded_path, folders.qualify_path(df.sparkSession, root)
    )
    path = f"regexp_replace({relative_path}, {_CHUNK_SUFFIX}, '')"
    return df.filter(matches(path, pattern)).selectExpr(
        f"{path} AS path", *columns, "_metadata"
    )
