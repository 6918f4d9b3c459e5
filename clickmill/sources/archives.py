"""Restore files that were archived in a table, with one row per line or per file.

Archived paths may contain arbitrary characters, so they are percent-encoded on disk. This prevents
path traversal and stops files from being treated as hidden or compressed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickmill.functions.sql import literal, quote, with_expressions
from clickmill.sources.files import FILE_COLUMN, write_files
from clickmill.sources.lines import CHUNK_MARKER

LINES_PER_CHUNK = 250_000
_BOM = "\\ufeff"
# File name patterns that make Spark skip or decompress a file, mapped to their escape sequences.
_PATH_ESCAPES = {
    "(?<![^/])[.]": "%2E",
    "(?<![^/])_": "%5F",
    "(?i)[.](?=(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$)": "%2E",
}


def unpack_lines(
    lines_df: DataFrame, root: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> str:
    """Write rows of ``(path, line_no, line)`` as text files under ``root``, and return ``root``.

    Lines missing from the archive are written as empty lines to preserve line numbers.
    """
    chunked_df = with_expressions(
        lines_df,
        first=f"greatest(line_no - 1, 0) div {lines_per_chunk} * {lines_per_chunk} + 1",
    )
    suffix = f"if(first > 1, concat('{CHUNK_MARKER}', first), '')"
    with_filename_df = with_expressions(
        chunked_df, {FILE_COLUMN: f"concat({_escape_path('path')}, {suffix})"}
    )
    prev_line_no = f"coalesce(lag(line_no) OVER (PARTITION BY {FILE_COLUMN} ORDER BY line_no), first - 1)"
    # Spark strips a file's leading byte-order mark, so add a second one to preserve the original.
    extra_bom = f"if(line_no = first AND startswith(line, '{_BOM}'), '{_BOM}', '')"
    text_expr = rf"concat(repeat('\n', int(line_no - {prev_line_no} - 1)), {extra_bom}, line, '\n')"
    sorted_df = with_expressions(with_filename_df, text=text_expr).sortWithinPartitions(
        FILE_COLUMN, "line_no"
    )
    write_files(sorted_df.select(FILE_COLUMN, "text"), root)
    return root


def unpack_contents(files_df: DataFrame, root: str) -> str:
    """Write rows of ``(path, content)`` as files under ``root``, and return ``root``."""
    write_files(
        files_df.selectExpr(f"{_escape_path('path')} AS {FILE_COLUMN}", "content"), root
    )
    return root


def with_archived_path(df: DataFrame, column: str = "path") -> DataFrame:
    """Decode the relative paths of unpacked files back to their original archive paths."""
    return with_expressions(df, {column: f"url_decode({quote(column)})"})


def _escape_path(path_expr: str) -> str:
    escaped_expr = f"regexp_replace(url_encode({path_expr}), '(?<!^|%2F)%2F(?!$)', '/')"
    for pattern, replacement in _PATH_ESCAPES.items():
        escaped_expr = (
            f"regexp_replace({escaped_expr}, {literal(pattern)}, '{replacement}')"
        )
    return escaped_expr
