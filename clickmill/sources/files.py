"""Read and write explicitly named files directly from Spark tasks.

Spark's built-in writers determine the file names and formats. Shard folders and record files need
exact control over both, so each task streams its rows directly to their target files.
"""

from __future__ import annotations

import contextlib
import itertools
import posixpath
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame

from clickmill.functions.sql import named_expressions
from clickmill.sources import folders
from clickmill.sources.buffers import to_buffer_and_offsets
from clickmill.sources.workspace import materialize

FILE_COLUMN = "_file"
COMPLETION_MARKER = "_SUCCESS"
# Encoding rows as records uses roughly ten times their size in memory.
ENCODE_BATCH_BYTES = 1 << 20
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path, for use inside a task."""
    scheme, location = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def can_resolve_filesystem(uri: str) -> bool:
    """Return whether :func:`resolve_filesystem` resolves the URI to an existing path.

    Some file systems are accessible only through Spark's readers.
    """
    try:
        file_system, path = resolve_filesystem(uri)
        return file_system.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def relative_to(path_expr: str, qualified_root: str) -> str:
    """Return SQL that makes a qualified path relative to a root folder."""
    _, location = qualified_root.split(":", 1)
    depth = len([segment for segment in location.split("/") if segment])
    return f"regexp_replace({path_expr}, '^[^:]*:(?:/++[^/]++){{{depth}}}/', '')"


def write_files(
    df: DataFrame, root: str, encode: Callable[[pa.RecordBatch], pa.Array] | None = None
) -> int:
    """Write each row's bytes to the file under ``root`` given by its ``_file`` column.

    Each file's rows must be contiguous within a single partition. ``encode`` converts the other
    columns to one binary value per row; by default, a single such column is expected. Files are
    renamed into place only when complete, so task retries are safe. A ``_SUCCESS`` marker is
    written once the folder is complete. Returns the number of rows written.
    """
    output_uri = _prepare_output_folder(df, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, is_file_start in _write_runs(
            output_uri, batches, encode or (lambda batch: batch[0])
        ):
            yield pa.record_batch(
                {
                    FILE_COLUMN: run[FILE_COLUMN][:1],
                    "begins": [is_file_start],
                    "n": [len(run)],
                }
            )

    return _commit_output(
        df.mapInArrow(
            write_partition, f"{FILE_COLUMN} string, begins boolean, n bigint"
        ),
        root,
    )


def write_column(df: DataFrame, root: str, content_column: str) -> DataFrame:
    """Write ``content_column`` like :func:`write_files`; return the other columns, materialized."""
    output_uri = _prepare_output_folder(df, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, is_file_start in _write_runs(
            output_uri, batches, lambda batch: batch[content_column]
        ):
            file_start_mask = pa.array(np.arange(len(run)) < is_file_start)
            yield run.drop_columns([content_column]).append_column(
                "_begins", file_start_mask
            )

    schema = f"{df.drop(content_column).schema.toDDL()}, _begins boolean"
    passthrough_df = materialize(df.mapInArrow(write_partition, schema), "written")
    _commit_output(
        passthrough_df.selectExpr(FILE_COLUMN, "_begins AS begins", "1L AS n"), root
    )
    return passthrough_df.drop(FILE_COLUMN, "_begins")


def _prepare_output_folder(df: DataFrame, root: str) -> str:
    if folders.children(df.sparkSession, root):
        raise FileExistsError(f"{root} is not empty")
    return folders.qualify_path(df.sparkSession, root)


def _commit_output(runs_df: DataFrame, root: str) -> int:
    """Check that no file was opened twice, write the ``_SUCCESS`` marker, and count the rows."""
    agg_exprs = named_expressions(
        files="count_if(begins)",
        names=f"count(DISTINCT {FILE_COLUMN})",
        rows="coalesce(sum(n), 0)",
    )
    file_count, distinct_name_count, row_count = runs_df.agg(*agg_exprs).first()
    if file_count != distinct_name_count:
        raise ValueError("the rows of one file must follow each other in one partition")
    totals = {"files": file_count, "rows": row_count}
    folders.write_json(runs_df.sparkSession, f"{root}/{COMPLETION_MARKER}", totals)
    return row_count


def _write_runs(
    root: str,
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.RecordBatch], pa.Array],
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Write each run of consecutive rows for the same file, and yield ``(run, is_file_start)``."""

    def iter_runs() -> Iterator[tuple[str, pa.RecordBatch, pa.Array]]:
        for batch in itertools.chain.from_iterable(map(_slice_batch, batches)):
            encoded = encode(batch.drop_columns([FILE_COLUMN]))
            filenames = pc.run_end_encode(batch[FILE_COLUMN])
            bounds = itertools.pairwise([0, *filenames.run_ends.to_pylist()])
            for filename, (start, end) in zip(filenames.values.to_pylist(), bounds):
                yield filename, batch[start:end], encoded[start:end]

    for filename, file_runs in itertools.groupby(iter_runs(), key=lambda run: run[0]):
        with _open_atomic_output(root, filename) as stream:
            for i, (_, run, values) in enumerate(file_runs):
                stream.write(to_buffer_and_offsets(values)[0])
                yield run, i == 0


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of at most ``ENCODE_BATCH_BYTES`` bytes, or of one oversized row."""
    if len(batch) <= 1 or batch.nbytes <= ENCODE_BATCH_BYTES:
        yield batch
    else:
        yield from _slice_batch(batch[: len(batch) // 2])
        yield from _slice_batch(batch[len(batch) // 2 :])


@contextlib.contextmanager
def _open_atomic_output(root: str, filename: str) -> Iterator[pa.NativeFile]:
    if filename is None or {"", ".", ".."} & set(filename.split("/")):
        raise ValueError(f"{filename!r} does not name a file below the output folder")
    file_system, path = resolve_filesystem(f"{root}/{filename}")
    parent_dir = posixpath.dirname(path)
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)
