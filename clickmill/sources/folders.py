"""File utilities for any file system accessible from the Spark session."""

from __future__ import annotations

import contextlib
import json
import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by executors."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_content_summary(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path, and their total size in bytes."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return the number of row groups in the Parquet file at ``uri``."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = _resolve_filesystem(spark, unquote(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with contextlib.closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a new JSON file atomically, so that readers never see a partial file."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    _, temp_path = _resolve_filesystem(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} exists already")


class ManagedFolders:
    """Generates and tracks unique folder paths; cleanup only ever deletes tracked paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def new(self, parent: str, prefix: str) -> str:
        """Return a unique folder path under ``parent`` and track it for cleanup."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex[:16]}"
        self._made.append(path)
        return path

    def discard(self, but: Collection[str] = ()) -> None:
        """Delete all tracked folders except those listed in ``but``."""
        for path in self._made:
            if path not in but:
                file_system, hadoop_path = _resolve_filesystem(self._spark, path)
                file_system.delete(hadoop_path, True)
        self._made = [path for path in self._made if path in but]
