"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import contextlib
import functools
import gc
import posixpath
import re
import shutil
import tempfile
import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clickmill.sources.folders import ManagedFolders

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# Dictionary encoding is half the cost of a Parquet write and does not pay off for temporary tables.
FAST_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
# For rows holding megabytes of packed numbers; by default Parquet would buffer 100 in memory.
PACKED_WRITE_OPTIONS = FAST_WRITE_OPTIONS | {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_open_scopes: list[ManagedFolders] = []


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder below the shared folder named by ``spark.checkpoint.dir``."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    is_cluster = not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if not shared_dir:
        if is_cluster:
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = _get_local_checkpoint_dir()
    elif is_cluster and shared_dir.startswith("file:"):
        warnings.warn(
            f"{shared_dir} must be mounted on every machine of the cluster",
            stacklevel=1,
        )
    scope = _open_scopes[-1] if _open_scopes else ManagedFolders(spark)
    return scope.new(
        f"{shared_dir.rstrip('/')}/clickmill-{spark.sparkContext.applicationId}",
        purpose,
    )


@contextlib.contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit; they must not be read afterwards."""
    _open_scopes.append(ManagedFolders(spark))
    try:
        yield
    finally:
        _open_scopes.pop().discard()


@contextlib.contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary scratch folder; on exit, delete it and release finished shuffles."""
    scope = ManagedFolders(spark)
    try:
        yield scope.new(posixpath.dirname(new_scratch_path(spark, purpose)), purpose)
    finally:
        scope.discard()
        release_shuffles(spark)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger GC, since Spark removes shuffle files only once their plans are garbage collected."""
    gc.collect()
    spark._jvm.System.gc()


@contextlib.contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within this context; partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def materialize(
    df: DataFrame, purpose: str, options: Mapping[str, str] = FAST_WRITE_OPTIONS
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, truncating its lineage."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run an independent Spark action per item concurrently and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@functools.cache
def _get_local_checkpoint_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="clickmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
