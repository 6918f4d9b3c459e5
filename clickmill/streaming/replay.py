"""Replay a table as a stream to backfill the tables that a streaming job maintains."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from clickmill.session import unless_set
from clickmill.sources import folders
from clickmill.sources.workspace import FAST_WRITE_OPTIONS, new_scratch_path

REPLAY_BATCHES = 3


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Stream ``df`` to ``start_query`` in about ``num_batches`` batches, in arbitrary order."""
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "replay")
    batched_df = df.withColumn("delivery", monotonically_increasing_id() % num_batches)
    batched_df.write.options(**FAST_WRITE_OPTIONS).partitionBy("delivery").parquet(
        staging_dir
    )
    if not any(
        name.startswith("delivery=") for name in folders.children(spark, staging_dir)
    ):
        # Emit one batch even for empty input, so that the job creates its tables.
        df.limit(0).write.parquet(f"{staging_dir}/delivery=0")
    files_per_batch = estimate_files_per_batch(spark, staging_dir, num_batches)
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    # Streaming state partitions are never coalesced, so size the partition count to the data.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, files_per_batch // num_batches
    )
    with unless_set(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        query = start_query(reader.schema(df.schema).parquet(staging_dir))
    query.awaitTermination()


def estimate_files_per_batch(
    spark: SparkSession, path: str, num_batches: int = REPLAY_BATCHES
) -> int:
    """Return the files per trigger to read a completed folder in about ``num_batches`` batches."""
    num_files_with_marker, _ = folders.get_content_summary(spark, path)
    return max(1, math.ceil((num_files_with_marker - 1) / num_batches))
