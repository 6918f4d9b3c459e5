"""Read Parquet tables and create small DataFrames from local values."""

from __future__ import annotations

import enum
import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.session import configure_session
from clickmill.sources import folders

# Maximum row group size. A Parquet read cannot be split more finely than its row groups.
ROW_GROUP_BYTES = 128 << 20
MIN_SPLIT_BYTES = 4 << 20


class RowCost(enum.IntEnum):
    """A job's per-row processing cost, expressed as the target Parquet bytes per task."""

    LIGHT = ROW_GROUP_BYTES
    MODERATE = 2 << 20
    HEAVY = 128 << 10


def read_parquet(
    spark: SparkSession,
    path: str,
    key_cols: Sequence[str] = (),
    row_cost: RowCost = RowCost.LIGHT,
) -> DataFrame:
    """Read a Parquet table.

    A table with far too few row groups to use all cores is repartitioned by its unique key
    ``key_cols`` if ``row_cost`` justifies the shuffle. A large table is never shuffled.
    """
    df = configure_session(spark).read.parquet(path)
    if row_cost != RowCost.LIGHT:
        num_files, size_bytes = folders.get_content_summary(spark, path)
        num_partitions = min(
            spark.sparkContext.defaultParallelism, size_bytes // row_cost
        )
        is_small = num_partitions > max(num_files, size_bytes // ROW_GROUP_BYTES)
        if is_small and num_partitions > 2 * _estimate_read_partitions(df, size_bytes):
            return df.repartition(num_partitions, *key_cols)
    return df


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    key_cols: Sequence[str] = (),
    row_cost: RowCost = RowCost.LIGHT,
) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``; see :func:`read_parquet`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", key_cols, row_cost)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _estimate_read_partitions(df: DataFrame, size_bytes: int) -> int:
    """Estimate the number of non-empty input partitions for a table with only a few files."""
    num_row_groups = sum(
        folders.count_row_groups(df.sparkSession, file) for file in df.inputFiles()
    )
    return min(num_row_groups, math.ceil(size_bytes / MIN_SPLIT_BYTES))
