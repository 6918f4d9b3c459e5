"""Read and write folds as separate TFRecord datasets named ``fold1``, ``fold2`` and so on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.functions.sql import named_expressions, quote
from clickmill.sources.records import read_sound_records, record_fields, write_records


def write_folds(df: DataFrame, root: str) -> int:
    """Write each ``fold`` to its own folder in a single pass."""
    return write_records(df, root, folder="concat('fold', fold)", without=["fold"])


def read_folds(
    spark: SparkSession, root: str, schema: StructType, fold: int | None = None
) -> DataFrame:
    """Read all folds, or a single ``fold``, and cast the columns back to the original schema."""
    file_schema = StructType([field for field in schema if field.name != "fold"])
    folder = root if fold is None else f"{root}/fold{fold}"
    fold_expr = "int(substring(substring_index(record_file, '/', 1), 5))"
    casts = {
        f.name: f"cast({quote(f.name)} AS {f.dataType.simpleString()})"
        for f in file_schema
    }
    records = read_sound_records(spark, folder, record_fields(file_schema))
    return records.select(
        *named_expressions(casts, fold=fold_expr if fold is None else str(fold))
    )
