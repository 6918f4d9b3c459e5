"""Table readers and configuration shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.config import JobConfig
from clickmill.presets import DISPLAY_ADS_SPEC, preset
from clickmill.sources.archives import unpack_lines
from clickmill.sources.store import Store
from clickmill.sources.tables import RowCost, read_table
from clickmill.sources.workspace import new_scratch_path

KEY = "row_id"
LABEL = DISPLAY_ADS_SPEC.label
NUMBERS = DISPLAY_ADS_SPEC.numbers
CATEGORIES = DISPLAY_ADS_SPEC.categories
FIELDS = DISPLAY_ADS_SPEC.fields
CLASS_WEIGHTS = (0.25, 0.75)
FOLDS = 10


def train_log(
    spark: SparkSession, data_dir: str, row_cost: RowCost = RowCost.LIGHT
) -> DataFrame:
    """Read the labelled display-ad log."""
    return read_table(spark, data_dir, "train_log", [KEY], row_cost)


def unlabelled_log(
    spark: SparkSession, data_dir: str, row_cost: RowCost = RowCost.LIGHT
) -> DataFrame:
    """Read the unlabelled display-ad log for the day after the training period."""
    return read_table(spark, data_dir, "test_log", [KEY], row_cost)


def new_store(spark: SparkSession, name: str) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, name))


def table_config(spark: SparkSession, data_dir: str, **overrides) -> JobConfig:
    """Build a job config for the labelled log with a new working directory."""
    paths = {
        "input": f"{data_dir}/train_log.parquet",
        "work_dir": new_scratch_path(spark, "job"),
    }
    return preset("display_table", **paths, **overrides)


def raw_logs_config(
    spark: SparkSession, data_dir: str, preset_name: str = "display"
) -> JobConfig:
    """Unpack the archived log files and build a job config for them with a new working directory."""
    logs_dir = unpack_lines(
        read_table(spark, data_dir, "raw_lines"), new_scratch_path(spark, "logs")
    )
    return preset(preset_name, input=logs_dir, work_dir=new_scratch_path(spark, "job"))
