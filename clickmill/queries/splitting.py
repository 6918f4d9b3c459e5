"""Queries that sample the log and split it into folds, epochs and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import splitting
from clickmill.operators.counting import label_counts
from clickmill.plans.folds import read_folds, write_folds
from clickmill.queries.shared import (
    CLASS_WEIGHTS,
    FOLDS,
    KEY,
    LABEL,
    new_store,
    train_log,
    unlabelled_log,
)
from clickmill.queries.statements import LOG_WITH_FOLDS
from clickmill.sources.store import Overwrite
from clickmill.sources.tables import RowCost
from clickmill.sources.workspace import new_scratch_path

EPOCHS = 5
BATCH_SIZE = 128


def union_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled training week with the following unlabelled day."""
    return splitting.union_datasets(
        [train_log(spark, data_dir), unlabelled_log(spark, data_dir)]
    )


COMBINED_LOGS_SQL = "SELECT * FROM train_log UNION ALL BY NAME SELECT * FROM test_log"


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly downsample non-clicks to about the click count, then store and return the result."""
    store = new_store(spark, "balanced")
    balanced_df = splitting.balance_classes(train_log(spark, data_dir), LABEL, KEY)
    store.commit({"log": Overwrite(balanced_df)})
    return store.read("log").select(KEY, "shard", LABEL)


def random_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ten random folds as TFRecord datasets and read the rows back."""
    output_dir = new_scratch_path(spark, "folds")
    folds_df = splitting.with_random_fold(
        train_log(spark, data_dir, RowCost.HEAVY), KEY, FOLDS
    )
    write_folds(folds_df, output_dir)
    return read_folds(spark, output_dir, folds_df.select(KEY, "shard", LABEL).schema)


def partition_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign whole shards to folds in round-robin order."""
    return splitting.shard_folds(train_log(spark, data_dir), FOLDS)


SHARD_FOLDS_SQL = f"SELECT DISTINCT shard, fold FROM {LOG_WITH_FOLDS}"


def write_shard_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as Parquet partitioned by shard-level fold and return label counts per fold."""
    folds_df = splitting.with_shard_fold(train_log(spark, data_dir), FOLDS)
    store = new_store(spark, "folds")
    store.commit({"log": Overwrite(folds_df, "fold")})
    return label_counts(store.read("log"), LABEL, ["fold"])


FOLD_LABEL_COUNTS_SQL = f"""
SELECT fold, count(*) AS total, count(*) FILTER (label = 1) AS clicked,
       count(*) FILTER (label = 0) AS non_clicked
FROM {LOG_WITH_FOLDS} GROUP BY fold"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row the class weight for its label."""
    log_df = train_log(spark, data_dir).select(KEY, LABEL)
    return splitting.with_class_weight(log_df, LABEL, CLASS_WEIGHTS)


_WEIGHT = "(CASE label WHEN 0 THEN 0.25 WHEN 1 THEN 0.75 END)::DOUBLE"

CLASS_WEIGHTS_SQL = f"SELECT row_id, label, {_WEIGHT} AS weight FROM train_log"


def holdout_split(spark: SparkSession, data_dir: str, held_out: int = 0) -> DataFrame:
    """Hold out one shard-level fold and return each row's fold, train/validation role and weight."""
    folds_df = splitting.with_shard_fold(train_log(spark, data_dir), FOLDS)
    split_df = splitting.with_holdout_split(folds_df, held_out, LABEL, CLASS_WEIGHTS)
    return split_df.select(KEY, "fold", "role", "weight")


HOLDOUT_SPLIT_SQL = f"""
SELECT row_id, fold, if(fold = 0, 'validation', 'train') AS role,
       if(fold = 0 AND label IN (0, 1), 1, {_WEIGHT}) AS weight
FROM {LOG_WITH_FOLDS}"""


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the ordered log for five epochs in batches of 128, dropping any final partial batch."""
    return splitting.epoch_batches(
        train_log(spark, data_dir).select(KEY), KEY, EPOCHS, BATCH_SIZE
    )


EPOCH_BATCHES_SQL = """
SELECT epoch, row_id, running // 128 AS batch_no, (running % 128)::INT AS place
FROM (SELECT *, row_number() OVER (ORDER BY epoch, row_id) - 1 AS running
      FROM (SELECT row_id, unnest(range(5))::INT AS epoch FROM train_log))
QUALIFY count(*) OVER (PARTITION BY batch_no) = 128"""


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's position in a new random permutation for each of five epochs."""
    return splitting.shuffle_rows(train_log(spark, data_dir).select(KEY), KEY, EPOCHS)
