"""Queries that build, merge, extend and apply vocabularies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import vocabulary
from clickmill.operators.splitting import union_datasets, with_shard_fold
from clickmill.plans.profile import run_profile
from clickmill.plans.vocabularies import (
    VOCABULARY,
    extend_vocabulary,
    run_merge_vocabularies,
)
from clickmill.presets import DISPLAY_ADS_SPEC
from clickmill.queries.shared import (
    CATEGORIES,
    FOLDS,
    KEY,
    new_store,
    table_config,
    train_log,
    unlabelled_log,
)
from clickmill.queries.statements import LOG_WITH_FOLDS, cells, pivot_fields
from clickmill.sources.store import Overwrite
from clickmill.sources.tables import RowCost
from clickmill.sources.workspace import materialize


def build_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary per shard and categorical feature."""
    return vocabulary.build_vocabulary(
        train_log(spark, data_dir), CATEGORIES, ["shard"]
    )


SHARD_VOCABULARIES_SQL = f"""
SELECT DISTINCT shard, field, unnest([coalesce(value, '__MISSING__'), '__MISSING__']) AS token
FROM {cells("train_log", CATEGORIES, "shard")}"""


def vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical feature's vocabulary size and missing token over the whole log."""
    vocab_df = vocabulary.build_vocabulary(train_log(spark, data_dir), CATEGORIES)
    return vocabulary.vocabulary_sizes(vocab_df)


VOCABULARY_SIZES_SQL = f"""
SELECT field, count(DISTINCT token) AS vocab_size, '__MISSING__' AS missing_token
FROM ({SHARD_VOCABULARIES_SQL}) GROUP BY field"""


def merge_vocabs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save per-shard vocabularies, then merge them into one indexed vocabulary per feature."""
    config = table_config(spark, data_dir, roles=replace(DISPLAY_ADS_SPEC, numbers=()))
    run_profile(spark, config)
    return run_merge_vocabularies(spark, config).read(VOCABULARY)


MERGED_VOCABULARY_SQL = f"""
SELECT field, token, row_number() OVER (PARTITION BY field ORDER BY token) AS idx,
       count(*) AS shards
FROM ({SHARD_VOCABULARIES_SQL}) GROUP BY field, token"""


def merge_vocabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and index the training and test vocabularies, counting the logs each token is in."""
    log_dfs = (train_log(spark, data_dir), unlabelled_log(spark, data_dir))
    combined_df = union_datasets(
        [vocabulary.build_vocabulary(log_df, CATEGORIES) for log_df in log_dfs]
    )
    return vocabulary.merge_vocabularies(combined_df).withColumnRenamed(
        "shards", "logs"
    )


JOINT_VOCABULARY_SQL = f"""
SELECT field, token, row_number() OVER (PARTITION BY field ORDER BY token) AS idx,
       count(DISTINCT log) AS logs
FROM (SELECT log, field, unnest([coalesce(value, '__MISSING__'), '__MISSING__']) AS token
      FROM (SELECT 1 AS log, * FROM {cells("train_log", CATEGORIES)}
            UNION ALL SELECT 2, * FROM {cells("test_log", CATEGORIES)}))
GROUP BY field, token"""


def vocab_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tokens in unlabelled rows to training vocabulary indexes, using 0 for unknown tokens."""
    vocab_df = vocabulary.build_vocabulary(train_log(spark, data_dir), CATEGORIES)
    index_df = materialize(vocabulary.index_by_token(vocab_df), "vocabulary")
    unlabelled_df = unlabelled_log(spark, data_dir).select(KEY, *CATEGORIES)
    return vocabulary.look_up_indexes(unlabelled_df, index_df, CATEGORIES, KEY)


TOKEN_INDEXES_SQL = f"""
SELECT row_id, {pivot_fields("coalesce(idx, 0)", CATEGORIES)}
FROM (SELECT *, coalesce(value, '__MISSING__') AS token
      FROM {cells("test_log", CATEGORIES, "row_id")})
LEFT JOIN ({MERGED_VOCABULARY_SQL}) USING (field, token) GROUP BY row_id"""


def index_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each feature's tokens by descending frequency, and save the index and encoded log."""
    log_df = train_log(spark, data_dir)
    store = new_store(spark, "indexed")
    store.commit(
        {"index": Overwrite(vocabulary.index_by_frequency(log_df, CATEGORIES))}
    )
    index_df = store.read("index")
    log_df = train_log(spark, data_dir, RowCost.MODERATE)
    store.commit(
        {
            "log": Overwrite(
                vocabulary.look_up_indexes(log_df, index_df, CATEGORIES, KEY)
            )
        }
    )
    return index_df


FREQUENCY_INDEX_SQL = f"""
SELECT field, token, count(*) AS row_count,
       row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, token) - 1 AS idx
FROM (SELECT field, coalesce(value, '__MISSING__') AS token FROM {cells("train_log", CATEGORIES)})
GROUP BY field, token"""


def extend_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored vocabulary incrementally from the lower, then the upper half of the shards."""
    log_df = train_log(spark, data_dir)
    store = new_store(spark, VOCABULARY)
    midpoint = log_df.selectExpr(
        "coalesce(floor((bigint(min(shard)) + max(shard)) / 2), 0)"
    ).first()[0]
    for shard_filter in (f"shard <= {midpoint}", f"shard > {midpoint}"):
        extend_vocabulary(store, log_df.filter(shard_filter), CATEGORIES)
    return store.read(VOCABULARY)


EXTENDED_VOCABULARY_SQL = f"""
SELECT field, token, row_number() OVER (PARTITION BY field ORDER BY first_shard NULLS FIRST, token)
           AS idx, first_shard
FROM (SELECT field, token, min(shard) FILTER (token != '__MISSING__') AS first_shard
      FROM ({SHARD_VOCABULARIES_SQL}) GROUP BY field, token)"""


def fold_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each held-out fold's out-of-vocabulary rate against the other folds' vocabulary."""
    log_df = with_shard_fold(train_log(spark, data_dir), FOLDS)
    return vocabulary.unknown_tokens_by_fold(log_df, CATEGORIES)


UNKNOWN_TOKENS_SQL = f"""
WITH v AS (
    SELECT *,
           value IS NOT NULL AND count(DISTINCT fold) OVER (PARTITION BY field, value) = 1 AS alone,
           count(DISTINCT value) OVER (PARTITION BY field) AS all_tokens
    FROM {cells(LOG_WITH_FOLDS, CATEGORIES, "fold")}
)
SELECT fold, field, max(all_tokens) - count(DISTINCT value) FILTER (alone) AS train_tokens,
       count(value) AS present, count(DISTINCT value) FILTER (alone) AS unknown_tokens,
       count(*) FILTER (alone) AS unknown_rows, unknown_rows / nullif(present, 0) AS unknown_share
FROM v GROUP BY fold, field"""
