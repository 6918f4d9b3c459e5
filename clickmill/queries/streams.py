"""Queries that replay a table through a streaming job and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.vocabulary import build_vocabulary
from clickmill.plans.convert import lines_per_shard
from clickmill.presets import DISPLAY_ADS_SPEC
from clickmill.queries.files import VALIDATED_LOG_LINES
from clickmill.queries.scoring import load_scorer
from clickmill.queries.search_ads import VALID_IMPRESSIONS
from clickmill.queries.shared import (
    CATEGORIES,
    KEY,
    LABEL,
    NUMBERS,
    raw_logs_config,
    train_log,
    unlabelled_log,
)
from clickmill.queries.statements import cells
from clickmill.sources.delimited import LOG_FILE_PATTERN
from clickmill.sources.lines import stream_lines
from clickmill.sources.store import Store
from clickmill.sources.tables import read_table
from clickmill.sources.workspace import materialize, new_scratch_path
from clickmill.streaming import jobs
from clickmill.streaming.replay import estimate_files_per_batch, replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log files as a stream, and count the accepted and quarantined lines."""
    config = raw_logs_config(spark, data_dir)
    output_path = new_scratch_path(spark, "ingested")
    lines_df = stream_lines(
        spark,
        config.input,
        LOG_FILE_PATTERN,
        estimate_files_per_batch(spark, config.input),
    )
    jobs.ingest_logs(lines_df, output_path, config.schema, LABEL).awaitTermination()
    return lines_per_shard(Store(spark, output_path), LABEL)


INGESTED_LINES_SQL = f"""
SELECT shard, count(*) - count(reason) AS accepted,
       count(*) FILTER (reason IS NULL AND label = 1) AS clicked, count(reason) AS quarantined
FROM {VALIDATED_LOG_LINES} WHERE NOT blank GROUP BY shard"""


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label counts and running statistics per shard and numeric feature from a stream."""
    log_df = train_log(spark, data_dir)
    output_path = new_scratch_path(spark, "running-profile")
    numeric_df = log_df.select("shard", LABEL, *NUMBERS)
    replay(
        numeric_df,
        lambda stream_df: jobs.profile_numeric_features(
            stream_df, output_path, DISPLAY_ADS_SPEC
        ),
    )
    return Store(spark, output_path).read("profile")


RUNNING_PROFILE_SQL = f"""
SELECT shard, field, count(*) AS total, count(*) FILTER (label = 1) AS clicked,
       count(*) FILTER (label = 0) AS non_clicked, count(*) - count(value) AS nulls,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
       stddev_samp(value) AS stddev
FROM {cells("train_log", NUMBERS, "shard, label")} GROUP BY shard, field"""


def stream_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect streamed tokens that are not in the training vocabulary, for the next model."""
    vocab_df = materialize(
        build_vocabulary(train_log(spark, data_dir), CATEGORIES), "vocabulary"
    )
    log_df = unlabelled_log(spark, data_dir)
    output_path = new_scratch_path(spark, "new-tokens")
    replay(
        log_df.select(KEY, *CATEGORIES),
        lambda stream_df: jobs.collect_new_tokens(
            stream_df, output_path, vocab_df, CATEGORIES, KEY
        ),
    )
    return jobs.new_tokens(Store(spark, output_path))


NEW_TOKENS_SQL = f"""
SELECT field, value AS token, count(*) AS row_count, min(row_id) AS first_row_id
FROM {cells("test_log", CATEGORIES, "row_id")}
ANTI JOIN {cells("train_log", CATEGORIES)} USING (field, value)
WHERE value != '__MISSING__' GROUP BY field, value"""


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed impressions with the saved model, writing each prediction exactly once."""
    log_df = unlabelled_log(spark, data_dir)
    scorer = load_scorer(spark, data_dir)
    output_path = new_scratch_path(spark, "predictions")
    replay(
        log_df, lambda stream_df: jobs.score_impressions(stream_df, output_path, scorer)
    )
    return Store(spark, output_path).read("predictions")


def stream_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly CTR per channel and position from a stream with duplicate and late rows."""
    log_df = read_table(spark, data_dir, "search_log")
    output_path = new_scratch_path(spark, "click-rates")
    replay(
        log_df,
        lambda stream_df: jobs.aggregate_hourly_click_rates(stream_df, output_path),
    )
    return Store(spark, output_path).read("click_rates")


HOURLY_CLICK_RATES_SQL = f"""
SELECT date_trunc('hour', shown_at) AS hour_start, channel_id, ad_position, count(*) AS imp,
       sum(clicked)::BIGINT AS clk, avg(clicked) AS ctr
FROM {VALID_IMPRESSIONS} GROUP BY ALL"""
