"""Queries that profile a log: counts, statistics, distributions and stored profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from clickmill.operators import counting, distributions, sketches, statistics
from clickmill.operators.ordering import top_n_by_key, with_position
from clickmill.plans import profile
from clickmill.plans.explore import explore
from clickmill.plans.inputs import checksums
from clickmill.presets import DISPLAY_ADS_SPEC
from clickmill.queries.shared import (
    CATEGORIES,
    FIELDS,
    KEY,
    LABEL,
    NUMBERS,
    new_store,
    raw_logs_config,
    table_config,
    train_log,
    unlabelled_log,
)
from clickmill.queries.statements import (
    LOG_AS_TEXT,
    NULL_ACTIONS,
    RANKED_TOKENS,
    RAW_LOG,
    cells,
    for_each_field,
    numeric_statistics,
)
from clickmill.sources.store import Append, Store
from clickmill.sources.tables import RowCost


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicked, non-clicked and total rows per shard."""
    return counting.label_counts(train_log(spark, data_dir), LABEL, ["shard"])


LABEL_COUNTS_SQL = """
SELECT shard, count(*) AS total, count(*) FILTER (label = 1) AS clicked,
       count(*) FILTER (label = 0) AS non_clicked
FROM train_log GROUP BY shard"""


def label_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's impression count and share of the log."""
    return counting.label_ratio(train_log(spark, data_dir), LABEL)


LABEL_RATIO_SQL = """
SELECT label, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS ratio
FROM train_log GROUP BY label"""


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric field over the whole log."""
    return statistics.describe(train_log(spark, data_dir), NUMBERS).select(
        "field",
        "present",
        "nulls",
        "min_value",
        "max_value",
        "median",
        "mode",
        "mean",
        "stddev",
    )


NUMERIC_STATS_SQL = f"""
SELECT field, present, nulls, min_value, max_value, median, mode, mean, stddev
FROM {numeric_statistics()}"""


def mode_and_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode and null count of each numeric field per shard."""
    counts_df = counting.value_counts(train_log(spark, data_dir), NUMBERS, ["shard"])
    return statistics.modes(counts_df, ["shard"])


MODE_AND_NULLS_SQL = (
    f"SELECT shard, field, mode, nulls FROM {numeric_statistics(by='shard')}"
)


def null_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null percentages in the training and next-day logs, highest training rate first."""
    train_nulls_df, test_nulls_df = (
        counting.null_percentages(read_log(spark, data_dir), FIELDS).select(
            "field", "null_pct"
        )
        for read_log in (train_log, unlabelled_log)
    )
    joined_df = train_nulls_df.join(
        test_nulls_df.withColumnRenamed("null_pct", "next_day_pct"), "field"
    )
    return joined_df.orderBy(desc("null_pct"), "field")


_TEST_LOG_AS_TEXT = (
    f"(SELECT {for_each_field('{f}::VARCHAR AS {f}', FIELDS)} FROM test_log)"
)

NULL_PERCENTAGES_SQL = f"""
SELECT field, null_pct, floor(avg((value IS NULL)::INT) * 10000) / 100 AS next_day_pct
FROM {NULL_ACTIONS} JOIN {cells(_TEST_LOG_AS_TEXT, FIELDS)} USING (field) GROUP BY ALL"""


def null_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fields by null percentage and classify each as drop, flag or fill."""
    return counting.classify_by_null_rate(train_log(spark, data_dir), FIELDS)


NULL_ACTIONS_SQL = f"SELECT * FROM {NULL_ACTIONS}"


def missing_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each field's null and non-null click rates to show where missingness predicts clicks."""
    return counting.missing_by_label(train_log(spark, data_dir), FIELDS, LABEL)


MISSING_BY_LABEL_SQL = f"""
SELECT field, is_missing, count(*) FILTER (label = 1 AND (value IS NULL) = is_missing) AS clicked,
       count(*) FILTER (label = 0 AND (value IS NULL) = is_missing) AS non_clicked,
       clicked / nullif(clicked + non_clicked, 0) AS click_rate
FROM (SELECT *, unnest([true, false]) AS is_missing FROM {cells(LOG_AS_TEXT, FIELDS, "label")})
GROUP BY field, is_missing"""


def quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for each numeric field."""
    outlier_stats_df = statistics.count_outliers(train_log(spark, data_dir), NUMBERS)
    return outlier_stats_df.withColumnRenamed("median", "q2").select(
        "field",
        "present",
        "q1",
        "q2",
        "q3",
        "lower_fence",
        "upper_fence",
        "below",
        "above",
    )


QUARTILE_FENCES_SQL = f"""
SELECT field, present, q1, median AS q2, q3, lower_fence, upper_fence,
       count(*) FILTER (value < lower_fence) AS below,
       count(*) FILTER (value > upper_fence) AS above
FROM {numeric_statistics()} JOIN {cells("train_log", NUMBERS)} USING (field) GROUP BY ALL"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms with 10 and 50 bins for each numeric field."""
    log_df = train_log(spark, data_dir)
    return distributions.histograms(
        log_df, statistics.ranges(log_df, NUMBERS), [10, 50]
    )


_VALUES_WITH_RANGE = f"""(
    SELECT *, min(value) OVER own AS min_value, max(value) OVER own AS max_value,
           value::BIGINT - min_value AS above, nullif(max_value::BIGINT - min_value, 0) AS span
    FROM {cells("train_log", NUMBERS, "row_id")} WHERE value IS NOT NULL
    WINDOW own AS (PARTITION BY field))"""

HISTOGRAM_SQL = f"""
WITH counted AS (
    SELECT field, bins, min_value, max_value,
           least(coalesce(above * bins // span, 0), bins - 1) AS bin, count(*) AS found
    FROM (SELECT *, unnest([10, 50]) AS bins FROM {_VALUES_WITH_RANGE}) GROUP BY ALL
), grid AS (
    SELECT DISTINCT field, bins, min_value, max_value, unnest(range(bins))::INT AS bin FROM counted
)
SELECT field, bins, grid.bin, grid.min_value, grid.max_value, coalesce(found, 0) AS row_count
FROM grid LEFT JOIN counted USING (field, bins, bin)"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric fields where both are non-null."""
    return distributions.correlations(
        train_log(spark, data_dir, RowCost.MODERATE), NUMBERS
    )


CORRELATION_MATRIX_SQL = f"""
WITH v AS {cells("train_log", NUMBERS, "row_id")}
SELECT x.field AS field_x, y.field AS field_y, count(x.value + y.value::BIGINT) AS pairs,
       nullif(corr(x.value, y.value), 'NaN') AS r
FROM v x JOIN v y USING (row_id) GROUP BY ALL"""


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a scatter matrix as a 10-by-10 histogram for each pair of numeric fields."""
    log_df = train_log(spark, data_dir)
    return distributions.pair_density(log_df, statistics.ranges(log_df, NUMBERS))


PAIR_DENSITY_SQL = f"""
WITH v AS (
    SELECT row_id, field, least(coalesce(above * 10 // span, 0), 9)::INT AS bin
    FROM {_VALUES_WITH_RANGE}
)
SELECT x.field AS field_x, y.field AS field_y, x.bin AS bin_x, y.bin AS bin_y, count(*) AS row_count
FROM v x JOIN v y USING (row_id) WHERE x.field[2:]::INT < y.field[2:]::INT GROUP BY ALL"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's distinct count, skewness and ratios of unique, null and zero values."""
    return statistics.column_profile(
        train_log(spark, data_dir), (LABEL, *NUMBERS), CATEGORIES
    )


_PROFILE_RATIOS = """field, count(DISTINCT value) AS distinct_values,
       count(DISTINCT value) / nullif(count(value), 0) AS unique_share,
       (count(*) - count(value)) / count(*) AS missing_share"""

COLUMN_PROFILE_SQL = f"""
SELECT {_PROFILE_RATIOS}, count(*) FILTER (value = 0) / count(*) AS zero_share,
       CASE WHEN min(value) < max(value) THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS skewness
FROM (SELECT *, value - avg(value) OVER (PARTITION BY field) AS d
      FROM {cells("train_log", (LABEL, *NUMBERS))}) GROUP BY field
UNION ALL
SELECT {_PROFILE_RATIOS}, NULL, NULL FROM {cells("train_log", CATEGORIES)} GROUP BY field"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent tokens per categorical field with their cumulative coverage."""
    return counting.top_token_coverage(train_log(spark, data_dir), CATEGORIES, keep=20)


TOP_CATEGORIES_SQL = f"""
SELECT field, token_rank, token, row_count, row_count / present AS share,
       100 * sum(row_count) OVER (PARTITION BY field ORDER BY token_rank) / present AS coverage_pct
FROM {RANKED_TOKENS} WHERE token_rank <= 20"""


def top_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of non-null rows covered by each categorical field's top 20 tokens."""
    return counting.total_coverage(top_categories(spark, data_dir))


TOP_COVERAGE_SQL = f"""
SELECT field, max(coverage_pct) AS coverage_pct FROM ({TOP_CATEGORIES_SQL}) GROUP BY field"""


def head_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Preview the first ``count`` rows of the log in chronological order."""
    return top_n_by_key(train_log(spark, data_dir), KEY, count)


HEAD_ROWS_SQL = "SELECT * FROM train_log ORDER BY row_id LIMIT 10"


def explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exploratory analysis on the whole log before cleaning and store the data for each plot."""
    return explore(
        new_store(spark, "exploration"), train_log(spark, data_dir), DISPLAY_ADS_SPEC
    )


EXPLORATION_SQL = f"""
SELECT t.*, s.lower_fence, s.upper_fence, c.coverage_pct AS top20_pct
FROM {NULL_ACTIONS} t
LEFT JOIN {numeric_statistics()} s ON s.field = t.field AND action = 'fill'
LEFT JOIN ({TOP_COVERAGE_SQL}) c ON c.field = t.field AND action = 'fill'"""


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shard of the raw log files and store the result for downstream jobs."""
    return profile.profile_report(
        profile.run_profile(spark, raw_logs_config(spark, data_dir))
    )


def _shard_profiles(table: str) -> str:
    return f"""
WITH log AS (SELECT * FROM {table}), labels AS (
    SELECT shard, count(*) AS total, count(*) FILTER (label = 1) AS clicked,
           count(*) FILTER (label = 0) AS non_clicked FROM log GROUP BY shard
), fields AS (
    SELECT shard, field, nulls, min_value, max_value, median, mode, mean, stddev
    FROM {numeric_statistics("log", "shard")}
    UNION ALL BY NAME
    SELECT shard, field, count(*) - count(value) AS nulls,
           count(DISTINCT nullif(value, '__MISSING__')) + 1 AS vocab_size
    FROM {cells("log", CATEGORIES, "shard")} GROUP BY ALL
)
SELECT shard, field, total, clicked, non_clicked, fields.* EXCLUDE (shard, field)
FROM labels JOIN fields USING (shard)"""


SHARD_PROFILES_SQL = _shard_profiles(RAW_LOG)


def profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled log's per-shard profile and reload it as a downstream job would."""
    store = profile.run_profile(spark, table_config(spark, data_dir))
    return profile.profile_report(Store(spark, store.path))


STORED_PROFILE_SQL = _shard_profiles("train_log")


def refresh_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the first half of the log, then incrementally refresh the store with the rest."""
    log_df = train_log(spark, data_dir)
    store = new_store(spark, "profile")
    middle_row = (
        with_position(log_df.select(KEY), [KEY])
        .filter(f"position = {log_df.count() // 2}")
        .first()
    )
    first_half_df = (
        log_df.filter(f"{KEY} < {middle_row[KEY]}") if middle_row else log_df
    )
    for batch_id, snapshot_df in enumerate((first_half_df, log_df), 1):
        profile.refresh_profile(
            store,
            snapshot_df,
            DISPLAY_ADS_SPEC,
            checksums(snapshot_df, [KEY]),
            batch_id,
        )
    last_batch_df = store.read("deliveries").select("shard", "last_delivery")
    report_df = profile.profile_report(store).join(last_batch_df, "shard")
    return report_df.select(
        "shard",
        "field",
        "last_delivery",
        "total",
        "nulls",
        "median",
        "mode",
        "vocab_size",
    )


REFRESHED_PROFILE_SQL = f"""
SELECT shard, field, last_delivery, total, nulls, median, mode, vocab_size
FROM ({_shard_profiles("train_log")}) JOIN (
    SELECT shard, max(delivery) AS last_delivery
    FROM (SELECT shard, if(row_number() OVER (ORDER BY row_id) <= count(*) OVER () // 2, 1, 2)
                     AS delivery FROM train_log)
    GROUP BY shard
) USING (shard)"""


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric field, per shard and for the whole log."""
    return sketches.approximate_quartiles(train_log(spark, data_dir), NUMBERS)


def approx_vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary growth across shards from stored per-shard sketches."""
    store = new_store(spark, "token-sketches")
    sketches_df = sketches.token_sketches(train_log(spark, data_dir), CATEGORIES)
    store.commit({"sketches": Append(sketches_df)})
    return sketches.vocabulary_growth(store.read("sketches"))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for tokens that make up at least about 1% of their categorical field."""
    return sketches.frequent_tokens(train_log(spark, data_dir), CATEGORIES)
