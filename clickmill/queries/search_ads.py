"""Queries on the search-ad log: click rates, click-history features and model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import click_history
from clickmill.operators.conforming import conform
from clickmill.plans.daily_clicks import (
    DAILY_CLICKS_TABLE,
    get_ingestion_dates,
    merge_daily_batches,
)
from clickmill.plans.inputs import with_ad_details
from clickmill.presets import preset
from clickmill.queries.shared import new_store
from clickmill.queries.statements import for_each_field
from clickmill.sources.store import Overwrite
from clickmill.sources.tables import read_table
from clickmill.sources.workspace import materialize

VALID_IMPRESSIONS = """(
    SELECT DISTINCT * FROM search_log WHERE clicked IN (0, 1) AND ad_position IS NOT NULL)"""


def conform_to_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform search impressions to the declared types, vector lengths and defaults.

    Impressions with a vector length mismatch are excluded and recorded in the ``rejected`` table.
    """
    config = preset("search")
    log_df = read_table(spark, data_dir, "search_log")
    fields = [
        field for field in config.records if field.name not in config.roles.numbers
    ]
    impressions_df = click_history.deduplicate_impressions(
        log_df, "clicked", *click_history.KEY_COLUMNS
    )
    conformed_df = materialize(
        conform(with_ad_details(impressions_df, data_dir), fields), "conformed"
    )
    rejected_df = conformed_df.select("impression_id", "rejected_field").dropna()
    new_store(spark, "conformed").commit({"rejected": Overwrite(rejected_df)})
    valid_df = conformed_df.filter("rejected_field IS NULL")
    return valid_df.select("impression_id", *(field.name for field in fields))


_VECTORS = ("keyword_embedding", "headline_embedding")
_CLEAN_VECTOR = (
    "[if(isnan({f}[d]), 0, coalesce({f}[d], 0))::FLOAT FOR d IN range(1, 9)] AS {f}"
)

CONFORMED_IMPRESSIONS_SQL = f"""
SELECT impression_id, coalesce(clicked, 0)::BIGINT AS clicked,
       {for_each_field("coalesce({f}, '') AS {f}", ("channel_id", "biz_ctgr_nm", "biz_cd"))},
       {for_each_field(_CLEAN_VECTOR, _VECTORS)}
FROM (SELECT DISTINCT * FROM search_log)
LEFT JOIN ad_catalog USING (ad_id) LEFT JOIN keyword_vectors USING (keyword)
WHERE {for_each_field("coalesce(len({f}), 8) = 8", _VECTORS, " AND ")}"""


def position_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CTR of each ad position, overall and per channel."""
    return click_history.position_click_rates(read_table(spark, data_dir, "search_log"))


POSITION_CLICK_RATES_SQL = f"""
SELECT channel_id, ad_position, count(*) AS imp, sum(clicked)::BIGINT AS clk,
       avg(clicked) AS chnlxposition_ctr, sum(clk) OVER same / sum(imp) OVER same AS position_ctr
FROM {VALID_IMPRESSIONS} GROUP BY channel_id, ad_position
WINDOW same AS (PARTITION BY ad_position)"""


def click_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks, CTR and COEC for each ad, overall and by channel and keyword."""
    return click_history.click_history(read_table(spark, data_dir, "search_log"))


def _key_set_history(name: str, keys: tuple[str, ...]) -> str:
    columns = ", ".join(
        f"{c if c in keys else 'NULL'} AS {c}" for c in click_history.KEY_COLUMNS
    )
    return f"""
SELECT '{name}' AS key_set, {columns}, count(*) AS imp, sum(clicked)::BIGINT AS clk,
       avg(clicked) AS ctr, sum(clicked) / nullif(sum(rate), 0) AS coec
FROM (SELECT *, avg(clicked) OVER (PARTITION BY ad_position) AS rate FROM {VALID_IMPRESSIONS})
WHERE {for_each_field("{f} IS NOT NULL", keys, " AND ")} GROUP BY {for_each_field("{f}", keys)}"""


CLICK_HISTORY_SQL = " UNION ALL ".join(
    _key_set_history(name, keys) for name, keys in click_history.AD_KEY_SETS.items()
)


def attach_click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search impression to its point-in-time click history as of the start of its day."""
    log_df = read_table(spark, data_dir, "search_log")
    feature_columns = preset("search").roles.numbers
    return click_history.with_click_history(log_df).select(
        "impression_id", *feature_columns
    )


def _point_in_time_history_join(name: str, keys: tuple[str, ...]) -> str:
    return f"""
LEFT JOIN (SELECT day, {for_each_field("{f}", keys)}, count(*) AS imp, sum(clicked)::BIGINT AS clk,
                  avg(clicked) AS ctr, sum(clicked) / nullif(sum(rate), 0) AS coec
           FROM history GROUP BY ALL) AS of_{name} USING (day, {for_each_field("{f}", keys)})"""


_ALL_KEY_SETS = click_history.AD_KEY_SETS | click_history.POSITION_KEY_SETS
_HISTORY_FEATURES = """coalesce(of_{f}.imp, 0) AS {f}_imp, coalesce(of_{f}.clk, 0) AS {f}_clk,
       of_{f}.ctr AS {f}_ctr, of_{f}.coec AS {f}_coec"""

POINT_IN_TIME_CLICK_HISTORY_SQL = f"""
WITH shown AS (SELECT DISTINCT *, shown_at::DATE AS day FROM search_log), history AS (
    SELECT *, avg(clicked) OVER (PARTITION BY day, ad_position) AS rate
    FROM (SELECT DISTINCT day FROM shown)
    JOIN {VALID_IMPRESSIONS} ON shown_at < day AND received_at < day
)
SELECT impression_id, {for_each_field(_HISTORY_FEATURES, list(click_history.AD_KEY_SETS))},
       {for_each_field("of_{f}.ctr AS {f}_ctr", list(click_history.POSITION_KEY_SETS))}
FROM shown {"".join(_point_in_time_history_join(name, keys) for name, keys in _ALL_KEY_SETS.items())}"""


def upsert_click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earlier and then the later ingestion dates, and return the stored daily counts."""
    log_df = read_table(spark, data_dir, "search_log")
    store = new_store(spark, "daily-clicks")
    dates = get_ingestion_dates(log_df)
    for batch_dates in (dates[: len(dates) // 2], dates[len(dates) // 2 :]):
        merge_daily_batches(store, log_df, batch_dates)
    return store.read(DAILY_CLICKS_TABLE)


DAILY_CLICKS_SQL = f"""
SELECT shown_at::DATE AS shown_day, channel_id, ad_id, keyword, count(*) AS imp,
       sum(clicked)::BIGINT AS clk, max(received_at)::DATE AS last_delivery
FROM {VALID_IMPRESSIONS} GROUP BY ALL"""
