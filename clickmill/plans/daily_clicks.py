"""Incrementally maintain a table of daily impression and click counts as batches arrive."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmill.functions.sql import named_expressions, with_expressions
from clickmill.operators.click_history import (
    CLICK_COUNTS,
    KEY_COLUMNS,
    get_valid_impressions,
)
from clickmill.sources.store import Store

DAILY_CLICKS_TABLE = "daily_clicks"
_KEY = ("shown_day", *KEY_COLUMNS)


def get_ingestion_dates(log_df: DataFrame) -> list[datetime.date]:
    """Return the log's distinct ingestion dates in ascending order."""
    return sorted(
        day for (day,) in log_df.selectExpr("date(received_at)").distinct().collect()
    )


def merge_daily_batches(
    store: Store, log_df: DataFrame, dates: list[datetime.date]
) -> None:
    """Merge counts for the given ingestion dates. Each date's batch must be complete.

    Previously merged dates are skipped. Only the affected ``shown_day`` partitions are read and
    rewritten, regardless of how late the data arrives.
    """
    merged_dates = store.notes.get("deliveries", [])
    pending_dates = [day for day in dates if day.isoformat() not in merged_dates]
    if pending_dates:
        start_date = min(pending_dates)
        end_date = max(pending_dates) + datetime.timedelta(days=1)
        log_df = log_df.filter(
            f"received_at >= '{start_date}' AND received_at < '{end_date}'"
        )
    elif DAILY_CLICKS_TABLE in store:
        return
    dated = with_expressions(
        log_df, shown_day="date(shown_at)", delivery="date(received_at)"
    )
    new_counts = (
        get_valid_impressions(
            dated.filter(col("delivery").isin(pending_dates)), *_KEY, "delivery"
        )
        .groupBy(*_KEY)
        .agg(*named_expressions(CLICK_COUNTS, last_delivery="max(delivery)"))
    )

    def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        totals = named_expressions(
            imp="sum(imp)", clk="sum(clk)", last_delivery="max(last_delivery)"
        )
        return existing.unionByName(updates).groupBy(*_KEY).agg(*totals)

    all_dates = sorted([*merged_dates, *(day.isoformat() for day in pending_dates)])
    store.merge(
        DAILY_CLICKS_TABLE, new_counts, "shown_day", merge_counts, deliveries=all_dates
    )
