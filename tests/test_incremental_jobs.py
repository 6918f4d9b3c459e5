"""Test that incremental jobs are idempotent and rewrite only partitions with new data."""

from datetime import date, datetime

from clickmill.plans import daily_clicks
from clickmill.sources.store import Store


def files(store, table_name, partition):
    return store.read(table_name, [partition]).inputFiles()


def test_late_arriving_row_updates_only_its_event_date_partition(spark, store, table):
    def make_row(impression_id, shown_day, received_day, clicked):
        timestamps = datetime(2024, 3, shown_day, 12), datetime(
            2024, 3, received_day, 13
        )
        return impression_id, *timestamps, None, 7, "shoes", 1, clicked

    impressions_df = table(
        [
            make_row(1, 1, 1, 0),
            make_row(1, 1, 1, 0),
            make_row(2, 2, 2, 0),
            make_row(3, 1, 4, 1),
        ],
        "impression_id int, shown_at timestamp_ntz, received_at timestamp_ntz, channel_id string,"
        " ad_id int, keyword string, ad_position int, clicked int",
    )
    ingestion_dates = daily_clicks.get_ingestion_dates(impressions_df)
    daily_clicks.merge_daily_batches(store, impressions_df, ingestion_dates[:2])
    files_before = files(store, daily_clicks.DAILY_CLICKS_TABLE, ingestion_dates[1])

    reopened = Store(spark, store.path)
    for _ in range(2):
        daily_clicks.merge_daily_batches(reopened, impressions_df, ingestion_dates)
    assert reopened.version == 2
    assert (
        files(reopened, daily_clicks.DAILY_CLICKS_TABLE, ingestion_dates[1])
        == files_before
    )
    counts_df = reopened.read(daily_clicks.DAILY_CLICKS_TABLE)
    assert sorted(
        counts_df.select("shown_day", "imp", "clk", "last_delivery").collect()
    ) == [
        (date(2024, 3, 1), 2, 1, date(2024, 3, 4)),
        (date(2024, 3, 2), 1, 0, date(2024, 3, 2)),
    ]
