"""Test stream restarts after a batch is committed to the store but before Spark checkpoints it."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType
from clickmill.models.stored import ClickModel
from clickmill.sources.delimited import LOG_FILE_PATTERN
from clickmill.sources.lines import stream_lines
from clickmill.sources.store import Store
from clickmill.sources.tables import read_table
from clickmill.spec import FeatureSpec
from clickmill.streaming import jobs


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox" / "part3" / "raw"
    input_dir.mkdir(parents=True)
    return input_dir


@pytest.fixture
def interrupted(spark, store, inbox, monkeypatch):
    """Return a function that streams two batches of lines and returns a stored table's sorted rows.

    The query fails right after its first store commit and is restarted for the second batch.
    """

    def run_with_restart(start_query, first_batch, second_batch, table_name):
        original_commit = Store.commit

        def commit_then_fail(*args, **kwargs):
            original_commit(*args, **kwargs)
            raise OSError("made-up stop")

        (inbox / "part1.txt").write_text("\n".join(first_batch))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Store, "commit", commit_then_fail)
            start_query().awaitTermination()
        assert Store(spark, store.path).version == 1
        (inbox / "part2.txt").write_text("\n".join(second_batch))
        start_query().awaitTermination()
        assert Store(spark, store.path).version == 2
        return sorted(Store(spark, store.path).read(table_name).collect())

    return run_with_restart


def test_each_line_is_ingested_exactly_once(spark, store, inbox, interrupted):
    lines_df = stream_lines(spark, str(inbox.parents[1]), LOG_FILE_PATTERN)
    schema = StructType.fromDDL("label int, n int")
    accepted_rows = interrupted(
        lambda: jobs.ingest_logs(lines_df, store.path, schema, "label"),
        ["1\t5", "1\t5", "1\tx", " "],
        ["0\t", "2\t1"],
        "accepted",
    )
    assert [row[1:] for row in accepted_rows] == [(3, 1, 5), (3, 1, 5), (3, 0, None)]
    quarantine_df = (
        Store(spark, store.path).read("quarantine").select("reason", "field", "line")
    )
    expected = [("bad_integer", "n", "1\tx"), ("bad_label", "label", "2\t1")]
    assert sorted(quarantine_df.collect()) == expected


def test_running_statistics_count_each_row_exactly_once(
    spark, store, inbox, interrupted
):
    stream_df = spark.readStream.csv(str(inbox), "shard int, label int, n int")
    profile = interrupted(
        lambda: jobs.profile_numeric_features(
            stream_df, store.path, FeatureSpec("label", ("n",))
        ),
        ["0,1,2", "0,0,4", "1,,"],
        ["0,1,6"],
        "profile",
    )
    assert profile == [
        (0, "n", 3, 2, 1, 0, 2, 6, 4.0, 2.0),
        (1, "n", 1, 0, 0, 1, *[None] * 4),
    ]


def test_new_tokens_keep_minimum_row_id_regardless_of_arrival_order(
    spark, store, inbox, interrupted, table
):
    stream_df = spark.readStream.csv(str(inbox), "row_id int, c string")
    vocab_df = table([("c", "old")], "field string, token string")
    interrupted(
        lambda: jobs.collect_new_tokens(
            stream_df, store.path, vocab_df, ["c"], "row_id"
        ),
        ["5,new", "6,old", "7,"],
        ["2,new", "3,newer"],
        "new_tokens",
    )
    tokens_df = jobs.new_tokens(Store(spark, store.path))
    assert sorted(tokens_df.collect()) == [("c", "new", 2, 2), ("c", "newer", 1, 3)]


def test_long_running_stream_limits_directory_count_and_write_amplification(
    spark, store, inbox, table
):
    for i in range(50):
        (inbox / f"part{i}.txt").write_text(f"{i},always\n{i},only {i}")
    stream_df = spark.readStream.option("maxFilesPerTrigger", 1).csv(
        str(inbox), "row_id int, c string"
    )
    vocab_df = table([], "field string, token string")
    jobs.collect_new_tokens(
        stream_df, store.path, vocab_df, ["c"], "row_id"
    ).awaitTermination()

    expected = [("c", "always", 50, 0), *(("c", f"only {i}", 1, i) for i in range(50))]
    assert sorted(jobs.new_tokens(Store(spark, store.path)).collect()) == sorted(
        expected
    )
    retained_dirs = sorted(Path(store.path).glob("v0*"))
    assert [spark.read.parquet(str(path)).count() for path in retained_dirs] == [
        9
    ] * 6 + [2] * 2


def test_duplicate_and_late_impressions_count_once_by_event_hour(
    spark, store, inbox, interrupted
):
    columns_ddl = (
        "impression_id int, shown_at timestamp_ntz, channel_id string, ad_position int"
    )
    stream_df = spark.readStream.csv(str(inbox), f"{columns_ddl}, clicked int")
    click_rates = interrupted(
        lambda: jobs.aggregate_hourly_click_rates(stream_df, store.path),
        ["1,2024-03-01T10:05:00,,1,1", "2,2024-03-09T11:00:00,,1,0"],
        ["1,2024-03-01T10:05:00,,1,1", "3,2024-03-01T10:59:59,,1,0"],
        "click_rates",
    )
    assert [
        (str(row.hour_start), row.imp, row.clk, row.ctr) for row in click_rates
    ] == [
        ("2024-03-01 10:00:00", 2, 1, 0.5),
        ("2024-03-09 11:00:00", 1, 0, 0.0),
    ]
