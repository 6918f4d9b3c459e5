import random

import pytest

from clickmill.operators import splitting
from clickmill.operators.ordering import SLICE, with_position, with_slices
from tests.comparison import get_physical_plan, values
from tests.odd_tables import EDGE_CASE_TOKENS


@pytest.fixture
def log(spark):
    return spark.range(3000).selectExpr("id * 3 AS row_id", "int(id % 4 = 0) AS label")


def test_positions_follow_utf8_order_within_each_group(table):
    tokens = [f"{token}{i}" for token in EDGE_CASE_TOKENS for i in range(9)]
    rows = [(group, token) for group in ("a", None) for token in tokens] + [
        ("b", "only")
    ]
    random.Random(0).shuffle(rows)
    numbered_df = with_position(
        table(rows, "field string, token string"), ["token"], ["field"]
    )
    positions = {token: i for i, token in enumerate(sorted(tokens, key=str.encode))}
    assert set(numbered_df.collect()) == {
        (*row, positions.get(row[1], 0)) for row in rows
    }


def test_skewed_group_is_distributed_across_slices(spark):
    df = spark.range(40_000).selectExpr("if(id % 10 = 0, id % 7, 99) AS field", "id")
    slice_sizes = with_slices(df, ["field"], ["id"]).groupBy(SLICE).count().collect()
    assert max(row["count"] for row in slice_sizes) < 40_000 / 4
    assert "SinglePartition" not in get_physical_plan(
        with_position(df, ["id"], ["field"])
    )


@pytest.mark.parametrize("listed", [100, 2])
def test_shards_are_assigned_to_folds_round_robin(table, monkeypatch, listed):
    monkeypatch.setattr(splitting, "MAX_LISTED_SHARDS", listed)
    df = table([(shard,) for shard in (70_000, -3, 2, 2, 10, 9)], "shard int")
    assert values(splitting.with_shard_fold(df, 2), "fold", "shard") == [
        0,
        1,
        1,
        0,
        1,
        0,
    ]


def test_batches_span_epochs_and_only_final_partial_batch_is_dropped(column):
    batched_df = splitting.epoch_batches(
        column(range(5)), "row_id", epochs=2, batch_size=4
    )
    rows = sorted(batched_df.select("batch_no", "place", "row_id").collect())
    assert [row.row_id for row in rows] == [0, 1, 2, 3, 4, 0, 1, 2]
    assert [row.batch_no for row in rows] == [0] * 4 + [1] * 4


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: splitting.balance_classes(df, "label", "row_id", seed),
        lambda df, seed: splitting.with_random_fold(df, "row_id", 10, seed),
        lambda df, seed: splitting.shuffle_rows(df, "row_id", 2, seed),
    ],
    ids=["balance", "folds", "shuffle"],
)
def test_random_operations_depend_on_seed_but_not_partitioning(log, draw):
    baseline_rows = sorted(draw(log, 1).collect())
    assert sorted(draw(log.repartition(7), 1).collect()) == baseline_rows
    assert sorted(draw(log, 2).collect()) != baseline_rows


def test_balancing_keeps_all_rows_when_clicks_are_majority_class(log):
    mostly_clicks_df = log.selectExpr("row_id", "1 - label AS label")
    assert (
        splitting.balance_classes(mostly_clicks_df, "label", "row_id").count() == 3000
    )
    assert splitting.balance_classes(
        log.filter("label = 0"), "label", "row_id"
    ).isEmpty()


def test_row_filters_are_pushed_down_to_scan(spark, log, tmp_path):
    log.write.parquet(str(tmp_path / "log"))
    df = splitting.filter_rows(
        spark.read.parquet(str(tmp_path / "log")), "label", 1, ["row_id"]
    )
    assert "EqualTo(label,1)" in get_physical_plan(df)
