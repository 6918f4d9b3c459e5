"""Test that lookups return the same rows for tables below and above the broadcast threshold."""

import pytest
from clickmill.models.stored import ClickModel
from clickmill.operators import block_lookup, vocabulary
from clickmill.operators.joins import (
    BROADCAST_LIMIT_KEY,
    LookupTable,
    attach,
    fits_broadcast,
)
from clickmill.queries import search_ads
from clickmill.sources.tables import read_table
from clickmill.sources.workspace import materialize
from tests import odd_tables
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    connect,
    get_physical_plan,
    values,
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-tables")
    odd_tables.write_all_tables(data_dir)
    return str(data_dir)


def test_broadcast_size_estimate_includes_strings_and_arrays(table, configure):
    configure(BROADCAST_LIMIT_KEY, 1000)
    schema = "text string, vector array<float>, words array<string>"
    assert fits_broadcast(table([("a", [1.0], ["b"]), (None, None, None)], schema))
    for large_row in (
        ("a" * 1000, [], []),
        ("", [0.0] * 200, []),
        ("", [], ["b" * 1000]),
    ):
        assert not fits_broadcast(table([large_row], schema))


def test_hot_and_null_join_keys_do_not_skew_partitions(spark, configure):
    configure(BROADCAST_LIMIT_KEY, 0)
    configure("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(0, 9000, 1, 6).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS found")
    joined = (
        attach(df, lookup_df, ["key"])
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert sorted(joined.id) == list(range(9000))
    assert (joined.found.fillna(0) == -joined.key.where(joined.key % 2 == 0, 0)).all()
    assert joined.task.value_counts().max() < 9000 / 4


@pytest.mark.parametrize(
    ("limit", "large"), [(10**6, []), (1000, ["b"]), (0, ["a", "b"])]
)
def test_lookup_result_is_independent_of_broadcast_threshold(
    spark, table, configure, limit, large
):
    configure(BROADCAST_LIMIT_KEY, limit)
    entries = [
        ("a", "hot", -1),
        ("a", "", -2),
        *(("b", str(i), i) for i in range(0, 300, 2)),
    ]
    rows = [
        (i, ["hot", "", None, "2"][i % 4], str(i * (i % 3 > 0))) for i in range(300)
    ]
    lookup = LookupTable(table(entries, "field string, token string, value int"))
    assert lookup.split_by_size(["a", "b"])[1] == large
    result_df = lookup.look_up(
        table(rows, "id int, a string, b string"), ["a", "b"], ["id"]
    )
    value_by_key = {(field, token): value for field, token, value in entries}
    expected = [
        (i, value_by_key.get(("a", a)), value_by_key.get(("b", b))) for i, a, b in rows
    ]
    assert_same_rows(result_df.collect(), expected)


def test_lookup_handles_skew_using_stored_counts_without_sampling(spark, configure):
    configure(BROADCAST_LIMIT_KEY, 0)
    configure("spark.sql.adaptive.enabled", "false")
    df = materialize(
        spark.range(9000).selectExpr("id", "string(id * sign(id % 3)) AS a"), "wide"
    )
    counts_df = vocabulary.token_counts(df, ["a"]).selectExpr(
        "*", "length(token) AS value"
    )
    result_df = LookupTable(materialize(counts_df, "test")).look_up(df, ["a"], ["id"])
    assert get_physical_plan(result_df).count("ReadSchema: struct<id:bigint") == 2
    assert sorted(result_df.collect()) == [
        (i, len(token)) for i, token in sorted(df.collect())
    ]


@pytest.mark.parametrize(
    ("run", "statement"),
    [
        (search_ads.attach_click_history, search_ads.POINT_IN_TIME_CLICK_HISTORY_SQL),
        (search_ads.conform_to_spec, search_ads.CONFORMED_IMPRESSIONS_SQL),
    ],
    ids=["history", "details"],
)
def test_search_features_match_sql_without_broadcast(
    spark, odd_dir, configure, run, statement
):
    configure(BROADCAST_LIMIT_KEY, 0)
    expected = connect(odd_dir).sql(statement).to_arrow_table()
    assert_same_table(run(spark, odd_dir).toArrow(), expected)


def test_merged_vocabulary_reserves_index_zero_for_unknown_tokens(table, column):
    shards_df = table([(0, "b"), (0, None), (1, "a"), (1, "b")], "shard int, x string")
    vocab_df = vocabulary.merge_vocabularies(
        vocabulary.build_vocabulary(shards_df, ["x"], ["shard"])
    )
    df = column([None, "a", "b", "z"], "string")
    indexed_df = vocabulary.look_up_indexes(
        df, materialize(vocab_df, "test"), ["x"], "row_id"
    )
    assert values(indexed_df) == [1, 2, 3, 0]


def test_large_lookup_scans_input_once_and_deduplicates_requests(
    spark, table, configure
):
    configure(BROADCAST_LIMIT_KEY, 0)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(0, 9000, 1, 2).selectExpr("id", "string(nullif(id % 4, 3)) AS a")
    entries = [("a", "0", [0.5]), ("a", "1", [])]
    lookup = LookupTable(
        table(entries, "field string, token string, value array<float>")
    )
    result_df = lookup.look_up(df.mapInArrow(count_rows, df.schema), ["a"], ["id"])
    assert sorted(result_df.collect()) == [
        (i, [[0.5], [], None, None][i % 4]) for i in range(9000)
    ]
    assert rows_read.value == 9000
    assert (
        block_lookup.build_lookup_requests(block_lookup.store_blocks(df, ["a"])).count()
        == 2 * 3
    )
    assert lookup.look_up(df.where("id < 0"), ["a"], ["id"]).collect() == []
    assert lookup.look_up(df.where("id = 3"), ["a"], ["id"]).collect() == [(3, None)]
