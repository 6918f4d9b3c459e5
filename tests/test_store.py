from pathlib import Path
from unittest.mock import Mock

import pytest

from clickmill.sources.store import (
    Append,
    NotStoredError,
    Overwrite,
    OverwritePartitions,
    Store,
)
from clickmill.sources.workspace import new_scratch_path


def read_stored_values(store, name="t", **options):
    return sorted(
        row.x for row in Store(store.spark, store.path, **options).read(name).collect()
    )


def test_commit_supports_overwrite_append_and_partition_overwrite(store, column):
    store.commit({"t": Overwrite(column([1, 2, 3]), "x % 2")}, note=1)
    store.commit({"t": Append(column([5]), "x % 2")})
    store.commit({"t": OverwritePartitions(column([4]), "x % 2")})
    assert read_stored_values(store) == [1, 3, 4, 5]
    assert read_stored_values(store, version=1) == [1, 2, 3]
    assert [row.x for row in store.read("t", [0]).collect()] == [4]
    assert Store(store.spark, store.path).notes == {"note": 1}


def test_repeated_appends_trigger_compaction(store, column, monkeypatch):
    monkeypatch.setattr("clickmill.sources.store.FOLDERS_PER_TIER", 3)
    for value in range(10):
        store.commit({"t": Append(column([value]), "x % 2")})
    store.discard_superseded()
    assert (
        read_stored_values(store) == list(range(10))
        and len(list(Path(store.path).glob("v0*"))) == 2
    )
    assert sorted(row.x for row in store.read("t", [1]).collect()) == [1, 3, 5, 7, 9]


def test_skewed_partition_is_written_by_multiple_tasks(spark, store, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    ids_df = spark.range(0, 300_000, 1, 12)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id % 10) AS shard", "hash(id) AS x"
    )
    store.commit({"t": Overwrite(skewed_df, "shard")})
    hot_partition_df = store.read("t", [0])
    assert (
        hot_partition_df.count() == 120_000 and len(hot_partition_df.inputFiles()) > 1
    )


def test_store_opens_latest_version_after_each_commit(store):
    for version in range(19):
        assert Store(store.spark, store.path).version == version
        store.commit({})


def test_failed_commit_leaves_all_tables_unchanged(store, column):
    store.commit({"t": Overwrite(column([1]))})
    failing_df = column([2]).selectExpr("int(raise_error('made-up failure')) AS x")
    with pytest.raises(Exception, match="made-up failure"):
        store.commit({"t": Overwrite(column([2])), "u": Overwrite(failing_df)})
    assert read_stored_values(store) == [1]
    with pytest.raises(NotStoredError):
        read_stored_values(store, "u")


def test_conflicting_commit_from_stale_writer_fails(store, column):
    stale_writer = Store(store.spark, store.path)
    store.commit({"t": Overwrite(column([1]))})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"t": Overwrite(column([2]))})
    assert read_stored_values(store) == [1]


def test_writer_discards_only_versions_it_wrote_and_superseded(store, column):
    store.commit({"t": Overwrite(column([1]))})
    second_writer = Store(store.spark, store.path)
    for value in (2, 3):
        second_writer.commit({"t": Overwrite(column([value]))})
    second_writer.discard_superseded()
    assert (read_stored_values(store, version=1), read_stored_values(store)) == (
        [1],
        [3],
    )
    assert sorted(path.name[:7] for path in Path(store.path).glob("v0*")) == [
        "v000001",
        "v000003",
    ]


def test_scratch_path_never_falls_back_to_local_directory_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(master="yarn", applicationId="app7")
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "rows")
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_path(mock_spark, "rows").startswith(
        "hdfs:///shared/clickmill-app7/rows-"
    )
