"""Check that jobs scan the input log only a few times, regardless of the number of output tables."""

import pytest

from clickmill.operators.statistics import column_profile
from clickmill.plans import clean_encode
from clickmill.plans.convert import split_log
from clickmill.plans.explore import explore
from clickmill.presets import preset
from clickmill.spec import FeatureSpec

SPEC = FeatureSpec("label", ("n", "m"), ("c",))
ROWS = 60


@pytest.fixture
def scans(spark, table):
    """Return a function that runs a job, collects its result and counts scans of the input log."""

    def count_scans(job):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        rows = [(i, 0, i % 2, i % 7, i * i, f"t{i % 5}") for i in range(ROWS)]
        log_df = table(rows, "row_id int, shard int, label int, n int, m int, c string")
        job(log_df.mapInArrow(count_rows, log_df.schema)).collect()
        return rows_read.value / ROWS

    return count_scans


def test_column_profile_scans_once(scans):
    assert scans(lambda df: column_profile(df, SPEC.numbers, SPEC.categories)) == 1


def test_explore_scans_once_plus_once_per_pairwise_table(scans, store):
    assert scans(lambda df: explore(store, df, SPEC)) == 3


def test_split_log_scans_keys_three_times_for_numbering_and_rows_once(scans, tmp_path):
    assert (
        scans(
            lambda df: split_log(df, str(tmp_path / "out"), 25, "row_id", SPEC.fields)
        )
        == 4
    )


def test_encoding_counts_before_and_after_balancing_and_scans_rows_once(
    spark, scans, tmp_path, monkeypatch
):
    def encode(df):
        monkeypatch.setattr(clean_encode, "read_identified", lambda *_: (df, "row_id"))
        config = preset("display_table", work_dir=str(tmp_path), folds=2)
        return clean_encode.run_clean_encode(spark, config).by_field("row_id")

    assert scans(encode) == 3
