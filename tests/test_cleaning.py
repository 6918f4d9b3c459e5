import math

import pytest

from clickmill.operators import cleaning
from clickmill.operators.statistics import describe
from tests.comparison import values

# Each case is (shard values, expected imputation strategy, expected fill value).
IMPUTATION_CASES = [
    ([5, 5, 7, None], "zero", 0),
    ([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, None], "zero", 0),
    ([0, 0, 1, 2, 3, 4, 5, 6, 7, None], "median", 3),
    ([0, 0, 4, 5, 6, 9, *[None] * 9], "median", 4),
    ([0, 0, 8, *[None] * 7], "mean", 2.67),
    ([None, None], "zero", 0),
]


@pytest.fixture
def shards(table):
    rows = [
        (shard, x)
        for shard, (numbers, _, _) in enumerate(IMPUTATION_CASES)
        for x in numbers
    ]
    return table(
        [(i, *row) for i, row in enumerate(rows)], "row_id int, shard int, x int"
    )


def test_imputation_strategy_depends_on_mode_and_null_rate(shards):
    plan_df = cleaning.plan_imputation(describe(shards, ["x"], ["shard"]))
    actual = sorted(plan_df.select("shard", "strategy", "fill_value").collect())
    assert [row[1:] for row in actual] == [case[1:] for case in IMPUTATION_CASES]


@pytest.mark.parametrize("truncate", [False, True])
def test_imputation_replaces_only_nulls(shards, truncate):
    stats_df = describe(shards, ["x"], ["shard"])
    imputed_df = cleaning.fill_numbers(
        shards, stats_df, ["x"], ["shard"], truncate=truncate
    )
    cases = [
        (numbers, int(fill) if truncate else fill)
        for numbers, _, fill in IMPUTATION_CASES
    ]
    assert values(imputed_df) == [
        fill if x is None else x for numbers, fill in cases for x in numbers
    ]


def test_missing_statistics_error_identifies_shard(shards):
    stats_df = describe(shards.filter("shard != 4"), ["x"], ["shard"])
    with pytest.raises(Exception, match='no statistics are stored for {"shard":4}'):
        cleaning.fill_numbers(shards, stats_df, ["x"], ["shard"]).collect()


def test_imputes_zero_when_fitted_on_empty_input(column):
    stats_df = describe(column([]), ["x"])
    assert values(cleaning.fill_numbers(column([3, None]), stats_df, ["x"])) == [3, 0]


def test_minmax_scaling_does_not_clip_imputed_zero(column):
    df = column([10, 10, 20, None])
    scaled_df = cleaning.fill_numbers(df, describe(df, ["x"]), ["x"], scaling="minmax")
    assert values(scaled_df) == [0, 0, 1, -1]


@pytest.mark.parametrize(
    ("numbers", "cleaned"),
    [
        ([-1, 1, 2, 3, 4, 5, 100, None], [0, 1, 2, 3, 4, 5, 3, 3]),
        ([-1, 10, 10, 11, 12, 12, 15], [11, 10, 10, 11, 12, 12, 15]),
        ([None, None], [0, 0]),
    ],
)
def test_outliers_are_replaced_with_median_not_clipped(column, numbers, cleaned):
    df = column(numbers)
    assert values(cleaning.replace_outliers(df, describe(df, ["x"]), ["x"])) == cleaned


def test_nan_to_zero_replaces_nan_and_preserves_null(column):
    assert values(cleaning.nan_to_zero(column([math.nan, None, 1.5], "float"))) == [
        0,
        None,
        1.5,
    ]


def test_supports_arbitrary_column_names(table):
    names = ["price.usd", "value", "my `field`"]
    df = table([(0, 1, 2), (None, None, None)], "a int, b int, c int").toDF(*names)
    cleaned_df = cleaning.replace_outliers(df, describe(df, names), names)
    assert (
        cleaned_df.columns == names
        and [*map(tuple, cleaned_df.collect())] == [(0, 1, 2)] * 2
    )
