import math
import random
import statistics

import pytest

from clickmill.operators import counting, distributions, sketches
from clickmill.operators.statistics import (
    column_profile,
    count_outliers,
    describe,
    ranges,
)
from tests.brute_force import quantile
from tests.comparison import get_physical_plan, values


def test_outlier_fences_use_quartiles_without_interpolation(column):
    stats = count_outliers(column([-1, 1, 2, 3, 4, 5, 100, None]), ["x"]).first()
    assert (stats.q1, stats.median, stats.q3) == (1, 3, 5)
    assert (stats.lower_fence, stats.upper_fence, stats.below, stats.above) == (
        -5,
        11,
        0,
        1,
    )


def test_mode_breaks_ties_by_smallest_value_and_median_is_not_interpolated(column):
    stats = describe(column([2, 2, 1, 1, None, None, None]), ["x"]).first()
    assert (stats.mode, stats.median, stats.nulls, stats.total) == (1, 1, 3, 7)


def test_describe_rounds_half_away_from_zero(column):
    assert describe(column([-1] * 199 + [-2]), ["x"]).first().mean == -1.01


@pytest.mark.parametrize(
    ("kind", "offset"), [("int", 2**31 - 99), ("bigint", 10**12), ("double", 1e9)]
)
def test_describe_is_numerically_stable_for_large_values_with_low_variance(
    column, kind, offset
):
    rng = random.Random(0)
    numbers = [offset + rng.choice([0, rng.randrange(99)]) for _ in range(500)]
    missing_values = [None, math.nan] if kind == "double" else [None, None]
    stats = describe(
        column(numbers + missing_values, kind), ["x"], decimals=None
    ).first()
    assert [stats.q1, stats.median, stats.q3] == [
        quantile(numbers, k / 4) for k in (1, 2, 3)
    ]
    assert (stats.mode, stats.nulls, stats.max_value) == (offset, 2, max(numbers))
    assert stats.mean == pytest.approx(statistics.mean(numbers), rel=1e-12)
    assert stats.stddev == pytest.approx(statistics.stdev(numbers), rel=1e-6)


def test_empty_input_returns_one_row_per_field(table):
    empty_df = table([], "x int, c string")
    stats = count_outliers(empty_df, ["x"]).first()
    assert (stats.field, stats.present, stats.median, stats.below) == ("x", 0, None, 0)
    assert values(
        column_profile(empty_df, ["x"], ["c"]), "distinct_values", "field"
    ) == [0, 0]


def test_null_percentages_are_truncated_before_classification(spark):
    nulls = {
        "a": 12_000,
        "b": 12_002,
        "c": 12_004,
        "d": 21_002,
        "e": 21_004,
        "f": 20_000,
    }
    df = spark.range(30_000).selectExpr(
        *(f"if(id < {n}, NULL, 1) {f}" for f, n in nulls.items())
    )
    rows = sorted(counting.classify_by_null_rate(df, list(nulls)).collect())
    assert [row.null_pct for row in rows] == [40.0, 40.0, 40.01, 70.0, 70.01, 66.66]
    assert [row.action for row in rows] == [
        "fill",
        "fill",
        "flag",
        "flag",
        "drop",
        "flag",
    ]
    assert [row.null_rank for row in rows] == [5, 6, 4, 2, 1, 3]


def test_distributions_treat_nan_as_missing(table):
    df = table(
        [(0.0, 0.0), (0.5, 1.0), (1.0, 2.0), (math.nan, 9.0)], "x double, y double"
    )
    histogram_df = distributions.histograms(df, ranges(df, ["x"]), [4])
    assert values(histogram_df, "row_count", "bin") == [1, 0, 1, 1]
    correlation = (
        distributions.correlations(df, ["x", "y"]).filter("field_x < field_y").first()
    )
    assert (correlation.pairs, correlation.r) == (3, pytest.approx(1))


def test_sketches_stay_within_error_bounds_when_input_exceeds_capacity(spark):
    count = 600_000
    token_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 99 = 1 THEN '' ELSE string(id) END AS c"
    df = spark.range(count).selectExpr(
        "int(id % 2) shard", f"int(id * 7919 % {count}) x", token_expr
    )

    overall = sketches.approximate_quartiles(df, ["x"]).filter("shard IS NULL").first()
    assert all(
        abs(overall[f"q{k}"] + 1 - k * count / 4) <= count / 10_000 + 1
        for k in (1, 2, 3)
    )

    token_counts = dict(
        sketches.frequent_tokens(df, ["c"]).select("token", "est_count").collect()
    )
    assert token_counts == pytest.approx(
        {"hot": count / 3, "": count / 99}, abs=count / 1000
    )

    growth_df = sketches.vocabulary_growth(sketches.token_sketches(df, ["c"]))
    distinct_count = count * (1 - 1 / 3 - 1 / 99)
    vocabulary_sizes = values(growth_df, "cumulative_tokens", "shard")
    assert vocabulary_sizes == pytest.approx(
        [distinct_count / 2, distinct_count], rel=0.05
    )


def test_top_tokens_applies_partial_window_limit_before_shuffle(column):
    plan = get_physical_plan(counting.top_tokens(column(["a", "b"], "string"), ["x"]))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
