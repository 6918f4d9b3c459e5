import math

import pytest

from clickmill.functions import parsing
from clickmill.functions.features import equal_width_bin, log_square_token
from clickmill.functions.losses import threshold_band
from clickmill.functions.sql import literal, quote, with_expressions
from tests.comparison import values
from tests.odd_tables import EDGE_CASE_TOKENS


def test_literals_and_identifiers_round_trip_through_sql(spark):
    constants = [
        *EDGE_CASE_TOKENS,
        "a\nb\0",
        -(2**63),
        2**31,
        -0.1,
        5e-324,
        math.inf,
        True,
        None,
    ]
    result_df = spark.range(1).selectExpr(
        *map(literal, constants), f"1 AS {quote('a.`b` c')}"
    )
    assert list(result_df.first()) == [*constants, 1]
    assert result_df.columns[-1] == "a.`b` c"


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "int",
            {
                "007": 7,
                "+7": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "3.0": None,
            },
        ),
        ("int", {" 7": None, "7\n": None, "٣": None, "": None, "7L": None}),
        ("float", {"1.5e2": 150.0, "-2": -2.0, "NaN": None, "1e39": None, "1f": None}),
        ("string", {"": None, " NULL ": " NULL "}),
    ],
)
def test_parses_text_strictly(column, kind, cases):
    parsed_df = with_expressions(column(cases, "string"), x=parsing.parse("x", kind))
    assert values(parsed_df) == list(cases.values())


def test_parses_long_quoted_field_without_truncation(column):
    text = 'a,"b' * 50_000
    line = '1;"' + text.replace('"', '""') + '";'
    field_expr = parsing.unquote(f"{parsing.split_quoted('x', ';')}[1]")
    result_df = column([line], "string").selectExpr(
        parsing.is_well_quoted("x", ";"), field_expr
    )
    assert tuple(result_df.first()) == (True, text)


def test_log_square_token_discretizes_counts(column):
    tokens_df = with_expressions(
        column([None, -1, 2, 3, 100]), x=log_square_token("x", 2)
    )
    assert values(tokens_df) == ["I2-", "I2-SP-1", "I2-SP2", "I2-1", "I2-21"]


def test_equal_width_bins_are_exact_over_full_bigint_range(column):
    low, high = -(2**63), 2**63 - 1
    df = column([low, -1, 0, high, None], "bigint")
    binned_df = with_expressions(df, x=equal_width_bin("x", low, high, 10))
    assert values(binned_df) == [0, 4, 5, 9, None]


def test_score_equal_to_threshold_falls_in_lower_bin(column):
    thresholds = [i / 199 for i in range(1, 199)]
    scores = [
        0.0,
        1.0,
        *(math.nextafter(t, toward) for t in thresholds for toward in (0, t, 1)),
    ]
    binned_df = with_expressions(column(scores, "double"), x=threshold_band("x", 200))
    assert values(binned_df) == [sum(score > t for t in thresholds) for score in scores]
