"""Order-insensitive table comparisons, with a tolerance for floating-point values only."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = (
    "train_log test_log raw_lines csv_lines record_files search_log ad_catalog keyword_vectors"
    " token_weights layer_weights holdout_scores history_lines"
).split()


def connect(data_dir):
    """Return an in-memory DuckDB connection with the tables from ``data_dir`` loaded."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table):
    assert actual.schema.names == expected.schema.names
    assert [*map(_normalize_type_name, actual.schema.types)] == [
        *map(_normalize_type_name, expected.schema.types)
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def values(df, column="x", order_by="row_id"):
    """Collect one column of a DataFrame as a list, sorted by ``order_by``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _to_tuples(table):
    return zip(*(column.to_pylist() for column in table.columns))


def _normalize_type_name(kind):
    if pa.types.is_list(kind) or pa.types.is_large_list(kind):
        return [_normalize_type_name(kind.value_type)]
    return str(kind).removeprefix("large_")


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.5e}" for value in row if isinstance(value, float)]


def _close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
