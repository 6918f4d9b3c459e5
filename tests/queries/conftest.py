"""Fixtures that run each built-in query on the smallest provided dataset and on edge-case tables."""

import functools
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import odd_tables
from tests.comparison import connect, get_physical_plan

MAX_CONCURRENT_QUERIES = 6
# Physical plan nodes for all-pairs joins and row-at-a-time Python UDFs.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def pytest_make_parametrize_id(val, argname):
    return {"query": getattr(val, "__name__", None), "sql": "sql"}.get(argname)


@pytest.fixture(scope="package")
def folders(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd-tables")
    odd_tables.write_all_tables(edge_case_dir)
    return {
        "given": str(Path(os.environ["TEST_DATA_DIR"], "sf0.001")),
        "odd": str(edge_case_dir),
    }


@pytest.fixture(scope="package")
def running(request, spark, folders):
    """Yield futures for the selected tests' queries, run concurrently as planning dominates runtime."""

    def run_query(query, dataset):
        df = query(spark, folders[dataset])
        return df.toArrow(), get_physical_plan(df)

    selected_tests = request.session.items
    test_params = (
        test.callspec.params for test in selected_tests if "result" in test.fixturenames
    )
    unique_cases = dict.fromkeys(
        (params["query"], params["tables"]) for params in test_params
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["given", "odd"])
def tables(request):
    return request.param


@pytest.fixture
def result(running, query, tables):
    """Return the result of the test's ``query`` as an Arrow table."""
    arrow_table, plan = running[query, tables].result()
    assert not [node for node in UNSCALABLE_NODES if node in plan]
    return arrow_table


@pytest.fixture
def rows(result):
    return result.to_pylist()


@pytest.fixture
def read(folders, tables):
    """Return a function that reads an input table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{folders[tables]}/{name}.parquet").to_pylist()


@pytest.fixture
def duck(folders, tables):
    return _get_connection(folders[tables])


_get_connection = functools.cache(connect)
