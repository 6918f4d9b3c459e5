"""Shared fixtures: a local Spark session, DataFrame factories and Spark config overrides."""

import pytest

from clickmill.session import get_session
from clickmill.sources.store import Store
from clickmill.sources.tables import create_local_dataframe
from clickmill.sources.workspace import CHECKPOINT_DIR

SPARK_CONFIG = {
    # Allow one retry per task, to mimic task retries on a cluster.
    "spark.master": "local[6,2]",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.driver.memory": "6g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # On small test data, the JVM's optimizing JIT compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session("clickmill tests", SPARK_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def column(table):
    """Return a factory that builds a DataFrame with ``row_id`` and a single value column ``x``."""
    return lambda values, kind="int": table(
        enumerate(values), f"row_id bigint, x {kind}"
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
