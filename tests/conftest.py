"""Shared fixtures, including the local Spark session and common input tables."""

import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    get_data_dir,
    get_physical_plan,
    session_settings,
    write_tables,
)

_JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The tests run many short queries, so compilation takes longer than execution.
        .config("spark.driver.extraJavaOptions", _JVM_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory containing a small edge-case version of every input table."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def as_if_large(spark):
    """Run a test with settings that force the large-data code paths on small tables."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def plan_of(spark, monkeypatch):
    """Return a helper that captures physical plans for a job's checkpoints, writes and result."""
    df_class, plans = type(spark.range(0)), []

    def with_plan_capture(method):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return method(df)

        return wrapper

    def run(job) -> str:
        result = job(spark, get_data_dir("sf0.001"))
        return "\n".join([*plans, get_physical_plan(result)])

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return run
