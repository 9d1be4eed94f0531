"""Shared fixtures for the Spark session and the datasets used in end-to-end query tests."""

import os
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from strandline.queries.sql import load_sql_statement
from strandline.sources.tables import SCHEMAS
from tests.odd_rows import write_with_edge_cases

# Retry failed tasks, as a cluster would.
TASK_ATTEMPTS = 2

# Disable the C2 JIT compiler: hundreds of tiny jobs gain nothing from it and would spend most of their time compiling.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption("--data-dir", help="test the queries on this data folder as it is")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master(f"local[*, {TASK_ATTEMPTS}]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def session_with(spark):
    """Return a factory that creates a new Spark session with config overrides."""

    def create_session(overrides):
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture
def like_a_cluster(configure):
    """Disable shuffle partition coalescing and automatic broadcast joins to simulate large tables."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def test_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, test_data, tmp_path_factory):
    """Return `--data-dir` if set, otherwise a directory of the scale factor 0.01 tables plus edge-case rows."""
    if custom_dir := request.config.getoption("--data-dir"):
        return custom_dir
    output_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_cases(test_data / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def table(data_dir):
    """Return a cached loader that reads a named table from `data_dir` as a list of dicts."""
    return cache(lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist())


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@pytest.fixture(scope="session")
def sql_rows(duck):
    """Return a function that runs a named `strandline.queries.sql` statement in DuckDB and returns a list of dicts."""

    def run_query(name):
        result = duck.sql(load_sql_statement(name))
        columns = result.columns
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]

    return run_query
