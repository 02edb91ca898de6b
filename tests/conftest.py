"""Shared fixtures for the Spark session and input tables."""

import os

import pytest

from chaintally.session import build_session
from chaintally.sources import scratch, store
from chaintally.sources.files import write_parquet
from tests.odd_tables import EdgeCaseChain, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        # Tests run thousands of tiny stages, so the optimising JIT compiler isn't worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def scattered(configure):
    """Disable partition coalescing and automatic broadcast joins so small datasets behave like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def writes(monkeypatch):
    """Record every write to a store or to scratch space as a (path, DataFrame) pair."""
    recorded_writes = []

    def write_and_record(df, path, *partition_by):
        write_parquet(df, path, *partition_by)
        recorded_writes.append((path, df))

    for module in (scratch, store):
        monkeypatch.setattr(module, "write_parquet", write_and_record)
    return recorded_writes


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Return a factory that writes input tables, passed as `table_name=rows`, to a new data directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )


@pytest.fixture(scope="session")
def odd_dir(folder_of):
    return folder_of(**EdgeCaseChain(seed=1).rows)


@pytest.fixture(scope="session")
def empty_dir(folder_of):
    return folder_of()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
