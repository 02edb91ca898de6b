"""SparkSession configuration for the jobs, and a helper for running independent actions concurrently."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins are structured so that adaptive query execution can split a skewed key across multiple tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when runtime statistics show that the smaller side fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The jobs repeat the same few hundred stages, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, each stream restart would recompile all of its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The streaming jobs accept arbitrarily late data, so their state never expires and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Verbose plan descriptions and per-column call site capture slow down query planning.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings needed only by the jobs that parse the node's JSON.
PARSING_SETTINGS = {
    # Keep the last value of a duplicate key, including inside VARIANT values. Spark has no per-call option for this.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A row can hold an entire multi-megabyte block, so the default batch of 4,096 rows would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# Broadcast threshold for jobs with around a hundred joins. Each broadcast table is collected on the driver.
SMALL_BROADCAST_BYTES = 1 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("chaintally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parsing_session(spark: SparkSession) -> SparkSession:
    """Clone `spark` with `PARSING_SETTINGS`, which apply only to DataFrames read through the new session."""
    return _clone_session(spark, PARSING_SETTINGS)


def shuffle_join_session(spark: SparkSession) -> SparkSession:
    """Return a session with broadcast join thresholds capped at `SMALL_BROADCAST_BYTES`, keeping any lower ones."""
    overrides = {
        key: str(SMALL_BROADCAST_BYTES)
        for key in (
            "spark.sql.autoBroadcastJoinThreshold",
            "spark.sql.adaptive.autoBroadcastJoinThreshold",
        )
        if _parse_byte_size(spark.conf.get(key) or "0") > SMALL_BROADCAST_BYTES
    }
    return _clone_session(spark, overrides) if overrides else spark


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    settings = {**spark.conf.getAll, **overrides}
    session = spark.newSession()
    for key, value in settings.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def require_parsing_session(df: DataFrame) -> None:
    """Raise ValueError if the DataFrame's session does not allow duplicate JSON keys."""
    if df.sparkSession.conf.get("spark.sql.variant.allowDuplicateKeys") != "true":
        raise ValueError(
            "read the node's JSON through parsing_session(spark), as the readers in `sources` do"
        )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
