"""Tests that streaming jobs resume after a stop, replay batches idempotently, and avoid rescanning history."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from chaintally.plans import maintenance
from chaintally.queries import streams
from chaintally.queries.catalog import QUERIES
from chaintally.streaming import batches
from tests.brute_force.tables import Tables
from tests.support import assert_same_rows, get_query_plan, find_public_functions

BRUTE_FORCE_QUERIES = find_public_functions(
    "tests.brute_force", first_parameter="tables"
)
STREAM_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ == streams.__name__
]


@pytest.fixture(scope="module")
def after_a_crash(spark, odd_dir):
    """Crash each stream between its first commit and checkpoint, restart it, and return result futures by name."""
    crashed_roots = set()
    original_start = batches.start

    def fail_once(store):
        if store.root not in crashed_roots:
            crashed_roots.add(store.root)
            raise TimeoutError
        maintenance.tidy(store)

    def start_with_restart(store, *args, **kwargs):
        if store.root not in crashed_roots:
            with pytest.raises(StreamingQueryException):
                original_start(store, *args, **kwargs).awaitTermination()
            assert store.tables
        return original_start(store, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(batches, "tidy", fail_once)
        patch.setattr(batches, "start", start_with_restart)
        patch.setattr(maintenance, "TIDY_AT_FOLDERS", 3)
        patch.setattr(streams, "DELIVERIES", 2)
        return {
            name: pool.submit(
                lambda name: QUERIES[name](spark, odd_dir).collect(), name
            )
            for name in STREAM_QUERY_NAMES
        }


@pytest.mark.parametrize("name", STREAM_QUERY_NAMES)
def test_crash_between_commit_and_checkpoint_does_not_double_count(
    after_a_crash, odd_dir, name
):
    assert_same_rows(
        after_a_crash[name].result(), BRUTE_FORCE_QUERIES[name](Tables(odd_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_spend_links",
        "stream_unspent_set",
        "stream_wallet_notifications",
        "stream_mempool_windows",
    ],
)
def test_micro_batches_filter_store_scans_by_day(
    spark, odd_dir, writes, monkeypatch, name
):
    monkeypatch.setattr(streams, "DELIVERIES", 2)
    QUERIES[name](spark, odd_dir)
    plan_nodes = [node for _, df in writes for node in get_query_plan(df).split("\n\n")]
    assert all(
        "day" in node.partition("Filters:")[2]
        for node in plan_nodes
        if "Location" in node and "/store-" in node
    )
