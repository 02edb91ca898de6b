"""Test that reports and lookups return the same rows from a published ledger as from its staged source tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chaintally.plans import reporting, serving, transform, unconfirmed
from chaintally.queries.catalog import QUERIES
from chaintally.queries.support import create_store
from chaintally.sources.store import ManifestMismatchError
from chaintally.sources.tables import read_staged, read_table
from tests.brute_force.tables import Tables
from tests.support import assert_same_rows, find_public_functions

BRUTE_FORCE_QUERIES = find_public_functions(
    "tests.brute_force", first_parameter="tables"
)


@pytest.fixture(scope="module")
def ledger(spark, odd_dir):
    store = create_store(spark)
    transform.build_ledger(store, read_staged(spark, odd_dir))
    # These unconfirmed transactions may appear only in full-history results.
    unconfirmed.publish_sightings(
        store, read_table(spark, odd_dir, "mempool_sightings")
    )
    return store


@pytest.fixture(scope="module")
def answered(spark, odd_dir, ledger, tmp_path_factory):
    requests_df = read_table(spark, odd_dir, "lookup_requests")
    target_dir = str(tmp_path_factory.mktemp("answers"))
    return serving.answer_requests(
        spark,
        ledger.root,
        requests_df,
        target_dir,
        "bitcoin",
        "main",
        serving.LOOKUP_HANDLERS,
    )


@pytest.fixture(scope="module")
def reported(ledger):
    """Run all reports concurrently and yield their futures, keyed by report name."""

    def run_report(name):
        return reporting.report(name, ledger).collect()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_report, name) for name in reversed(reporting.REPORTS)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", reporting.REPORTS)
def test_report_on_published_ledger_matches_reference(spark, odd_dir, reported, name):
    expected = (
        BRUTE_FORCE_QUERIES[name](Tables(odd_dir))
        if name in BRUTE_FORCE_QUERIES
        else QUERIES[name](spark, odd_dir)
    )
    assert_same_rows(reported[name].result(), expected)


@pytest.mark.parametrize("name", serving.LOOKUP_HANDLERS)
def test_lookup_on_published_ledger_matches_reference(odd_dir, answered, name):
    assert_same_rows(answered.read(name), BRUTE_FORCE_QUERIES[name](Tables(odd_dir)))


def test_report_rejects_store_without_ledger(spark):
    with pytest.raises(ManifestMismatchError):
        reporting.report("rich_list", create_store(spark))
