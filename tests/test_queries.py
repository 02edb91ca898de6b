"""Test the catalog queries on empty tables. The results fixture also supports the dirty and sample datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from chaintally.queries.catalog import QUERIES
from tests.support import find_public_functions

BRUTE_FORCE_QUERIES = find_public_functions(
    "tests.brute_force", first_parameter="tables"
)
EXACT_QUERY_NAMES = [name for name in QUERIES if name in BRUTE_FORCE_QUERIES]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Queries run concurrently, as one small query leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    available_datasets = {
        "odd_dir",
        "empty_dir",
        *(["sample_dir"] if "TEST_DATA_DIR" in os.environ else []),
    }
    cases = [
        (case["name"], case["tables"])
        for case in selected_cases
        if case["tables"] in available_datasets
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, dataset): pool.submit(run_query, name, request.getfixturevalue(dataset))
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), [(name, "empty_dir") for name in QUERIES])
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result() == []
