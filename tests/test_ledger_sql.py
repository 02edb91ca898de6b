"""Compare the ledger tables with their reference SQL queries, run in DuckDB."""

import duckdb
import pytest

from chaintally.queries import ledger_sql
from chaintally.queries.catalog import QUERIES
from chaintally.sources.tables import STAGED_TABLES
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(ledger_sql, name.upper())]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    actual_df = QUERIES[name](spark, sample_dir)
    with duckdb.connect() as connection:
        for table in STAGED_TABLES:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(ledger_sql, name.upper()))
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
