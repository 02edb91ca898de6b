"""Shared helpers for the query functions."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators.ledger import Ledger, StagedLedger
from chaintally.plans import layout
from chaintally.sources.scratch import work_folder
from chaintally.sources.store import Chain, Store
from chaintally.sources.tables import read_staged

# The staged tables, polls and mempool sightings come from mainnet; the landed node responses come from testnet.
MAIN_CHAIN = Chain(chain="main")
TEST_CHAIN = Chain(chain="test")


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    return StagedLedger(read_staged(spark, data_dir))


def create_store(spark: SparkSession, chain: Chain = MAIN_CHAIN) -> Store:
    return Store.open_or_create(spark, work_folder(spark, "store"), chain)


def get_cutoff_and_max(df: DataFrame, column: str) -> tuple[int, int]:
    """Return the cutoff at 90% of the column's range (rounded down) and its maximum, or (0, 0) if `df` is empty."""
    min_value, max_value = (
        value or 0
        for value in df.selectExpr(f"min({column})", f"max({column})").first()
    )
    return min_value + (max_value - min_value) * 9 // 10, max_value


def publish_and_read(table: str, df: DataFrame, arranged: bool = False) -> DataFrame:
    """Write `df` to a table in a new store and read it back. If `arranged`, repartition and sort it for lookups."""
    with create_store(df.sparkSession).change() as change:
        return (
            layout.overwrite_table(change, table, df)
            if arranged
            else change.replace(table, df)
        )
