"""Queries on unconfirmed (mempool) transactions."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.functions.hashes import hex_encode_binary_columns
from chaintally.operators import mempool, packages
from chaintally.operators.relational import stack
from chaintally.plans import incremental, transform, unconfirmed, waiting
from chaintally.queries.support import read_ledger, create_store, get_cutoff_and_max
from chaintally.sources.tables import read_staged, read_table


def _sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mempool_sightings")


def unconfirmed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows of pending transactions in first-seen order."""
    store = create_store(spark)
    waiting.publish_unconfirmed_history(
        store, _sightings(spark, data_dir), read_ledger(spark, data_dir)
    )
    return hex_encode_binary_columns(
        store.read("unconfirmed_history").drop("block_height", "tx_index")
    )


def unconfirmed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's statistics, split into confirmed and unconfirmed metrics."""
    return mempool.statistics_with_unconfirmed(
        _sightings(spark, data_dir), read_ledger(spark, data_dir)
    )


def confirm_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mempool transactions, then confirm the mined ones and evict the double-spent ones."""
    store = create_store(spark)
    waiting.record_sightings(store, _sightings(spark, data_dir))
    waiting.confirm(store, read_ledger(spark, data_dir))
    return hex_encode_binary_columns(waiting.statuses(store))


def settle_unconfirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending transactions to a ledger, then settle them by merging the last 10% of heights.

    Return the published statistics for both stages, 'before' and 'after' the merge.
    """
    staged = read_staged(spark, data_dir)
    store = create_store(spark)
    cutoff, _ = get_cutoff_and_max(staged.blocks, "height")
    transform.build_ledger(store, staged.at_heights(f"<= {cutoff}"))
    unconfirmed.publish_sightings(store, _sightings(spark, data_dir))
    initial_stats_df = store.read("stats_addresses").selectExpr(
        "'before' AS stage", "*"
    )
    incremental.merge(store, staged.at_heights(f"> {cutoff}"), batch_number=1)
    return stack(
        initial_stats_df,
        store.read("stats_addresses").selectExpr("'after' AS stage", "*"),
    )


def mempool_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending transactions that spend the same output, ranked by fee rate."""
    return hex_encode_binary_columns(
        mempool.find_conflicts(
            _sightings(spark, data_dir), read_ledger(spark, data_dir)
        )
    )


def mempool_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pending transaction's package fee rate, including the ancestors that must be mined first."""
    return hex_encode_binary_columns(
        packages.package_rates(
            _sightings(spark, data_dir), read_ledger(spark, data_dir)
        )
    )


def confirmation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confirmation delays per fee rate bucket."""
    return mempool.delays_by_fee_rate(
        _sightings(spark, data_dir), read_ledger(spark, data_dir)
    )
