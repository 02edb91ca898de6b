"""Streaming jobs backfilled from archived tables.

Each table lands in several batches. After each batch, the job resumes from its checkpoint and stops once
it has processed all available data, as it does in a scheduled run.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chaintally.functions.hashes import hex_encode_binary_columns
from chaintally.operators import crediting
from chaintally.plans import transform
from chaintally.queries.support import MAIN_CHAIN, TEST_CHAIN, create_store
from chaintally.session import run_in_parallel
from chaintally.sources.landing import Backfill
from chaintally.sources.store import Chain, Store
from chaintally.sources.tables import read_replies, read_staged, read_table
from chaintally.streaming import coins, mempool, node

DELIVERIES = 3


def _backfilled(
    job: Callable[..., StreamingQuery], *tables: DataFrame, chain: Chain = MAIN_CHAIN
) -> Store:
    spark = tables[0].sparkSession
    store = create_store(spark, chain)
    backfills = run_in_parallel(
        spark, *(partial(Backfill, df, DELIVERIES) for df in tables)
    )
    for batch_index in range(DELIVERIES):
        for backfill in backfills:
            backfill.deliver(batch_index)
        job(store, *(backfill.stream for backfill in backfills)).awaitTermination()
    return store


def _inputs_and_outputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    staged = read_staged(spark, data_dir)
    return staged.inputs.drop("input_data"), staged.outputs


def follow_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream node responses, store each block once it reaches depth three, and return stored and pending blocks."""
    blocks_df = node.followed_blocks(
        _backfilled(node.follow_blocks, read_replies(spark, data_dir), chain=TEST_CHAIN)
    )
    metric_columns = (
        "transactions_count",
        "inputs_count",
        "outputs_count",
        "outputs_total",
    )
    return hex_encode_binary_columns(
        blocks_df.select("height", "block_hash", "state", *metric_columns)
    )


def follow_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream node responses into the published ledger, handling reorgs, and return its blocks."""
    ledger_store = create_store(spark, TEST_CHAIN)
    _backfilled(
        partial(node.follow_ledger, ledger_store),
        read_replies(spark, data_dir),
        chain=TEST_CHAIN,
    )
    blocks_df = ledger_store.read("blocks").select(
        "height", "block_hash", "next_hash", *transform.BLOCK_FIGURES
    )
    return hex_encode_binary_columns(
        blocks_df.join(
            transform.rows_per_block(ledger_store).select("height", "unspent_rows"),
            "height",
        )
    )


def stream_reorg_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each height at which the node has reported more than one best block."""
    store = _backfilled(node.alert_on_reorgs, read_table(spark, data_dir, "node_polls"))
    return hex_encode_binary_columns(store.read("reorg_alerts"))


def stream_address_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update address statistics incrementally as inputs and outputs arrive."""
    store = _backfilled(
        coins.maintain_address_stats, *_inputs_and_outputs(spark, data_dir)
    )
    return crediting.select_confirmed_metrics(store.read("stats_addresses"))


def stream_spend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each spend once both the input and the output it references have arrived."""
    store = _backfilled(coins.emit_spend_links, *_inputs_and_outputs(spark, data_dir))
    return hex_encode_binary_columns(store.read("spend_links"))


def stream_unspent_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the UTXO set by inserting new outputs and deleting spent ones."""
    store = _backfilled(
        coins.maintain_unspent_set, *_inputs_and_outputs(spark, data_dir)
    )
    return hex_encode_binary_columns(store.read("unspent_outputs"))


def stream_wallet_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify each wallet once for each payment to one of its watched addresses."""
    watched_addresses_df = read_table(spark, data_dir, "watched_addresses")

    def start_notification_stream(
        store: Store, outputs_df: DataFrame
    ) -> StreamingQuery:
        return coins.notify_wallets(store, outputs_df, watched_addresses_df)

    store = _backfilled(
        start_notification_stream, read_table(spark, data_dir, "transactions_outputs")
    )
    return hex_encode_binary_columns(store.read("wallet_notifications"))


def stream_mempool_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new unconfirmed transactions and their fees in hourly windows."""
    store = _backfilled(
        mempool.chart_hourly_inflow, read_table(spark, data_dir, "mempool_sightings")
    )
    return store.read("hourly_inflow")
