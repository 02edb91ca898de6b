"""Queries on stored blocks and the node's chain status."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.functions.hashes import hex_encode_binary_columns
from chaintally.operators import chain, polls
from chaintally.operators.relational import stack
from chaintally.plans import blocks as block_jobs
from chaintally.queries.support import create_store
from chaintally.sources.tables import read_table


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "blocks")


def next_hash_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate each block's `next_hash` from the next height, and flag blocks that remain unlinked."""
    store = create_store(spark)
    block_jobs.fill_next_hashes(store, _blocks(spark, data_dir))
    blocks_df = store.read("blocks")
    return hex_encode_binary_columns(
        blocks_df.select(
            "block_hash",
            "height",
            "next_hash",
            "changed",
            chain.is_unlinked(blocks_df).alias("unlinked"),
        )
    )


def append_block_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unprocessed blocks to the processed ones, rejecting those whose predecessor is missing."""
    blocks_df = chain.deduplicate_by_height(_blocks(spark, data_dir))
    store = create_store(spark)
    with store.change() as change:
        change.replace("blocks", blocks_df.filter("processed"))
    block_jobs.append_blocks(store, blocks_df.filter("NOT processed"))
    states_df = stack(
        store.read("blocks").selectExpr(
            "*", "IF(processed, 'stored', 'appended') AS state"
        ),
        store.read("refused_blocks").selectExpr("*", "'refused' AS state"),
    )
    return hex_encode_binary_columns(
        states_df.select("height", "block_hash", "state", "next_hash")
    )


def blocks_unprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heights that an interrupted transform has not yet processed."""
    return chain.get_pending_heights(_blocks(spark, data_dir))


def skipped_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the height ranges skipped by an interrupted parallel load."""
    return chain.find_height_gaps(_blocks(spark, data_dir))


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heights to fetch next for an initial load and for an incremental sync."""
    return chain.build_sync_plan(
        _blocks(spark, data_dir), read_table(spark, data_dir, "node_polls")
    )


def best_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best stored block and its lag behind the node."""
    return hex_encode_binary_columns(
        chain.get_best_block(
            _blocks(spark, data_dir), read_table(spark, data_dir, "node_polls")
        )
    )


def chain_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls in which the node's best block advanced, was replaced or was rolled back."""
    return hex_encode_binary_columns(
        polls.status_changes(read_table(spark, data_dir, "node_polls"))
    )


def node_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which the node was starting up, unresponsive or on the wrong chain."""
    return polls.find_outages(read_table(spark, data_dir, "node_polls"))
