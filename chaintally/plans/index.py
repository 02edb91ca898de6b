"""End-to-end indexer: the initial load from node replies to a published ledger, and later incremental updates."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators import linking
from chaintally.operators.chain import get_height_range
from chaintally.operators.relational import matching, stack, anti_join
from chaintally.plans import (
    incremental,
    layout,
    maintenance,
    quarantine,
    sync,
    transform,
)
from chaintally.plans.relinking import Removal
from chaintally.session import shuffle_join_session
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Chain, Snapshot, Store
from chaintally.sources.tables import Staged


def index_chain(
    spark: SparkSession, replies: DataFrame, target: str, chain: Chain
) -> Store:
    """Load the replies into `target/staging`, then publish the ledger in `target/ledger`.

    Each manifest records its completed stage, so a restart skips completed stages.
    """
    ledger = Store.open_or_create(spark, f"{target}/ledger", chain)
    if ledger.has_finished(transform.TRANSFORMED):
        return ledger
    staging = Store.open_or_create(spark, f"{target}/staging", chain)
    if not staging.has_finished(sync.LOADED):
        staging = sync.sync(spark, replies, staging.root, chain).store
    catch_up(ledger, staging)
    return ledger


def catch_up(ledger: Store, staging: Snapshot) -> None:
    """Sync a ledger with the staged tables in one commit. Safe to interrupt and rerun at any point.

    The first run performs the full transform. Later runs process only the heights that differ: replaced blocks,
    backfilled gaps and new blocks. This requires many joins with the batch, so only the smallest tables are
    broadcast.
    """
    session = shuffle_join_session(ledger.spark)
    staged = sync.read_staged_tables(Snapshot(session, staging.root, staging.manifest))
    with ledger.through(session), Scratch(session) as scratch:
        if not ledger.has_finished(transform.TRANSFORMED):
            transform.transform(ledger, _drop_duplicate_txid_rows(staged, scratch))
            return
        fetch_key = ["height", "block_hash", "reply_id"]
        fetch_counts = (
            stack(
                staged.blocks.select(*fetch_key),
                ledger.read("blocks").select(*fetch_key),
            )
            .groupBy(*fetch_key)
            .count()
        )
        changed_heights = scratch.keep(
            fetch_counts.filter("count = 1").select("height").distinct()
        )
        min_height, _ = get_height_range(changed_heights)
        if min_height is None:
            return
        txids = scratch.keep(_txids_at(ledger, staged, changed_heights, min_height))
        batch = _drop_duplicate_txid_rows(
            _select_staged_rows(staged, changed_heights, txids, scratch), scratch
        )
        with ledger.change() as change:
            incremental.apply_revision(
                change,
                Staged(*scratch.keep_all(*batch)),
                Removal(min_height, changed_heights, txids),
            )
    maintenance.tidy(ledger)


def _txids_at(
    ledger: Snapshot, staged: Staged, heights: DataFrame, min_height: int
) -> DataFrame:
    """Return the txids previously or currently at `heights`. The update may reassign them to other heights."""
    published = ledger.read("transactions", where=layout.from_height(min_height))
    superseded = quarantine.read_quarantined(ledger, "superseded").transactions
    all_txs = stack(
        *(
            df.select("txid", "block_height")
            for df in (published, superseded, staged.transactions)
        )
    )
    recent_txs = all_txs.filter(f"block_height >= {min_height}")
    return (
        matching(recent_txs, heights.toDF("block_height"), unique=True)
        .select("txid")
        .distinct()
    )


def _select_staged_rows(
    staged: Staged, heights: DataFrame, txids: DataFrame, scratch: Scratch
) -> Staged:
    """Select the blocks at `heights`, and the rows for `txids` from any block."""
    # Find the transactions' height range from the key columns first, to limit the scan of the wide rows.
    tx_heights = matching(staged.transactions, txids, unique=True).selectExpr(
        "block_height AS height"
    )
    min_height, max_height = get_height_range(tx_heights)
    pruned = (
        staged.emptied()
        if min_height is None
        else staged.at_heights(f"BETWEEN {min_height} AND {max_height}")
    )
    transactions, inputs, outputs = (
        matching(df, txids, unique=True) for df in pruned[1:]
    )
    return Staged(
        staged.of_heights(heights).blocks, scratch.keep(transactions), inputs, outputs
    )


def _drop_duplicate_txid_rows(staged: Staged, scratch: Scratch) -> Staged:
    """Drop the inputs and outputs of all but the first occurrence of each txid.

    A duplicate may have different inputs or more outputs than the first occurrence, and these must not be counted.
    """
    position_cols = ["block_height", "tx_index"]
    transactions = staged.transactions
    first_occurrences = linking.deduplicate_transactions(transactions).select(
        *position_cols
    )
    duplicates = scratch.keep(
        transactions.select(*position_cols).join(
            first_occurrences, position_cols, "left_anti"
        )
    )
    inputs, outputs = (
        anti_join(df, duplicates, unique=True) for df in (staged.inputs, staged.outputs)
    )
    return Staged(staged.blocks, staged.transactions, inputs, outputs)
