"""Load blocks from node replies into the four staged tables.

A load publishes all its tables in one commit, so each block is stored atomically. Replies are parsed once
and materialized, then deduplicated on their keys alone and joined back to their documents once.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.operators import chain as chain_ops
from chaintally.operators import replies as reply_ops
from chaintally.operators.relational import matching, stack, anti_join
from chaintally.plans import quarantine
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import (
    CREATED,
    Chain,
    Change,
    ManifestMismatchError,
    Snapshot,
    Store,
)
from chaintally.sources.tables import STAGED_TABLES, Staged

LOADED = "loaded"

_NO_HEIGHT = -1


@dataclass(frozen=True)
class SyncResult:
    """The store after a load, and its maximum height before the load (-1 if it was empty)."""

    store: Store
    best_before: int


def read_staged_tables(tables: Snapshot) -> Staged:
    return Staged(*map(tables.read, STAGED_TABLES))


def sync(
    spark: SparkSession,
    replies: DataFrame,
    target: str,
    chain: Chain,
    earliest: bool = False,
) -> SyncResult:
    """Insert one block for each missing height, from the start height to the tip minus the confirmation lag.

    Handles both the initial load and restarts. Stored blocks never change, so reruns are idempotent. Replies
    without a block go to `rejected_replies`, and remaining gaps to `missing_heights`. The latest reply per height
    is used, or the first if `earliest` is set, which matches a load that stores each block on arrival.
    """
    store = Store.open_or_create(spark, target, chain)
    _require_staging(store)
    with Scratch(replies.sparkSession) as scratch, store.change() as change:
        classified = scratch.keep(
            classify_replies_from_height(replies, chain.start_height), numbered=True
        )
        documents = reply_ops.documents(classified, "row_id")
        stored_heights = store.read("blocks", like=documents).select("height")
        deduplicated, tip, max_stored_height = run_in_parallel(
            spark,
            lambda: scratch.keep(
                reply_ops.deduplicate_by_height(documents, earliest).select(
                    "height", "row_id"
                )
            ),
            lambda: _max_height(documents),
            lambda: _max_height(stored_heights),
        )
        # Backfill gaps below the highest stored block even if this batch ends below it.
        end_height = max(tip - chain_ops.CONFIRMATION_LAG, max_stored_height)
        to_insert = scratch.keep(
            deduplicated.filter(f"height <= {end_height}").join(
                stored_heights, "height", "left_anti"
            )
        )
        end_sentinel = spark.range(
            end_height + 1, end_height + 2, numPartitions=1
        ).toDF("height")
        covered_heights = stack(
            stored_heights, to_insert.select("height"), end_sentinel
        )
        run_in_parallel(
            spark,
            lambda: _append_blocks(
                change,
                scratch.keep(
                    matching(documents, to_insert.select("row_id"), unique=True)
                ),
            ),
            lambda: change.replace(
                "missing_heights",
                chain_ops.find_height_gaps(covered_heights, chain.start_height),
            ),
            lambda: quarantine.rejected_replies(change, classified),
        )
        _advance_tip(change, tip)
        change.finish(LOADED)
    return SyncResult(store, max_stored_height)


def refetch(
    spark: SparkSession, replies: DataFrame, target: str, chain: Chain, lag: int = 0
) -> Store:
    """Apply one batch of refetched blocks to the staged tables, holding back those less than `lag` below the tip."""
    store = Store.open_or_create(spark, target, chain)
    with Scratch(replies.sparkSession) as scratch, store.change() as change:
        upsert_blocks(
            change,
            scratch.keep(
                classify_replies_from_height(replies, chain.start_height), numbered=True
            ),
            scratch,
            lag,
        )
    return store


def upsert_blocks(
    change: Change, classified: DataFrame, scratch: Scratch, lag: int = 0
) -> None:
    """Upsert the latest accepted reply for each height, regardless of arrival order.

    `classified` must have a `row_id` column. A replaced block is deleted with all its transactions, inputs and
    outputs, and its txids are recorded in `displaced_transactions`. Blocks less than `lag` below the highest
    height seen are buffered in `pending_blocks`.
    """
    _require_staging(change)
    incoming = reply_ops.documents(classified, "row_id")
    candidates = stack(
        incoming,
        change.read("pending_blocks", like=incoming).withColumn("row_id", F.lit(-1)),
    )
    latest = scratch.keep(
        _latest_replies(candidates, change.read("blocks", like=incoming))
    )
    is_past_lag = f"height <= {_advance_tip(change, _max_height(latest)) - lag}"
    selected = matching(
        candidates, latest.select("reply_id", "row_id"), unique=True
    ).drop("row_id")
    superseded = anti_join(candidates, latest.select("reply_id"), unique=True)
    displaced = superseded.selectExpr(
        "height", "block_hash", "explode(transactions.txid) AS txid"
    )

    replaced = latest.filter(
        f"{is_past_lag} AND row_id IS NOT NULL AND stored_hash IS NOT NULL"
    )
    if change.has("blocks") and not replaced.isEmpty():
        stored = change.read("transactions_initial").selectExpr(
            "block_height AS height", "txid"
        )
        displaced = stack(
            displaced,
            stored.join(
                replaced.selectExpr("height", "stored_hash AS block_hash"), "height"
            ),
        )
        _delete_blocks(change, replaced.select("height"))
    run_in_parallel(
        change.spark,
        lambda: _append_blocks(change, selected.filter(is_past_lag)),
        lambda: change.replace(
            "pending_blocks", selected.filter(f"NOT ({is_past_lag})")
        ),
        lambda: change.append("displaced_transactions", displaced.distinct()),
        lambda: quarantine.rejected_replies(change, classified),
    )
    change.finish(LOADED)


def _require_staging(tables: Snapshot) -> None:
    """Raise if the store is past the load stage, since its `blocks` table then belongs to a ledger."""
    if tables.stage not in (CREATED, LOADED):
        raise ManifestMismatchError(
            f"{tables.root} is at stage {tables.stage!r}, and takes no staged rows"
        )


def _latest_replies(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each candidate height's latest `reply_id`, its `row_id` (null if already stored) and `stored_hash`."""
    existing = matching(
        stored.selectExpr("height", "reply_id", "block_hash AS stored_hash"),
        candidates.select("height"),
    )
    versions = stack(candidates.select("height", "reply_id", "row_id"), existing)
    return versions.groupBy("height").agg(
        F.expr("max(reply_id) AS reply_id"),
        F.expr("max_by(row_id, struct(reply_id, stored_hash IS NOT NULL)) AS row_id"),
        F.expr("max(stored_hash) AS stored_hash"),
    )


def classify_replies_from_height(replies: DataFrame, start_height: int) -> DataFrame:
    """Classify replies and filter out blocks below `start_height`."""
    return reply_ops.classify_replies(replies).filter(
        f"block IS NULL OR block.height >= {start_height}"
    )


def _advance_tip(change: Change, observed_height: int) -> int:
    """Record and return the maximum height of any accepted reply so far."""
    change.notes["tip"] = max(change.notes.get("tip", _NO_HEIGHT), observed_height)
    return change.notes["tip"]


def _max_height(blocks: DataFrame) -> int:
    _, max_height = chain_ops.get_height_range(blocks)
    return _NO_HEIGHT if max_height is None else max_height


def _append_blocks(change: Change, documents: DataFrame) -> None:
    tables = zip(STAGED_TABLES, reply_ops.to_staged_tables(documents))
    run_in_parallel(
        change.spark, *(partial(change.append, table, df) for table, df in tables)
    )


def _delete_blocks(change: Change, heights: DataFrame) -> None:
    delete_keys = {
        table: heights if table == "blocks" else heights.toDF("block_height")
        for table in STAGED_TABLES
    }
    run_in_parallel(
        change.spark,
        *(partial(change.delete, table, keys) for table, keys in delete_keys.items()),
    )


def rows_per_height(staged: Staged) -> DataFrame:
    """Count the staged transactions, inputs and outputs of each stored block."""
    combined = stack(
        staged.blocks.selectExpr("height AS block_height", "block_hash"),
        staged.transactions.selectExpr("block_height", "1 AS transaction"),
        staged.inputs.selectExpr("block_height", "1 AS input"),
        staged.outputs.selectExpr("block_height", "1 AS output"),
    )
    return combined.groupBy(F.col("block_height").alias("height")).agg(
        F.expr("max(block_hash) AS block_hash"),
        *(
            F.expr(f"count({kind}) AS {kind}s_count")
            for kind in ("transaction", "input", "output")
        ),
    )
