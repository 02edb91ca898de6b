"""Streaming jobs that ingest blocks from the node and detect chain reorganizations."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chaintally.operators import chain, polls, replies
from chaintally.operators.relational import matching, stack
from chaintally.plans import index, sync
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Change, Snapshot, Store
from chaintally.streaming import batches


def follow_blocks(
    store: Store,
    node_replies: DataFrame,
    every: str | None = None,
    then: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Upsert the latest reply for each sufficiently confirmed block height into the staging tables."""

    def process_batch(change: Change, batch_df: DataFrame, scratch: Scratch) -> None:
        sync.upsert_blocks(change, batch_df, scratch, lag=chain.CONFIRMATION_LAG)

    classified_replies = sync.classify_replies_from_height(
        node_replies, store.chain.start_height
    )
    return batches.start(
        store, "blocks", classified_replies, process_batch, every, then=then
    )


def follow_ledger(
    ledger: Store, staging: Store, node_replies: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Run steady-state indexing: stage each batch of replies, then sync the ledger in a single commit.

    If the job fails between the two steps, the replayed batch skips staging and the ledger catches up.
    """
    return follow_blocks(
        staging, node_replies, every, then=lambda: index.catch_up(ledger, staging)
    )


def followed_blocks(snapshot: Snapshot) -> DataFrame:
    """Return the block at each ingested height with state 'stored', or 'pending' while it awaits confirmations."""
    return stack(
        snapshot.read("blocks").selectExpr("*", "'stored' AS state"),
        replies.flatten_blocks(snapshot.read("pending_blocks")).selectExpr(
            "*", "'pending' AS state"
        ),
    )


def alert_on_reorgs(
    store: Store, node_polls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert into `reorg_alerts` each height for which the node has reported more than one best block."""

    def process_batch(change: Change, updated_tips: DataFrame, _: Scratch) -> None:
        change.upsert(
            "reported_tips", updated_tips.drop("row_id"), ["tip_height", "best_hash"]
        )
        tips = matching(change.read("reported_tips"), updated_tips.select("tip_height"))
        change.upsert("reorg_alerts", polls.reorg_alerts(tips), ["tip_height"])

    reported_tips = polls.reported_tips(node_polls, store.chain.chain)
    return batches.start(
        store, "reorg_alerts", reported_tips, process_batch, every, "update"
    )
