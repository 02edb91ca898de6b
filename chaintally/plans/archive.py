"""Split raw replies into typed tables, without resolving competing blocks at the same height."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators import replies as reply_ops
from chaintally.operators.relational import stack
from chaintally.plans import quarantine
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Snapshot, Store

_ENVELOPE_TABLES = {
    "accepted_replies": reply_ops.IS_ACCEPTED,
    "absent_replies": "outcome = 'absent'",
    "rejected_replies": "outcome NOT IN ('accepted', 'absent')",
}


def split_envelopes(store: Store, replies: DataFrame) -> None:
    """Write accepted, absent (block not found) and rejected replies to separate tables."""
    with Scratch(store.spark) as scratch, store.change() as change:
        classified = scratch.keep(reply_ops.classify_replies(replies), numbered=True)
        retained_ids = scratch.keep(
            reply_ops.deduplicate_replies(classified).select("row_id")
        )
        deduplicated = classified.join(retained_ids, "row_id", "left_semi").drop(
            "row_id"
        )
        writes = [
            partial(change.replace, table, deduplicated.filter(predicate))
            for table, predicate in _ENVELOPE_TABLES.items()
        ]
        run_in_parallel(store.spark, *writes)


def envelope_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every reply written by `split_envelopes`, with its outcome."""
    replies = stack(*map(snapshot.read, _ENVELOPE_TABLES))
    return replies.select(
        "reply_id", "outcome", "error_code", "error_message", "block.height"
    )


def archive_blocks(store: Store, replies: DataFrame) -> None:
    """Write one typed nested document per block hash to `block_archive`, and count the rejected replies."""
    with Scratch(store.spark) as scratch, store.change() as change:
        classified = scratch.keep(reply_ops.classify_replies(replies), numbered=True)
        documents = reply_ops.documents(classified, "row_id")

        def write_archive() -> None:
            latest_fetches = documents.groupBy("block_hash").agg(
                F.expr("max_by(row_id, reply_id) AS row_id"),
                F.expr("count(DISTINCT reply_id) AS fetches"),
            )
            latest_documents = documents.join(
                scratch.keep(latest_fetches.drop("block_hash")), "row_id"
            )
            change.replace("block_archive", latest_documents.drop("row_id"))

        def record_rejected_replies() -> None:
            quarantine.rejected_replies(change, classified)
            outcome_counts = change.read("rejected_replies").groupBy("outcome").count()
            change.notes["rejected_replies"] = dict(
                map(tuple, outcome_counts.collect())
            )

        run_in_parallel(store.spark, write_archive, record_rejected_replies)
