"""Jobs that maintain the `next_hash` links in a stored blocks table."""

from pyspark.sql import DataFrame

from chaintally.operators import chain
from chaintally.plans.checks import check_next_hashes
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Store


def fill_next_hashes(store: Store, blocks: DataFrame) -> None:
    """Write `blocks` with `next_hash` populated, and record whether any block besides the tip is left unlinked."""
    with store.change() as change:
        change.replace("blocks", chain.with_next_hashes(blocks))
        check_next_hashes(change)


def append_blocks(store: Store, incoming: DataFrame) -> None:
    """Append the incoming blocks that connect to stored blocks, and update their predecessors' `next_hash`.

    Rejected blocks are written to `refused_blocks` with their missing predecessor's height, and can be resubmitted.
    """
    existing = store.read("blocks", like=incoming)
    with Scratch(store.spark) as scratch, store.change() as change:
        classified = scratch.keep(
            chain.admit(existing, chain.deduplicate_by_height(incoming))
        )
        successors = classified.filter("state = 'appended' AND height > 0")
        linked = chain.with_next_hashes(
            classified.filter("state != 'refused'"), successors
        )
        upserts = linked.filter("state = 'appended' OR changed").drop(
            "state", "changed"
        )
        rejected = (
            classified.filter("state = 'refused'")
            .drop("state")
            .selectExpr("*", "height - 1 AS lacking_height")
        )
        run_in_parallel(
            store.spark,
            lambda: change.upsert("blocks", upserts, ["height"]),
            lambda: change.replace("refused_blocks", rejected),
        )
