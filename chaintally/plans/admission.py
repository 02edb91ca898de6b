"""Strict merge: accept only blocks that satisfy the ledger's key constraints and connect to it, each atomically."""

from chaintally.operators import constraints
from chaintally.operators.ledger import PublishedLedger
from chaintally.operators.relational import stack, anti_join
from chaintally.plans import incremental, maintenance, quarantine, transform
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Snapshot, Store
from chaintally.sources.tables import Staged


def merge_valid_blocks(store: Store, incoming: Staged) -> None:
    """Merge heights that pass `constraints.validate_incoming_heights`, and record the rest in `quarantined_heights`.

    Heights already in the ledger are ignored, so a rerun adds nothing. A quarantined height can be
    resubmitted, which replaces its previous validation result.
    """
    transform.require_transformed(store)
    with Scratch(store.spark) as scratch, store.change() as change:
        new_heights = scratch.keep(
            incoming.blocks.select("height").subtract(
                store.read("blocks").select("height")
            )
        )
        incoming = Staged(
            *scratch.keep_all(
                *(df.distinct() for df in incoming.of_heights(new_heights))
            )
        )
        results = scratch.keep(
            constraints.validate_incoming_heights(
                _reconstruct_staged_rows(store), incoming
            )
        )
        valid_heights = results.filter("outcome = 'merged'").select("height")
        quarantined = results.filter("outcome != 'merged'")
        if not valid_heights.isEmpty():
            incremental.apply_revision(change, incoming.of_heights(valid_heights))
        previously_quarantined = anti_join(
            store.read("quarantined_heights", like=quarantined),
            new_heights,
            unique=True,
        )
        change.replace(
            "quarantined_heights", stack(quarantined, previously_quarantined)
        )
    maintenance.tidy(store)


def _reconstruct_staged_rows(snapshot: Snapshot) -> Staged:
    """Reconstruct the staged rows that a ledger was built from, including those superseded in deduplication."""
    ledger = PublishedLedger(snapshot)
    published = (ledger.blocks, ledger.transactions, ledger.inputs, ledger.all_outputs)
    return Staged(
        *map(stack, published, quarantine.read_quarantined(snapshot, "superseded"))
    )
