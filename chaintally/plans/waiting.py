"""Jobs that persist mempool transactions and update them as blocks are mined."""

from pyspark.sql import DataFrame

from chaintally.operators import mempool
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import matching, stack
from chaintally.plans import layout
from chaintally.sources.store import Snapshot, Store

_NULL_POSITION = (
    "CAST(NULL AS bigint) AS block_height",
    "CAST(NULL AS int) AS tx_index",
)


def record_sightings(store: Store, sightings: DataFrame) -> None:
    """Append previously unseen transactions to `sighted_transactions`, with a null height and index."""
    sighted_df = mempool.first_sightings(sightings).selectExpr("*", *_NULL_POSITION)
    existing_df = stack(
        *(
            store.read(table, like=sighted_df)
            for table in ("sighted_transactions", "evicted_transactions")
        )
    )
    with store.change() as change:
        change.append(
            "sighted_transactions", sighted_df.join(existing_df, "txid", "left_anti")
        )


def confirm(store: Store, ledger: Ledger) -> None:
    """Upsert the block position of mined transactions and move double-spent ones to `evicted_transactions`.

    Only pending transactions are processed, so the merge is idempotent. Eviction does not
    cascade to descendants.
    """
    pending_df = store.read("sighted_transactions").filter("block_height IS NULL")
    positions_df = ledger.transactions.select("txid", "block_height", "tx_index")
    with store.change() as change:
        confirmed_df = pending_df.drop("block_height", "tx_index").join(
            positions_df, "txid"
        )
        unconfirmed_df = pending_df.join(
            change.upsert("sighted_transactions", confirmed_df, ["txid"]),
            "txid",
            "left_anti",
        )
        double_spent_df = matching(
            unconfirmed_df,
            mempool.find_double_spent_txids(unconfirmed_df, ledger.inputs),
            unique=True,
        )
        evicted_df = change.append("evicted_transactions", double_spent_df)
        change.delete("sighted_transactions", evicted_df.select("txid"))


def statuses(snapshot: Snapshot) -> DataFrame:
    """Return every transaction seen in the mempool with its status: 'confirmed', 'waiting' or 'evicted'."""
    sighted_df = snapshot.read("sighted_transactions").selectExpr(
        "*", "IF(block_height IS NULL, 'waiting', 'confirmed') AS status"
    )
    evicted_df = snapshot.read("evicted_transactions").selectExpr(
        "*", "'evicted' AS status"
    )
    return stack(sighted_df, evicted_df).selectExpr(
        "txid", "seen_at AS first_seen", "status", "block_height", "tx_index"
    )


def publish_unconfirmed_history(
    store: Store, sightings: DataFrame, ledger: Ledger
) -> None:
    """Overwrite `unconfirmed_history` with the history rows of pending transactions, with a null height and index."""
    history_df = mempool.unconfirmed_history(sightings, ledger).selectExpr(
        "*", *_NULL_POSITION
    )
    with store.change() as change:
        layout.overwrite_table(change, "unconfirmed_history", history_df)
