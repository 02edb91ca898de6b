"""Unconfirmed transactions in the ledger tables: rows with a null height and index, timestamped when first seen.

Pending transactions are few compared with the ledger, and a single block can confirm or invalidate any of them.
Every change therefore recomputes their rows from `waiting_transactions`, and a mined transaction's metrics move
from unconfirmed to confirmed exactly once.
"""

from functools import partial

from pyspark.sql import DataFrame

from chaintally.functions.money import to_money_or_zero
from chaintally.operators import crediting, linking, mempool
from chaintally.operators.ledger import IS_CONFIRMED
from chaintally.operators.relational import stack, anti_join
from chaintally.operators.sieve import BloomFilter, apply_bloom_filter
from chaintally.plans import transform
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Change, Snapshot, Store

WAITING_TABLE = "waiting_transactions"

_TABLES = ("transactions", "address_history", "address_unspent")


def publish_sightings(store: Store, sightings: DataFrame) -> None:
    """Idempotently add mempool transactions to a ledger, skipping known ones and those whose inputs it has spent."""
    transform.require_transformed(store)
    with Scratch(store.spark) as scratch, store.change() as change:
        deltas = _settle(
            change,
            store,
            stack(store.read(WAITING_TABLE, like=sightings), sightings),
            scratch,
        )
        transform.adjust_statistics(change, deltas.limit(0), scratch, deltas)


def settle(change: Change, previous: Snapshot, scratch: Scratch) -> DataFrame | None:
    """Reconcile unconfirmed rows with the confirmed rows in `change`, evicting mined and double-spent transactions.

    Returns the signed deltas of the unconfirmed statistics relative to `previous`, or None if the ledger doesn't
    track pending transactions. Evicted transactions are re-added only if they are observed again.
    """
    return (
        _settle(change, previous, change.read(WAITING_TABLE), scratch)
        if change.has(WAITING_TABLE)
        else None
    )


def _settle(
    change: Change, previous: Snapshot, sightings: DataFrame, scratch: Scratch
) -> DataFrame:
    """Rebuild the unconfirmed rows and return their metric deltas.

    Mined transactions are removed first, so only links for outputs that the rest reference or create are needed.
    """
    mined = apply_bloom_filter(
        change.read("transactions", where=IS_CONFIRMED).select("txid"),
        sightings.select("txid"),
    )
    unmined = scratch.keep(
        mempool.first_sightings(sightings).join(mined, "txid", "left_anti")
    )
    outpoint_filter = BloomFilter(
        mempool.explode_outpoints(unmined).select(*linking.OUTPOINT)
    )
    txid_filter = BloomFilter(unmined.select("txid"))
    links = change.read("links").filter(
        outpoint_filter.passes(*linking.OUTPOINT) | txid_filter.passes("output_txid")
    )
    links = scratch.keep(links.drop(*linking.TEXTS))
    inputs = linking.inputs_of(links)
    outputs = linking.outputs_of(links)
    pending = change.replace(
        WAITING_TABLE,
        anti_join(
            unmined, mempool.find_double_spent_txids(unmined, inputs), unique=True
        ),
    )
    pending_outputs, spends = scratch.keep_all(
        *mempool.pending_outputs_and_spends(pending, outputs, inputs)
    )

    transactions = _as_transactions(pending, pending_outputs, spends)
    history = crediting.history_rows(
        crediting.compute_history_deltas(pending_outputs, spends), transactions
    )
    unspent = crediting.listings(pending_outputs.filter("is_unspent")).select(
        "address", "txid", "vout", "value"
    )
    null_height_key = change.spark.sql("SELECT bigint(NULL) AS block_height")
    _, *written = run_in_parallel(
        change.spark,
        *(
            partial(change.append, table, df)
            for table, df in zip(_TABLES, (transactions, history, unspent))
        ),
        *(partial(change.delete, table, null_height_key) for table in _TABLES),
    )[: len(_TABLES)]
    replaced = (
        previous.read(table, where=f"NOT ({IS_CONFIRMED})") for table in _TABLES[1:]
    )
    return stack(
        crediting.compute_metric_deltas(*written),
        crediting.compute_metric_deltas(*replaced, sign=-1),
    )


def _as_transactions(
    pending: DataFrame, pending_outputs: DataFrame, spends: DataFrame
) -> DataFrame:
    transactions = pending.selectExpr(
        "txid",
        "bigint(NULL) AS block_height",
        "int(NULL) AS tx_index",
        "seen_at AS block_time",
        "size(inputs) AS inputs_count",
        "size(outputs) AS outputs_count",
        "tx_size AS raw_size",
    )
    with_output_totals = transactions.join(
        crediting.aggregate_outputs_by_txid(pending_outputs), "txid", "left"
    )
    return crediting.with_inputs_total(
        with_output_totals.select(
            *transactions.columns, to_money_or_zero("paid_out").alias("outputs_total")
        ),
        spends,
    )
