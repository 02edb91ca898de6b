"""Incremental updates to a published ledger: merge newly loaded blocks, remove blocks, or do both in one commit.

After an update, every table, the quarantine and the checks match a full rebuild from the ledger's resulting rows.
Only affected rows are written. To find them, a merge scans the links and the transaction keys once each, and
shuffles only the rows that pass a Bloom filter. A rollback skips settled links below the rollback height.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import total
from chaintally.operators import chain, crediting, linking
from chaintally.operators.ledger import IS_CONFIRMED
from chaintally.operators.relational import skew_join, matching, stack
from chaintally.operators.sieve import BloomFilter, apply_bloom_filter
from chaintally.plans import (
    checks,
    layout,
    maintenance,
    quarantine,
    relinking,
    transform,
    unconfirmed,
)
from chaintally.plans.relinking import RelinkResult, Removal
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch, materialize
from chaintally.sources.store import Change, Snapshot, Store
from chaintally.sources.tables import Staged


def last_batch(ledger: Snapshot) -> int:
    """Return the number of the last merged batch, or -1 if none has been merged."""
    return ledger.notes.get("merged_batch", -1)


def merge(store: Store, batch: Staged, batch_number: int) -> bool:
    """Merge a batch of staged rows. Batch numbers must increase; a replayed batch is skipped and returns False.

    Rows may arrive out of order. An input whose output is missing stays in `links` until the output arrives, and
    outputs and spends are counted once their transaction is present.
    """
    transform.require_transformed(store)
    if batch_number <= last_batch(store):
        return False
    missing_block_txs = quarantine.read_quarantined(store, "no_block").transactions
    recovered_txs = matching(
        missing_block_txs, batch.blocks.selectExpr("height AS block_height")
    )
    with store.change() as change:
        apply_revision(
            change,
            batch._replace(transactions=stack(batch.transactions, recovered_txs)),
        )
        change.notes["merged_batch"] = batch_number
    maintenance.tidy(store)
    return True


def roll_back(store: Store, from_height: int) -> None:
    """Remove all data at or above a height, for example after a chain reorganisation. This is idempotent."""
    with store.change() as change:
        apply_revision(change, None, Removal(from_height))


def delete_contested(store: Store) -> DataFrame:
    """Delete heights that have multiple blocks so they can be refetched, and return a deletion report.

    A height whose predecessor is missing is skipped and left unchanged.
    """
    duplicate_heights = materialize(chain.find_duplicate_heights(store.read("blocks")))
    report = duplicate_heights.join(
        transform.rows_per_block(store, duplicate_heights.select("height")), "height"
    ).selectExpr(
        "height",
        "deletable AS deleted",
        "IF(deletable, blocks, 0) AS blocks_removed",
        "IF(deletable, tx_count, 0) AS transactions_removed",
        "IF(deletable, history_rows, 0) AS history_removed",
        "IF(deletable, unspent_rows, 0) AS unspent_removed",
    )
    delete_heights(store, duplicate_heights.filter("deletable").select("height"))
    return report


def delete_heights(store: Store, heights: DataFrame) -> None:
    """Delete the blocks, transactions, inputs and outputs at `heights`, and all data derived from them.

    The `next_hash` of each preceding block is cleared. A transaction that also appears in a higher block is
    reassigned to that block, and its rows are restored from the quarantine.
    """
    transform.require_transformed(store)
    with Scratch(store.spark) as scratch:
        heights = scratch.keep(heights.distinct())
        min_height, _ = chain.get_height_range(heights)
        if min_height is not None:
            removal = Removal(min_height, heights)
            empty_blocks, *superseded = quarantine.read_quarantined(
                store, "superseded"
            ).at_heights(f"> {min_height}")
            with store.change() as change:
                apply_revision(
                    change,
                    Staged(empty_blocks, *map(removal.staying, superseded)),
                    removal,
                )


def apply_revision(
    change: Change, batch: Staged | None, removal: Removal = Removal()
) -> None:
    """Delete the ledger rows selected by `removal`, and merge in the staged rows of `batch`."""
    transform.require_transformed(change)
    with Scratch(change.spark) as scratch:
        _Revision(change, batch, removal, scratch).apply()


class _Revision:
    """The steps of `apply_revision`. Existing data is always read from `ledger`, the snapshot before the change."""

    def __init__(
        self, change: Change, batch: Staged | None, removal: Removal, scratch: Scratch
    ):
        self.change = change
        self.ledger = change.frozen()
        self.removal = removal
        self.scratch = scratch
        self.only_removes = batch is None
        self.batch = transform.prepare_staged(
            batch or quarantine.read_quarantined(change, "superseded").emptied()
        )

    def apply(self) -> None:
        change, scratch = self.change, self.scratch
        txids, outpoints = scratch.keep_all(
            self._named_txids(), relinking.referenced_outpoints(self.batch.inputs)
        )
        old_links = relinking.read_affected_links(
            self.ledger,
            txids,
            None if self.only_removes else outpoints,
            self.removal,
            scratch,
        )
        relinked = relinking.relink(
            change,
            old_links,
            self.batch.inputs,
            self.batch.outputs,
            self.removal,
            scratch,
        )

        existing_txs = self._known_transactions(txids, relinked)
        stale = existing_txs.filter("is_changed")
        unchanged = existing_txs.filter("NOT is_changed").select("txid")
        # The stale transactions' heights are now known, so read raw bytes and history only from those buckets.
        bucket_filter = layout.height_bucket_filter(_select_heights(stale))
        stored_tables = (
            self.ledger.read(table, where=bucket_filter)
            for table in ("transactions", "address_history")
        )
        may_be_stale = BloomFilter(stale.select("txid")).passes("txid")
        stale_rows = (
            matching(df.filter(may_be_stale), stale.select("txid"), unique=True)
            for df in stored_tables
        )
        old_transactions, old_history = scratch.keep_all(*stale_rows)
        candidate_txs = stack(
            self.removal.staying(old_transactions), self.batch.transactions
        )
        candidate_txs = candidate_txs.select(*transform.TRANSACTION_COLUMNS)

        def write_and_validate() -> None:
            transactions = self._write_transactions(
                candidate_txs, old_transactions, relinked
            )
            final_txids = stack(unchanged, transactions.select("txid"))
            chain_rows, address_rows = run_in_parallel(
                change.spark,
                lambda: self._write_blocks(
                    stack(_select_heights(stale), _select_heights(transactions)),
                    relinked,
                ),
                lambda: self._write_address_rows(
                    transactions, old_history, existing_txs, final_txids, relinked
                ),
            )
            checks.check_revision(
                change, *chain_rows, checks.DerivedRows(final_txids, *address_rows)
            )

        candidates = (candidate_txs, relinked.inputs, relinked.outputs)
        run_in_parallel(
            change.spark,
            write_and_validate,
            lambda: quarantine.update_quarantine(
                change, candidates, self.removal, scratch
            ),
        )

    def _named_txids(self) -> DataFrame:
        """Return the distinct txids of incoming rows and of transactions being removed."""
        txid_dfs = [df.select("txid") for df in self.batch[1:]]
        if self.removal.lowest is not None:
            recent_txs = self.ledger.read(
                "transactions", where=layout.from_height(self.removal.lowest)
            )
            txid_dfs.append(self.removal.going(recent_txs).select("txid"))
        if self.removal.txids is not None:
            txid_dfs.append(self.removal.txids)
        return stack(*txid_dfs).distinct()

    def _known_transactions(
        self, txids: DataFrame, relinked: RelinkResult
    ) -> DataFrame:
        """Return the affected stored transactions. `is_changed` is false for those that only have outputs spent."""
        affected = stack(
            txids.selectExpr("txid", "true AS is_changed"), relinked.reached_txids()
        )
        affected = self.scratch.keep(
            affected.groupBy("txid").agg(F.expr("bool_or(is_changed) AS is_changed"))
        )
        keys = self.ledger.read("transactions", where=IS_CONFIRMED).select(
            "txid", "block_height"
        )
        return self.scratch.keep(
            skew_join(
                apply_bloom_filter(keys, affected.select("txid")), affected, ["txid"]
            )
        )

    def _write_transactions(
        self,
        candidate_txs: DataFrame,
        old_transactions: DataFrame,
        relinked: RelinkResult,
    ) -> DataFrame:
        """Upsert transactions, adjusting stored totals by spend deltas. New ones have all their spends in `relinked`."""
        old_spends = matching(
            linking.spends_from_links(relinked.before),
            old_transactions.select("txid"),
            unique=True,
        )
        contributions = stack(
            candidate_txs.selectExpr("txid", "0 AS inputs_found"),
            old_transactions.select("txid", "inputs_found", "inputs_total"),
            old_spends.selectExpr(
                "txid", "-1 AS inputs_found", "-value AS inputs_total"
            ),
            linking.spends_from_links(relinked.after).selectExpr(
                "txid", "1 AS inputs_found", "value AS inputs_total"
            ),
        )
        input_totals = contributions.groupBy("txid").agg(
            F.expr("sum(inputs_found) AS inputs_found"),
            total("inputs_total").alias("inputs_total"),
        )
        new_transactions = linking.deduplicate_transactions(candidate_txs).join(
            input_totals, "txid"
        )
        return self._exchange(
            "transactions", old_transactions.select("txid"), new_transactions
        )

    def _write_address_rows(
        self,
        transactions: DataFrame,
        old_history: DataFrame,
        existing_txs: DataFrame,
        final_txids: DataFrame,
        relinked: RelinkResult,
    ) -> list[DataFrame]:
        """Write address history, unspent rows and statistics.

        `existing_txs` and `final_txids` hold the affected txids in the ledger before and after the change.
        """
        before, after = relinked.before, relinked.after
        reversals = crediting.compute_history_deltas(
            linking.outputs_of(before), linking.spends_from_links(before), "-1"
        )
        contributions = stack(
            old_history,
            matching(reversals, existing_txs.select("txid"), unique=True),
            crediting.compute_history_deltas(
                linking.outputs_of(after), linking.spends_from_links(after)
            ),
        )
        old_unspent = crediting.unspent_rows(
            crediting.listings(linking.outputs_of(before)), existing_txs
        )
        new_unspent = crediting.unspent_rows(
            crediting.listings(linking.outputs_of(after)), final_txids
        )
        stale_txids = existing_txs.filter("is_changed").select("txid")
        stale_outputs = old_unspent.select(*linking.OUTPUT_KEY).distinct()
        history, unspent = run_in_parallel(
            self.change.spark,
            lambda: self._exchange(
                "address_history",
                stale_txids,
                crediting.history_rows(contributions, transactions),
            ),
            lambda: self._exchange("address_unspent", stale_outputs, new_unspent),
        )
        metric_deltas = stack(
            crediting.compute_metric_deltas(history, unspent),
            crediting.compute_metric_deltas(old_history, old_unspent, -1),
        )
        pending = unconfirmed.settle(self.change, self.ledger, self.scratch)
        return [
            history,
            unspent,
            transform.adjust_statistics(
                self.change, metric_deltas, self.scratch, pending
            ),
        ]

    def _write_blocks(
        self, changed_tx_heights: DataFrame, relinked: RelinkResult
    ) -> list[checks.ChainRows]:
        """Update block links and totals at and just below each changed height. Return the rows before and after."""
        existing = self.ledger.read("blocks")
        incoming = self.batch.blocks
        flagged = self.removal.by_height(
            existing.selectExpr("*", "height + 1 AS above"), "height", "is_gone"
        )
        flagged = self.removal.by_height(flagged, "above", "is_cut_off")
        relinked_heights = incoming.selectExpr(
            "explode(array(height - 1, height)) AS height"
        )
        heights = stack(
            changed_tx_heights,
            relinked_heights,
            flagged.filter("is_gone OR is_cut_off").select("height"),
        )
        retained = flagged.filter("NOT is_gone").withColumn(
            "next_hash", F.expr("IF(is_cut_off, NULL, next_hash)")
        )
        heights, blocks = self.scratch.keep_all(
            heights.distinct(),
            stack(retained, incoming.join(retained, "block_hash", "left_anti")).select(
                *incoming.columns
            ),
        )

        bucket_filter = layout.height_bucket_filter(heights)
        versions = (
            snapshot.read("transactions", where=bucket_filter).drop("raw_tx")
            for snapshot in (self.ledger, self.change)
        )
        affected_heights = heights.toDF("block_height")
        before, after = self.scratch.keep_all(
            *(matching(df, affected_heights, unique=True) for df in versions)
        )
        linked = chain.with_next_hashes(matching(blocks, heights, unique=True), blocks)
        written = self._exchange(
            "blocks", heights, transform.with_totals(linked, after)
        )
        return [
            checks.ChainRows(
                matching(existing, heights, unique=True), before, relinked.before
            ),
            checks.ChainRows(written, after, relinked.after),
        ]

    def _exchange(
        self, table: str, old_keys: DataFrame, new_rows: DataFrame
    ) -> DataFrame:
        change = self.change
        return run_in_parallel(
            change.spark,
            lambda: change.append(table, new_rows),
            lambda: change.delete(table, old_keys),
        )[0]


def _select_heights(df: DataFrame) -> DataFrame:
    return df.selectExpr("block_height AS height")
