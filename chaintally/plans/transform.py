"""Transform the staged tables into the published ledger.

Inputs and outputs are linked first, and all other tables are derived from the links. Transactions are deduplicated
and their input totals computed on narrow columns; the raw bytes are added last, in the one shuffle that sorts them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import to_money_or_zero
from chaintally.operators import chain, crediting, linking
from chaintally.operators.relational import flagged, skew_join, matching, stack
from chaintally.operators.sieve import BloomFilter, apply_bloom_filter
from chaintally.plans import checks, layout, quarantine
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Change, ManifestMismatchError, Snapshot, Store
from chaintally.sources.tables import Staged

LINKED = "linked"
TRANSFORMED = "transformed"

LEDGER_TABLES = (
    "blocks",
    "transactions",
    "links",
    "address_history",
    "address_unspent",
    "stats_addresses",
)
# `reply_id` identifies the fetch that a block came from, if the loader recorded it.
BLOCK_COLUMNS = (
    "height",
    "block_hash",
    "prev_hash",
    "next_hash",
    "block_size",
    "block_time",
    "transactions_count",
    "reply_id",
)
BLOCK_COUNTS = ("inputs_count", "outputs_count")
BLOCK_AMOUNTS = ("inputs_total", "outputs_total")
BLOCK_FIGURES = (*BLOCK_COUNTS, *BLOCK_AMOUNTS)
TRANSACTION_COLUMNS = (*linking.TRANSACTION_COLUMNS, "raw_size")

_PLACE = (*linking.CHAIN_ORDER, "txid")


def transform(store: Store, staged: Staged, require_blocks: bool = True) -> None:
    """Transform every stored block, quarantine unusable rows, validate the result and publish it atomically.

    Raises `checks.LedgerIntegrityError`, and publishes nothing, if a key constraint is violated.
    """
    with Scratch(store.spark) as scratch, store.change() as change:
        run_in_parallel(
            store.spark,
            lambda: _build(
                change,
                staged,
                staged.blocks.select("height") if require_blocks else None,
                scratch,
            ),
            lambda: quarantine.quarantine_unused_rows(
                change, staged, scratch, require_blocks
            ),
        )
        _finish(change)


def build_ledger(store: Store, staged: Staged) -> None:
    """Publish a base ledger for later merges. As in a merge, transactions are included even without their block."""
    transform(store, staged, require_blocks=False)


def build_processed(store: Store, staged: Staged) -> None:
    """Write the ledger as an interrupted transform left it: all links, but only the processed heights."""
    with Scratch(store.spark) as scratch, store.change() as change:
        _build(
            change,
            staged,
            scratch.keep(chain.get_processed_heights(staged.blocks)),
            scratch,
        )
        change.finish(LINKED)


def resume(store: Store, staged: Staged) -> DataFrame:
    """Transform a ledger's unprocessed blocks and return the newly added history rows."""
    if store.has_finished(TRANSFORMED):
        return store.read("address_history").select(*crediting.HISTORY_COLUMNS).limit(0)
    with Scratch(store.spark) as scratch, store.change() as change:
        blocks = store.read("blocks")
        heights = scratch.keep(chain.get_pending_heights(blocks))

        def process_pending_blocks() -> DataFrame:
            positions = scratch.keep(_places(staged.transactions, heights))
            links = store.read("links")
            maybe_pending = BloomFilter(positions.select("txid")).passes("txid")
            sources = (
                staged.transactions,
                linking.outputs_of(links),
                linking.spends_from_links(links),
            )
            candidates, outputs, spends = (df.filter(maybe_pending) for df in sources)
            transactions, (history, unspent) = run_in_parallel(
                store.spark,
                lambda: change.append(
                    "transactions", _completed(candidates, positions, spends)
                ),
                lambda: _write_address_rows(change, positions, outputs, spends),
            )
            processed_blocks = with_totals(
                matching(blocks, heights, unique=True), transactions
            )
            run_in_parallel(
                store.spark,
                lambda: change.upsert("blocks", processed_blocks, ["height"]),
                lambda: adjust_statistics(
                    change, crediting.compute_metric_deltas(history, unspent), scratch
                ),
            )
            return history

        new_history, _ = run_in_parallel(
            store.spark,
            process_pending_blocks,
            lambda: quarantine.quarantine_unused_rows(change, staged, scratch, True),
        )
        _finish(change)
    return new_history.select(*crediting.HISTORY_COLUMNS)


def require_transformed(ledger: Snapshot) -> None:
    """Raise if the store has no ledger, or only a partial one from an interrupted transform."""
    if not ledger.has_finished(TRANSFORMED):
        raise ManifestMismatchError(
            f"{ledger.root} is at stage {ledger.stage!r}; finish its transform first"
        )


def prepare_staged(staged: Staged) -> Staged:
    """Select the ledger's columns, adding transaction sizes and decoding outputs."""
    reply_id_expr = (
        "reply_id" if "reply_id" in staged.blocks.columns else "bigint(NULL)"
    )
    return Staged(
        staged.blocks.withColumn("reply_id", F.expr(reply_id_expr)).select(
            *BLOCK_COLUMNS
        ),
        linking.with_raw_size(staged.transactions).select(*TRANSACTION_COLUMNS),
        staged.inputs.select(*linking.INPUT_COLUMNS),
        linking.decoded(staged.outputs.select(*linking.OUTPUT_COLUMNS)),
    )


def _build(
    change: Change, staged: Staged, heights: DataFrame | None, scratch: Scratch
) -> None:
    """Rebuild the ledger with all links and the transactions at `heights`, or at every height if None."""
    for table in LEDGER_TABLES:
        change.drop(table)
    prepared = prepare_staged(staged)
    links, positions = run_in_parallel(
        change.spark,
        lambda: _write_links(change, prepared.inputs, staged.outputs, scratch),
        lambda: scratch.keep(_places(staged.transactions, heights)),
    )
    outputs = linking.outputs_of(links)
    spends = linking.spends_from_links(links)

    def write_chain_tables() -> None:
        enriched = _completed(staged.transactions, positions, spends)
        transactions = change.replace(
            "transactions", enriched, layout.partitions(change.spark, "transactions")
        )
        blocks = chain.with_next_hashes(prepared.blocks)
        processed = "true"
        if heights is not None:
            blocks = flagged(blocks, heights.distinct(), "is_done")
            processed = "is_done"
        change.replace("blocks", with_totals(blocks, transactions, processed))

    def write_address_tables() -> None:
        deltas = crediting.compute_metric_deltas(
            *_write_address_rows(change, positions, outputs, spends)
        )
        layout.overwrite_table(
            change,
            "stats_addresses",
            crediting.build_address_stats(crediting.sum_metrics(deltas)),
        )

    run_in_parallel(change.spark, write_chain_tables, write_address_tables)


def _write_links(
    change: Change, inputs: DataFrame, outputs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Write the links. They retain the outputs' raw text, so decoding runs last to avoid shuffling addresses twice."""
    links = linking.decoded(
        linking.build_links(
            inputs, outputs.select(*linking.OUTPUT_COLUMNS), scratch.keep
        )
    )
    links = links.selectExpr(
        f"* EXCEPT ({', '.join(linking.CLAIM_FLAGS)})", *linking.CLAIM_FLAGS
    )
    _, max_height = chain.get_height_range(inputs.selectExpr("block_height AS height"))
    return layout.write_initial_links(change, links, max_height or 0)


def _finish(change: Change) -> None:
    run_in_parallel(
        change.spark,
        lambda: checks.check_ledger(change),
        lambda: quarantine.quarantine_malformed_outputs(
            change, linking.outputs_of(change.read("links"))
        ),
    )
    change.finish(TRANSFORMED)


def _places(transactions: DataFrame, heights: DataFrame | None) -> DataFrame:
    """Return each txid's chain position after deduplication, filtered to `heights` if given."""
    positions = linking.deduplicate_transactions(transactions.select(*_PLACE))
    return (
        positions
        if heights is None
        else matching(positions, heights.toDF("block_height"))
    )


def _completed(
    transactions: DataFrame, positions: DataFrame, spends: DataFrame
) -> DataFrame:
    """Return the staged transactions at `positions` with their input totals, range-partitioned in chain order.

    A union and sort, used instead of a join, both removes duplicates and produces the table's layout.
    """
    staged = linking.with_raw_size(transactions).select(*TRANSACTION_COLUMNS)
    combined = layout.with_partition_columns(
        "transactions", stack(staged, crediting.with_inputs_total(positions, spends))
    )
    key = ("height_bucket", *_PLACE)
    first_non_null = [
        F.expr(f"first({name}, true) AS {name}")
        for name in combined.columns
        if name not in key
    ]
    merged = combined.repartitionByRange(*key).groupBy(*key).agg(*first_non_null)
    return merged.filter("inputs_found IS NOT NULL").select(*combined.columns)


def _write_address_rows(
    change: Change, positions: DataFrame, outputs: DataFrame, spends: DataFrame
) -> list[DataFrame]:
    """Write and return the address history and unspent rows for the transactions at `positions`."""
    history = crediting.history_rows(
        crediting.compute_history_deltas(outputs, spends), positions
    )
    return run_in_parallel(
        change.spark,
        lambda: layout.extend(change, "address_history", history),
        lambda: layout.extend(
            change,
            "address_unspent",
            crediting.unspent_rows(crediting.listings(outputs), positions),
        ),
    )


def with_totals(
    blocks: DataFrame, transactions: DataFrame, processed: str = "true"
) -> DataFrame:
    """Add each block's input and output counts and amounts, aggregated from the transactions at its height.

    Blocks that fail the SQL predicate `processed` are marked unprocessed and get null metrics.
    """
    marked = blocks.selectExpr(*BLOCK_COLUMNS, f"{processed} AS processed")
    metrics = {name: F.expr(f"coalesce({name}, 0)") for name in BLOCK_COUNTS}
    metrics |= {name: to_money_or_zero(name) for name in BLOCK_AMOUNTS}
    return skew_join(
        marked, crediting.compute_block_totals(transactions), ["height"], "left"
    ).select(
        *BLOCK_COLUMNS,
        *(
            F.when(F.col("processed"), value).alias(name)
            for name, value in metrics.items()
        ),
        "processed",
    )


def adjust_statistics(
    change: Change,
    deltas: DataFrame,
    scratch: Scratch,
    unconfirmed_deltas: DataFrame | None = None,
) -> DataFrame:
    """Apply signed deltas to the address statistics, reading only the affected buckets. Returns the new rows."""
    delta_totals = [
        crediting.sum_metrics(df)
        for df in (deltas, unconfirmed_deltas)
        if df is not None
    ]
    stats_deltas = scratch.keep(crediting.build_address_stats(*delta_totals))
    if not change.has("stats_addresses"):
        return layout.overwrite_table(
            change, "stats_addresses", crediting.apply_stats_deltas(stats_deltas)
        )
    affected = stats_deltas.select("address")
    stored = change.read(
        "stats_addresses",
        where=change.partitions_of("stats_addresses", "address_bucket", affected),
    )
    stats = crediting.apply_stats_deltas(
        stats_deltas, apply_bloom_filter(stored, affected)
    )
    written, _ = run_in_parallel(
        change.spark,
        lambda: change.append("stats_addresses", stats),
        lambda: change.delete("stats_addresses", affected),
    )
    return written


def rows_per_block(ledger: Snapshot, heights: DataFrame | None = None) -> DataFrame:
    """Return each block's totals and its transaction, history and unspent row counts, limited to `heights` if given."""

    def filter_by_height(df: DataFrame) -> DataFrame:
        df = df.withColumnRenamed("block_height", "height")
        return df if heights is None else matching(df, heights)

    transactions = filter_by_height(ledger.read("transactions")).select(
        "txid", "height"
    )
    unspent = skew_join(
        ledger.read("address_unspent").select("txid"), transactions, ["txid"]
    )
    combined = stack(
        filter_by_height(ledger.read("blocks")).select(
            "height", "inputs_total", "outputs_total", "processed"
        ),
        transactions.selectExpr("height", "1 AS transaction"),
        filter_by_height(ledger.read("address_history")).selectExpr(
            "height", "1 AS history"
        ),
        unspent.selectExpr("height", "1 AS unspent"),
    )
    block_summary = combined.groupBy("height").agg(
        F.expr("count(transaction) AS tx_count"),
        F.expr("max(inputs_total) AS inputs_total"),
        F.expr("max(outputs_total) AS outputs_total"),
        F.expr("count(history) AS history_rows"),
        F.expr("count(unspent) AS unspent_rows"),
        F.expr("bool_and(processed) AS processed"),
    )
    return block_summary.filter("processed IS NOT NULL")
