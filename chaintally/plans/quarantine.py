"""Quarantine tables for rows that a job can't use, each stored with its rejection reason."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators import linking, replies
from chaintally.operators.relational import skew_join, matching, stack, anti_join
from chaintally.operators.sieve import apply_bloom_filter
from chaintally.plans.relinking import Removal
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Change, Snapshot, Store
from chaintally.sources.tables import Staged

# For transactions, inputs and outputs: (quarantine table, columns, deduplication key, ordering columns).
_QUARANTINE_SPECS = (
    (
        "quarantined_transactions",
        linking.TRANSACTION_COLUMNS,
        ("txid",),
        linking.CHAIN_ORDER,
    ),
    ("quarantined_inputs", linking.INPUT_COLUMNS, linking.INPUT_KEY, ("block_height",)),
    (
        "quarantined_outputs",
        linking.OUTPUT_COLUMNS,
        linking.OUTPUT_KEY,
        ("block_height",),
    ),
)


def rejected_replies(change: Change, classified: DataFrame) -> None:
    """Append each reply that yielded no block, with its outcome and body, unless it is already recorded."""
    rejects = replies.rejects(classified)
    existing_ids = change.read("rejected_replies", like=rejects).select("reply_id")
    change.append(
        "rejected_replies", rejects.join(existing_ids, "reply_id", "left_anti")
    )


def quarantine_unused_rows(
    change: Change, staged: Staged, scratch: Scratch, require_blocks: bool
) -> None:
    """Quarantine superseded staged rows and, if `require_blocks` is set, transactions without a block.

    Exact duplicates of a row that the ledger uses aren't quarantined.
    """

    def write_table(
        df: DataFrame,
        table: str,
        columns: Sequence[str],
        key: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        marked = _mark_superseded(df.select(*columns), key, order_by, scratch)
        unused = marked.filter("reason IS NOT NULL")
        if require_blocks and df is staged.transactions:
            missing_block = anti_join(
                marked.filter("reason IS NULL"),
                staged.blocks.selectExpr("height AS block_height"),
            )
            unused = stack(
                unused, missing_block.withColumn("reason", F.lit("no_block"))
            )
        change.replace(table, unused.distinct())

    run_in_parallel(
        change.spark,
        *(
            partial(write_table, df, *spec)
            for df, spec in zip(staged[1:], _QUARANTINE_SPECS)
        ),
    )


def update_quarantine(
    change: Change, candidates: Sequence[DataFrame], removal: Removal, scratch: Scratch
) -> None:
    """Delete the rows matched by `removal`, and reclassify the given transactions, inputs and decoded outputs.

    For every key it contains, `candidates` must include the row that deduplication retains.
    """

    def update_table(
        df: DataFrame,
        table: str,
        columns: Sequence[str],
        key: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        stored, marked = change.read(table), _mark_superseded(
            df, key, order_by, scratch
        )
        if "value" in df.columns:
            marked = marked.withColumn(
                "reason", F.expr("coalesce(reason, nvl2(value, NULL, 'malformed'))")
            )
        outdated = stack(
            removal.going(stored), matching(stored, df.select(*key, *order_by))
        )
        run_in_parallel(
            change.spark,
            lambda: change.delete(table, outdated.select(*key, *order_by)),
            lambda: change.append(
                table,
                marked.filter("reason IS NOT NULL")
                .select(*columns, "reason")
                .distinct(),
            ),
        )

    run_in_parallel(
        change.spark,
        *(
            partial(update_table, df, *spec)
            for df, spec in zip(candidates, _QUARANTINE_SPECS)
        ),
    )


def read_quarantined(ledger: Snapshot, reason: str) -> Staged:
    """Return the transactions, inputs and outputs quarantined for `reason` as staged tables, with no blocks."""
    quarantined = (
        ledger.read(table, where=f"reason = '{reason}'").drop("reason")
        for table, *_ in _QUARANTINE_SPECS
    )
    return Staged(ledger.read("blocks").limit(0), *quarantined)


def _mark_superseded(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Flag superseded rows in `reason`. The few duplicate keys are found by hash first to avoid shuffling wide rows."""
    position = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    bounds = F.expr(f"min({position}) AS first_place"), F.expr(
        f"max({position}) AS last_place"
    )
    hashed = df.selectExpr(*key, *order_by, f"xxhash64({', '.join(key)}) AS hash")
    duplicate_hashes = scratch.keep(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    position_ranges = (
        apply_bloom_filter(hashed, duplicate_hashes).groupBy(*key).agg(*bounds)
    )
    conflicting_keys = scratch.keep(
        position_ranges.filter("first_place != last_place").drop("last_place")
    )
    return skew_join(df, conflicting_keys, key, "left").selectExpr(
        *df.columns, f"IF({position} != first_place, 'superseded', NULL) AS reason"
    )


def quarantine_malformed_outputs(change: Change, decoded: DataFrame) -> None:
    """Quarantine the outputs that failed to decode, along with their raw text."""
    malformed = decoded.filter(f"NOT ({linking.WELL_FORMED})")
    change.append(
        "quarantined_outputs",
        malformed.selectExpr(*linking.OUTPUT_COLUMNS, "'malformed' AS reason"),
    )


def publish_decoded(store: Store, outputs: DataFrame) -> DataFrame:
    """Decode staged outputs into a standalone table and return all its rows. Only malformed rows keep raw text."""
    raw_text_columns = {
        name: F.expr(f"IF({linking.WELL_FORMED}, NULL, {name})")
        for name in ("script_pubkey", "output_data")
    }
    decoded = linking.deduplicate_outputs(
        linking.decoded(outputs).withColumns(raw_text_columns)
    )
    with store.change() as change:
        written = change.replace("decoded_outputs", decoded)
        change.drop("quarantined_outputs")
        quarantine_malformed_outputs(change, written)
    return written
