"""Validation of incoming heights against the ledger's key and predecessor constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators import chain, linking
from chaintally.operators.relational import (
    flagged,
    skew_join,
    matching,
    stack,
    anti_join,
)
from chaintally.operators.sieve import apply_bloom_filter
from chaintally.sources.scratch import materialize
from chaintally.sources.tables import Staged

FAULTS = ("key_conflicts", "double_spends", "orphan_rows")


def validate_incoming_heights(stored: Staged, incoming: Staged) -> DataFrame:
    """Return each incoming `height` with its `outcome`, its `FAULTS` counts, and a `reason` unless it is 'merged'.

    Incoming rows must be distinct and at heights not yet stored. They are checked against stored rows and incoming
    rows at the same or a lower height. A height with multiple blocks or any violation is 'refused'. A valid height
    is 'held' if its predecessor is neither stored nor merged.
    """
    transactions = incoming.transactions.select("txid", "block_height", "tx_index")
    duplicate_positions = (
        transactions.groupBy("block_height", "tx_index")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    transactions = flagged(
        _flag_key_conflicts(transactions, stored.transactions, ["txid"]),
        duplicate_positions,
        "shares_place",
    )
    spends = incoming.inputs.filter(linking.NAMES_AN_OUTPUT).select(
        "block_height", *linking.OUTPOINT
    )
    child_rows = stack(
        *(
            df.select("txid", "block_height")
            for df in (incoming.inputs, incoming.outputs)
        )
    )
    checks = {
        "blocks": incoming.blocks.selectExpr("height AS block_height"),
        "key_conflicts": transactions.filter("has_rival OR shares_place"),
        "double_spends": _flag_key_conflicts(
            spends, stored.inputs, linking.OUTPOINT
        ).filter("has_rival"),
        "orphan_rows": anti_join(
            child_rows, incoming.transactions.select("txid", "block_height")
        ),
    }
    tagged_rows = stack(
        *(
            df.selectExpr("block_height AS height", f"'{kind}' AS kind")
            for kind, df in checks.items()
        )
    )
    counts = tagged_rows.groupBy("height").agg(
        *(F.expr(f"count_if(kind = '{kind}') AS {kind}") for kind in checks)
    )
    when_clauses = " ".join(f"WHEN {fault} > 0 THEN '{fault}'" for fault in FAULTS)
    fault_expr = (
        f"CASE WHEN blocks > 1 THEN 'several_blocks' {when_clauses} END AS fault"
    )
    counts = materialize(counts.selectExpr("*", fault_expr))

    states = chain.admit(
        stored.blocks.select("height").distinct(),
        counts.filter("fault IS NULL").select("height"),
    )
    return counts.join(states, "height", "left").selectExpr(
        "height",
        "CASE WHEN fault IS NOT NULL THEN 'refused' WHEN state = 'appended' THEN 'merged' ELSE 'held' END AS outcome",
        *FAULTS,
        "coalesce(fault, IF(state = 'appended', NULL, 'no_predecessor')) AS reason",
    )


def _flag_key_conflicts(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add `has_rival`: true if the key is already stored or in another incoming row at the same or a lower height."""
    counts_by_height = rows.groupBy(*key, "block_height").count()
    first_occurrences = counts_by_height.groupBy(*key).agg(
        F.expr("min(struct(block_height, count)) AS first")
    )
    incoming_keys = rows.select(*key)
    existing_keys = matching(
        apply_bloom_filter(stored.select(*key), incoming_keys), incoming_keys
    ).distinct()
    return skew_join(
        rows, flagged(first_occurrences, existing_keys, "is_taken"), key
    ).selectExpr(
        *rows.columns,
        "is_taken OR first.block_height < block_height OR first.count > 1 AS has_rival",
    )
