"""Integrity checks that run before a ledger, or any later change to it, is published."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators import chain
from chaintally.operators.relational import stack
from chaintally.session import run_in_parallel
from chaintally.sources.store import Change

# These rules can only be violated by a fault in the load or the transform itself.
BINDING_RULES = (
    "repeated_txid",
    "missing_txid",
    "repeated_address",
    "missing_address",
    "missing_field",
)
# These rules are violated by forks, partial writes and double spends in the loaded chain.
ADVISORY_RULES = (
    "repeated_height",
    "missing_height",
    "repeated_position",
    "repeated_spend",
)

# Nullable columns in blocks and confirmed rows. `raw_size` is checked in place of `raw_tx`.
_NULLABLE = ("prev_hash", "next_hash", "reply_id", "raw_tx")


class ChainRows(NamedTuple):
    """All blocks and transactions for a set of heights, and all links for a set of outpoints."""

    blocks: DataFrame
    transactions: DataFrame
    links: DataFrame


class DerivedRows(NamedTuple):
    """History and unspent rows, with at least the transactions and statistics that they reference."""

    transactions: DataFrame
    address_history: DataFrame
    address_unspent: DataFrame
    stats_addresses: DataFrame


class LedgerIntegrityError(RuntimeError):
    """Raised when a key or field that ledger readers rely on is missing or duplicated."""


def check_ledger(change: Change) -> None:
    """Record the violation count per rule in the `checks` note, and raise if a binding rule is violated."""
    rows = ChainRows(*map(change.read, ChainRows._fields))
    change.notes["checks"] = dict.fromkeys((*BINDING_RULES, *ADVISORY_RULES), 0)
    _record_and_enforce_checks(
        change,
        stack(
            _chain_violations(rows),
            _derived_violations(
                rows, DerivedRows(*map(change.read, DerivedRows._fields))
            ),
        ),
    )


def check_revision(
    change: Change, before: ChainRows, after: ChainRows, derived: DerivedRows
) -> None:
    """Run the same checks as `check_ledger` incrementally, using only the rows affected by a change."""
    _record_and_enforce_checks(
        change,
        stack(_chain_violations(after), _derived_violations(after, derived)),
        mended=_chain_violations(before),
    )


def _record_and_enforce_checks(
    change: Change, violations: DataFrame, mended: DataFrame | None = None
) -> None:
    deltas = violations.selectExpr("rule", "1 AS sign")
    if mended is not None:
        deltas = stack(deltas, mended.selectExpr("rule", "-1 AS sign"))
    rows, _ = run_in_parallel(
        change.spark,
        deltas.groupBy("rule").sum().collect,
        lambda: check_next_hashes(change),
    )
    delta_by_rule = dict(map(tuple, rows))
    change.notes["checks"] = {
        rule: count + delta_by_rule.get(rule, 0)
        for rule, count in change.notes["checks"].items()
    }
    binding_violations = {
        rule: count for rule, count in delta_by_rule.items() if rule in BINDING_RULES
    }
    if binding_violations:
        raise LedgerIntegrityError(
            f"the ledger isn't published, because it has {binding_violations}"
        )


def check_next_hashes(change: Change) -> None:
    """Record the blocks below the chain tip that have no `next_hash`. The check allows one null, for the tip."""
    blocks = change.read("blocks")
    unlinked = blocks.filter(chain.is_unlinked(blocks)).select("height", "block_hash")
    null_count, _ = run_in_parallel(
        change.spark,
        blocks.filter("next_hash IS NULL").count,
        lambda: change.replace("unlinked_blocks", unlinked),
    )
    change.notes["next_hash_check"] = {
        "passed": null_count <= 1,
        "surplus_nulls": max(null_count - 1, 0),
    }


def _chain_violations(rows: ChainRows) -> DataFrame:
    return stack(
        _key_violations(
            "height",
            rows.blocks.selectExpr("height AS block_height"),
            rows.transactions,
        ),
        _key_violations(
            "position", rows.transactions.select("block_height", "tx_index")
        ),
        rows.links.filter("is_repeat_claim").selectExpr("'repeated_spend' AS rule"),
    )


def _derived_violations(rows: ChainRows, derived: DerivedRows) -> DataFrame:
    address_tables = (derived.address_history, derived.address_unspent)
    return stack(
        _key_violations("txid", derived.transactions.select("txid"), *address_tables),
        _key_violations(
            "address", derived.stats_addresses.select("address"), *address_tables
        ),
        *(
            _null_violations(table.drop(*_NULLABLE))
            for table in (rows.blocks, rows.transactions, *address_tables)
        ),
    )


def _null_violations(rows: DataFrame) -> DataFrame:
    return rows.filter(
        " OR ".join(f"{name} IS NULL" for name in rows.columns)
    ).selectExpr("'missing_field' AS rule")


def _key_violations(name: str, keys: DataFrame, *child_tables: DataFrame) -> DataFrame:
    """Return a `rule` row per duplicate key and per orphaned foreign key in `child_tables`, using one shuffle."""
    rows = stack(
        keys.selectExpr("*", "true AS is_held"),
        *(table.select(*keys.columns) for table in child_tables),
    )
    key_counts = rows.groupBy(*keys.columns).agg(F.expr("count(is_held) AS holders"))
    return key_counts.filter("holders != 1").selectExpr(
        f"IF(holders = 0, 'missing_{name}', 'repeated_{name}') AS rule"
    )
