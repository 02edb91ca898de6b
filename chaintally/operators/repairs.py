"""Repairs for audit failures: plan which heights to refetch, and recover missing rows without querying the node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.raw_transaction import decode_raw
from chaintally.operators import audits, linking
from chaintally.operators.chain import find_height_gaps
from chaintally.operators.polls import compare_blocks_with_node
from chaintally.operators.relational import matching, stack, anti_join
from chaintally.sources.scratch import materialize
from chaintally.sources.tables import Staged


def refetch_plan(
    staged: Staged, polls: DataFrame, start_height: int = 0, chain: str = "main"
) -> DataFrame:
    """Return the height ranges to refetch before the staged tables can be trusted, each with all its `reasons`.

    A range with no stored blocks is 'skipped'. A stored height is 'incomplete' if its rows don't match the
    declared counts, 'contested' if it has multiple blocks, 'wrong_parent' if a block doesn't link to the previous
    height, and 'superseded' if the node has replaced one of its blocks.
    """
    chain_breaks = audits.find_chain_breaks(staged.blocks).filter(
        "rule_name IN ('contested', 'wrong_parent')"
    )
    superseded = compare_blocks_with_node(staged.blocks, polls, chain).filter(
        "verdict = 'superseded'"
    )
    incomplete = matching(
        audits.find_incomplete_heights(staged), staged.blocks.select("height")
    )
    failures = stack(
        chain_breaks.selectExpr("height", "rule_name AS reason"),
        superseded.selectExpr("height", "verdict AS reason"),
        incomplete.selectExpr("height", "'incomplete' AS reason"),
    ).filter(f"height >= {start_height}")
    failed_heights = failures.groupBy("height").agg(
        F.expr("array_sort(collect_set(reason)) AS reasons")
    )
    return stack(
        find_height_gaps(staged.blocks, start_height).selectExpr(
            "*", "array('skipped') AS reasons"
        ),
        failed_heights.selectExpr(
            "height AS first_height",
            "height AS last_height",
            "1L AS height_count",
            "reasons",
        ),
    )


def recover_rows(staged: Staged) -> DataFrame:
    """Rebuild the inputs and outputs lost in a partial write from their transactions' raw bytes.

    Only transactions with fewer rows than they declare are decoded. `is_verified` is true if the bytes hash
    to the txid. Unverified rows may come from corrupt bytes and should be refetched.
    """
    stored_keys = stack(
        staged.inputs.selectExpr("txid", "'input' AS side", "vin AS position"),
        staged.outputs.selectExpr("txid", "'output' AS side", "vout AS position"),
    )
    incomplete_txids = materialize(
        _find_incomplete_txids(staged.transactions, stored_keys)
    )
    incomplete_txs = linking.deduplicate_transactions(
        matching(staged.transactions, incomplete_txids, unique=True)
    )
    decoded = materialize(
        incomplete_txs.select(
            "txid", "block_height", decode_raw("raw_tx").alias("found")
        )
    )

    def explode_side(side: str, *fields: str) -> DataFrame:
        exploded = decoded.selectExpr(
            "txid",
            "block_height",
            "found.txid = txid AS is_verified",
            f"posexplode(found.{side}s) AS (position, item)",
        )
        return exploded.selectExpr(
            "txid",
            f"'{side}' AS side",
            "position",
            "block_height",
            "is_verified",
            *fields,
        )

    rebuilt = stack(
        explode_side("input", "item.output_txid", "item.output_vout"),
        explode_side(
            "output", "item.value", "lower(hex(item.script)) AS script_pubkey"
        ),
    )
    return anti_join(rebuilt, matching(stored_keys, incomplete_txids, unique=True))


def _find_incomplete_txids(
    transactions: DataFrame, stored_keys: DataFrame
) -> DataFrame:
    """Return the txids with fewer distinct inputs or outputs in `stored_keys` than they declare."""
    sides = ("input", "output")
    count_exprs = (
        F.expr(f"count_if(side = '{side}') AS {side}s_found") for side in sides
    )
    stored_counts = stored_keys.distinct().groupBy("txid").agg(*count_exprs)
    is_incomplete = " OR ".join(
        f"coalesce({side}s_found, 0) < {side}s_count" for side in sides
    )
    return (
        linking.deduplicate_transactions(transactions)
        .join(stored_counts, "txid", "left")
        .filter(is_incomplete)
        .select("txid")
    )
