"""Balance reconciliation: for each address, received minus sent should equal the value of its unspent outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import MONEY_TYPE, total
from chaintally.operators import crediting, linking
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import flagged, stack
from chaintally.operators.sieve import BloomFilter
from chaintally.sources.scratch import materialize

_SUMS = (
    "book_balance",
    "unspent_value",
    "missing_sent",
    "repeated_sent",
    "missing_received",
)
_OUTPOINT_HASH = "xxhash64(output_txid, output_vout)"


def reconciled(ledger: Ledger) -> DataFrame:
    """Compare each address's `book_balance` (received minus sent) with its `unspent_value` and explain any difference.

    `missing_sent` is value spent by inputs whose transaction is missing from the ledger, `repeated_sent` is value
    sent again by double spends, and `missing_received` is value spent from outputs whose transaction is missing.
    Invariant: `book_balance = unspent_value + missing_sent - repeated_sent - missing_received`.
    """
    spending_inputs = ledger.inputs.filter(linking.NAMES_AN_OUTPUT)
    txids = stack(
        spending_inputs.selectExpr("explode(array(txid, output_txid)) AS txid"),
        ledger.transactions.selectExpr("txid", "true AS is_held"),
    )
    missing_txids = materialize(
        txids.groupBy("txid")
        .agg(F.expr("count(is_held) AS held"))
        .filter("held = 0")
        .select("txid")
    )
    suspect_filter = _build_suspect_outpoint_filter(
        spending_inputs, BloomFilter(missing_txids)
    )
    suspect_inputs = flagged(
        spending_inputs.filter(suspect_filter.passes(_OUTPOINT_HASH)),
        missing_txids,
        "is_lacking",
    )
    by_outpoint = suspect_inputs.groupBy(
        F.expr("output_txid AS txid"), F.expr("output_vout AS vout")
    )
    outputs = ledger.outputs.filter(suspect_filter.passes("xxhash64(txid, vout)"))
    spent_outputs = outputs.join(
        by_outpoint.agg(F.expr("count_if(NOT is_lacking) AS sendings")),
        list(linking.OUTPUT_KEY),
    )
    spent_outputs = flagged(spent_outputs, missing_txids, "is_lacking").selectExpr(
        "*", "NOT is_lacking AS is_received"
    )
    mismatched_outputs = spent_outputs.filter("sendings != IF(is_received, 1, 0)")
    value_expr = f"CAST(value AS {MONEY_TYPE})"
    contributions = stack(
        ledger.figures.selectExpr("address", "received - sent AS book_balance"),
        ledger.unspent.selectExpr("address", "value AS unspent_value"),
        crediting.listings(mismatched_outputs).selectExpr(
            "address",
            f"IF(sendings = 0, {value_expr}, 0) AS missing_sent",
            f"IF(is_received, greatest(sendings - 1, 0) * {value_expr}, 0) AS repeated_sent",
            f"IF(is_received, 0, sendings * {value_expr}) AS missing_received",
        ),
    )
    totals = contributions.groupBy("address").agg(
        *(total(name).alias(name) for name in _SUMS)
    )
    return totals.selectExpr("*", "book_balance = unspent_value AS balanced")


def _build_suspect_outpoint_filter(
    inputs: DataFrame, missing_txids: BloomFilter
) -> BloomFilter:
    """Build a Bloom filter over the hashes of outpoints that are spent more than once or involve a missing txid."""
    maybe_missing = F.bool_or(F.col("may_lack")).alias("may_lack")
    spends = inputs.withColumn(
        "may_lack", missing_txids.passes("txid") | missing_txids.passes("output_txid")
    )
    counts = spends.groupBy(F.expr(f"{_OUTPOINT_HASH} AS hash")).agg(
        F.expr("count(*) AS claims"), maybe_missing
    )
    return BloomFilter(
        materialize(counts.filter("claims > 1 OR may_lack").select("hash"))
    )
