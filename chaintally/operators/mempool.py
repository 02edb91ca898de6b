"""Mempool analytics for transactions observed before they were mined.

Sightings are deduplicated to the earliest per txid. A transaction is *pending* while its txid isn't in the ledger.
Pending transactions may spend each other's outputs, and conflicting transactions are all included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import fee_per_byte, total
from chaintally.functions.times import hour_of, seconds_waited
from chaintally.operators import crediting, linking
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import first_per_key, skew_join, matching, stack
from chaintally.operators.running import RunningSum, with_running_metrics
from chaintally.sources.scratch import materialize

# The lower bounds of the fee rate bands, in units per byte.
FEE_RATE_BANDS = (0, 1, 2, 5, 10, 20, 50, 100)
UNKNOWN_FEE_RATE = -1


def first_sightings(sightings: DataFrame) -> DataFrame:
    return first_per_key(sightings, ["txid"], ["seen_at"])


def pending(sightings: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the pending transactions, materialized because the anti join scans every txid in the ledger."""
    return materialize(
        first_sightings(sightings).join(
            ledger.transactions.select("txid"), "txid", "left_anti"
        )
    )


def explode_outpoints(transactions: DataFrame, *columns: str) -> DataFrame:
    """Explode mempool transactions into one row per input, with `txid`, the given columns and the outpoint."""
    return transactions.selectExpr("txid", *columns, "inline(inputs)")


def pending_outputs_and_spends(
    pending_txs: DataFrame, outputs: DataFrame, inputs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the well-formed outputs of pending transactions, with `is_unspent`, and their resolved inputs.

    `outputs` and `inputs` come from the ledger. An input resolves to a well-formed ledger output if there is
    one, and otherwise to the output of a pending transaction.
    """
    pending_inputs = explode_outpoints(pending_txs)
    new_outputs = linking.decoded(
        pending_txs.selectExpr("txid", "posexplode(outputs) AS (vout, output_data)")
    )
    new_outputs = new_outputs.filter(linking.WELL_FORMED).select(
        "txid", "vout", "value", "addresses"
    )
    mined_outputs = matching(
        outputs.filter(linking.WELL_FORMED),
        linking.referenced_output_keys(pending_inputs),
    ).select(*new_outputs.columns)
    spendable = first_per_key(
        stack(
            mined_outputs.selectExpr("*", "0 AS priority"),
            new_outputs.selectExpr("*", "1 AS priority"),
        ),
        linking.OUTPUT_KEY,
        ["priority"],
    )
    mined_inputs = matching(
        inputs, pending_txs.selectExpr("txid AS output_txid")
    ).select(*pending_inputs.columns)
    return linking.mark_unspent(
        new_outputs, stack(pending_inputs, mined_inputs)
    ), linking.join_spent_outputs(pending_inputs, spendable)


def pending_movements(pending_txs: DataFrame, ledger: Ledger) -> DataFrame:
    """Compute the amounts received and sent per address and pending transaction."""
    outputs, spends = pending_outputs_and_spends(
        pending_txs, ledger.outputs, ledger.inputs
    )
    return crediting.movements(
        crediting.legs(crediting.listings(outputs), crediting.listings(spends))
    )


def unconfirmed_history(sightings: DataFrame, ledger: Ledger) -> DataFrame:
    """Return history rows for pending transactions, numbered per address in first-seen order."""
    pending_txs = pending(sightings, ledger)
    movements = pending_movements(pending_txs, ledger).select(
        "address", "txid", "received", "sent"
    )
    entries = skew_join(
        movements, pending_txs.select("txid", "seen_at"), ["txid"]
    ).select("address", "txid", "seen_at", "received", "sent")
    return with_running_metrics(
        entries, ["address"], ["seen_at", "txid"], history_position=RunningSum("1")
    )


def statistics_with_unconfirmed(sightings: DataFrame, ledger: Ledger) -> DataFrame:
    """Build the address statistics table, with the unconfirmed columns computed from pending transactions."""
    unconfirmed = crediting.aggregate_movements(
        pending_movements(pending(sightings, ledger), ledger)
    )
    return crediting.build_address_stats(ledger.figures, unconfirmed)


def find_double_spent_txids(
    mempool_txs: DataFrame, mined_inputs: DataFrame
) -> DataFrame:
    """Return the txids of mempool transactions that share an outpoint with a different, mined transaction."""
    outpoints = explode_outpoints(mempool_txs)
    mined_spenders = (
        matching(mined_inputs, outpoints.select(*linking.OUTPOINT))
        .groupBy(*linking.OUTPOINT)
        .agg(F.expr("min(txid) AS lowest_taker"), F.expr("max(txid) AS highest_taker"))
    )
    double_spent = skew_join(outpoints, mined_spenders, linking.OUTPOINT).filter(
        "txid != lowest_taker OR txid != highest_taker"
    )
    return double_spent.select("txid").distinct()


def find_conflicts(sightings: DataFrame, ledger: Ledger) -> DataFrame:
    """Find pending transactions that spend the same outpoint, ranked per outpoint by descending fee rate."""
    pending_txs = pending(sightings, ledger).withColumn(
        "fee_rate", fee_per_byte("fee", "tx_size")
    )
    spends = (
        explode_outpoints(pending_txs, "fee_rate", "seen_at")
        .filter(linking.NAMES_AN_OUTPUT)
        .distinct()
    )
    conflicts = (
        spends.groupBy(*linking.OUTPOINT)
        .agg(F.expr("count(*) AS claimants"))
        .filter("claimants > 1")
    )
    ranked = with_running_metrics(
        skew_join(spends, conflicts, linking.OUTPOINT),
        linking.OUTPOINT,
        [F.desc_nulls_last("fee_rate"), "seen_at", "txid"],
        place=RunningSum("1"),
    )
    return ranked.selectExpr(
        *linking.OUTPOINT,
        "txid",
        "fee_rate",
        "claimants",
        "CAST(place AS int) AS place",
    )


def confirmation_delays(sightings: DataFrame, ledger: Ledger) -> DataFrame:
    """Return each first sighting with its confirmation delay in `delay_seconds`, which is null while pending."""
    first_seen = first_sightings(sightings)
    joined = first_seen.join(
        ledger.transactions.select("txid", "block_time"), "txid", "left"
    )
    return joined.select(
        *first_seen.columns,
        seconds_waited("seen_at", "block_time").alias("delay_seconds"),
    )


def delays_by_fee_rate(sightings: DataFrame, ledger: Ledger) -> DataFrame:
    """Compute the exact median and 90th percentile of the confirmation delay per fee rate band."""
    when_clauses = " ".join(
        f"WHEN fee >= {rate}L * tx_size THEN {rate}"
        for rate in reversed(FEE_RATE_BANDS)
    )
    band_expr = f"CASE WHEN tx_size <= 0 THEN {UNKNOWN_FEE_RATE} {when_clauses} ELSE {UNKNOWN_FEE_RATE} END AS min_rate"
    histogram = (
        confirmation_delays(sightings, ledger)
        .groupBy(F.expr(band_expr), "delay_seconds")
        .agg(F.expr("count(*) AS sighted"))
    )
    cumulative = with_running_metrics(
        histogram,
        ["min_rate"],
        [F.asc_nulls_last("delay_seconds")],
        place=RunningSum("sighted"),
    )
    confirmed_counts = cumulative.groupBy("min_rate").agg(
        F.expr("sum(IF(delay_seconds IS NULL, 0, sighted)) AS confirmed")
    )
    return (
        skew_join(cumulative, confirmed_counts, ["min_rate"])
        .groupBy("min_rate")
        .agg(
            F.expr("sum(sighted) AS sighted"),
            F.expr("max(confirmed) AS confirmed"),
            F.expr(
                "min(IF(2 * place >= confirmed, delay_seconds, NULL)) AS median_delay"
            ),
            F.expr(
                "min(IF(10 * place >= 9 * confirmed, delay_seconds, NULL)) AS p90_delay"
            ),
        )
    )


def with_hour(sightings: DataFrame) -> DataFrame:
    return sightings.withColumn("window_start", hour_of("seen_at"))


def hourly_inflow(sightings: DataFrame) -> DataFrame:
    """Aggregate first sightings by `window_start` into a count, total size, total fee and maximum fee rate."""
    return sightings.groupBy("window_start").agg(
        F.expr("count(*) AS tx_count"),
        F.expr("sum(tx_size) AS total_size"),
        total("fee").alias("total_fee"),
        F.max(fee_per_byte("fee", "tx_size")).alias("max_fee_rate"),
    )
