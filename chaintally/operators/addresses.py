"""Address reports covering balances, activity, retention and script reuse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.money import to_money, total
from chaintally.functions.times import date_of, monday_of
from chaintally.operators import linking
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import skew_join, scalar
from chaintally.operators.running import (
    RunningSumMax,
    Lag,
    RunningSum,
    with_running_metrics,
)
from chaintally.sources.scratch import materialize


def compute_holdings(ledger: Ledger) -> DataFrame:
    """Compute the receipt count, total received, unspent output count and balance of each listed address."""
    return ledger.receipts.groupBy("address").agg(
        F.expr("count(*) AS receipts"),
        total("value").alias("received"),
        F.expr("count_if(is_unspent) AS count_unspent"),
        total("IF(is_unspent, value, 0)").alias("balance"),
    )


def running_balances(ledger: Ledger) -> DataFrame:
    """Return each history row with the address's running balance and peak balance up to that row."""
    net_changes = ledger.history.select(
        "address",
        "txid",
        "block_height",
        "tx_index",
        to_money("received - sent").alias("net_change"),
    )
    balances = with_running_metrics(
        net_changes,
        ["address"],
        ["block_height", "tx_index", "txid"],
        balance=RunningSum("net_change"),
        peak=RunningSumMax("balance"),
    )
    return balances.select(
        "address",
        "txid",
        "block_height",
        "net_change",
        to_money("balance").alias("balance_after"),
        to_money("peak").alias("peak_balance"),
    )


def rich_list(ledger: Ledger, size: int = 100) -> DataFrame:
    """Return the top `size` addresses by balance, with each one's share of the total balance."""
    funded = materialize(
        compute_holdings(ledger)
        .filter("balance > 0")
        .select("address", "balance", "count_unspent")
    )
    sort_order = [F.desc("balance"), F.asc("address")]
    top_addresses = funded.orderBy(*sort_order).limit(size)
    return top_addresses.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
        *funded.columns,
        (
            F.col("balance").cast("double")
            / scalar(funded, "CAST(sum(balance) AS double)")
        ).alias("balance_share"),
    )


def balance_distribution(ledger: Ledger) -> DataFrame:
    """Bucket balances by digit count, returning address counts and totals both within and at or above each bucket."""
    buckets = (
        compute_holdings(ledger)
        .groupBy(
            F.expr("IF(balance = 0, 0, length(CAST(balance AS string))) AS own_band")
        )
        .agg(F.expr("count(*) AS addresses"), total("balance").alias("balance"))
    )
    # There are at most 31 buckets. Each is exploded to contribute to its own row and to every lower bucket's.
    return (
        buckets.selectExpr("*", "explode(sequence(0, own_band)) AS band")
        .groupBy("band")
        .agg(
            F.expr("sum(IF(band = own_band, addresses, 0)) AS address_count"),
            total("IF(band = own_band, balance, 0)").alias("total_balance"),
            F.expr("sum(addresses) AS addresses_at_or_above"),
            total("balance").alias("balance_at_or_above"),
        )
        .filter("address_count > 0")
    )


def daily_activity(ledger: Ledger) -> DataFrame:
    """Count the distinct active, receiving, sending and new addresses per day."""
    address_days = ledger.placed_legs.groupBy(
        "address", date_of("block_time").alias("block_date")
    ).agg(
        F.expr("bool_or(is_receipt) AS receives"),
        F.expr("bool_or(NOT is_receipt) AS sends"),
    )
    # Skew in this window is bounded: after aggregation, each address has at most one row per day.
    with_first_date = address_days.withColumn(
        "first_date", F.min("block_date").over(Window.partitionBy("address"))
    )
    return with_first_date.groupBy("block_date").agg(
        F.expr("count(*) AS active_addresses"),
        F.expr("count_if(receives) AS receiving_addresses"),
        F.expr("count_if(sends) AS sending_addresses"),
        F.expr("count_if(block_date = first_date) AS new_addresses"),
    )


def cohort_retention(ledger: Ledger) -> DataFrame:
    """Compute weekly retention for cohorts of addresses grouped by their first active week."""
    # Both windows have at most one row per calendar week in each partition.
    address_weeks = ledger.placed_legs.select(
        "address", monday_of("block_time").alias("week")
    ).distinct()
    cohorts = (
        address_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("address"))
        )
        .groupBy(
            "cohort_week",
            F.expr("CAST(datediff(week, cohort_week) div 7 AS int) AS weeks_later"),
        )
        .agg(F.expr("count(*) AS active_addresses"))
    )
    with_cohort_size = cohorts.withColumn(
        "cohort_size", F.max("active_addresses").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.selectExpr(
        "*", "active_addresses / cohort_size AS retention"
    )


def script_reuse(ledger: Ledger) -> DataFrame:
    """Return each reused locking script's payment count, longest gap in blocks, and payments after its first spend."""
    outputs = ledger.all_outputs.select("script_pubkey", "txid", "vout", "block_height")
    payments = materialize(
        linking.with_first_spend(outputs, ledger.inputs, "block_height").drop("vout")
    )
    reused_scripts = (
        payments.groupBy("script_pubkey")
        .agg(
            F.expr("count(*) AS outputs_count"),
            F.expr("count(DISTINCT txid) AS tx_count"),
            F.expr("min(first_spend) AS first_spent"),
        )
        .filter("outputs_count > 1")
    )
    counts_by_height = payments.groupBy("script_pubkey", "block_height").agg(
        F.expr("count(*) AS paid")
    )
    with_previous_height = with_running_metrics(
        skew_join(counts_by_height, reused_scripts, ["script_pubkey"]),
        ["script_pubkey"],
        ["block_height"],
        before=Lag("block_height"),
    )
    return with_previous_height.groupBy(
        "script_pubkey", "outputs_count", "tx_count"
    ).agg(
        F.expr("min(block_height) AS first_height"),
        F.expr("max(block_height) AS last_height"),
        F.expr("coalesce(max(block_height - before), 0) AS longest_rest"),
        F.expr("sum(IF(block_height > first_spent, paid, 0)) AS paid_after_spend"),
    )
