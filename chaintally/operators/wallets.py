"""Wallets are sets of watched addresses. An output counts once per wallet, even if several listings match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import to_money, total
from chaintally.operators import crediting, linking
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import skew_join, stack
from chaintally.operators.running import RunningSum, with_running_metrics
from chaintally.sources.scratch import materialize


def _watch_list(watched: DataFrame) -> DataFrame:
    return watched.select("wallet_id", "address").distinct()


def holdings_by_address_set(coins: DataFrame) -> DataFrame:
    """Return the unspent output count and balance of each distinct address set, with one row per address.

    Deduplicate on `address_set` so that a wallet with several of the addresses counts the set once.
    High-volume addresses are pre-aggregated here, before the join to wallets.
    """
    address_sets = (
        coins.filter("size(addresses) > 0")
        .groupBy(F.expr("array_sort(array_distinct(addresses)) AS addresses"))
        .agg(
            F.expr("count_if(is_unspent) AS unspent_outputs"),
            total("IF(is_unspent, value, 0)").alias("balance"),
        )
    )
    return crediting.listings(
        address_sets.withColumn(
            "address_set", F.expr("unhex(sha2(to_json(addresses), 256))")
        )
    )


def balances(watched: DataFrame, ledger: Ledger) -> DataFrame:
    """Return each wallet's counts of watched and ever-paid addresses, unspent output count and balance."""
    watch_list = _watch_list(watched)
    holdings = materialize(
        skew_join(holdings_by_address_set(ledger.coins), watch_list, ["address"])
    )
    contributions = stack(
        watch_list.selectExpr("wallet_id", "1 AS addresses_watched"),
        holdings.select("wallet_id", "address")
        .distinct()
        .selectExpr("wallet_id", "1 AS addresses_used"),
        holdings.drop("address").distinct(),
    )
    return contributions.groupBy("wallet_id").agg(
        F.expr("count(addresses_watched) AS addresses_watched"),
        F.expr("count(addresses_used) AS addresses_used"),
        F.expr("coalesce(sum(unspent_outputs), 0) AS unspent_outputs"),
        total("balance").alias("balance"),
    )


def statements(watched: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the amounts received and sent per wallet and transaction, with a running balance in chain order."""
    listings = skew_join(ledger.listings, _watch_list(watched), ["address"])
    wallet_outputs = listings.select("wallet_id", "txid", "vout", "value").distinct()
    receipts = linking.mark_unspent(wallet_outputs, ledger.inputs)
    spends = linking.join_spent_outputs(ledger.inputs, wallet_outputs)
    movements = crediting.movements(
        crediting.legs(receipts, spends, "wallet_id"), "wallet_id"
    )
    entries = crediting.with_transaction_position(
        movements.select("wallet_id", "txid", "received", "sent"), ledger.transactions
    )
    with_balance = with_running_metrics(
        entries,
        ["wallet_id"],
        ["block_height", "tx_index", "txid"],
        balance=RunningSum("received - sent"),
    )
    return with_balance.select(
        "wallet_id",
        "txid",
        "block_height",
        "block_time",
        "received",
        "sent",
        to_money("balance").alias("balance_after"),
    )


def payments_to_watched(listings: DataFrame, watched: DataFrame) -> DataFrame:
    """Join the listings of decoded outputs to wallets by address, returning one row per listing and wallet."""
    return skew_join(listings, _watch_list(watched), ["address"]).select(
        "wallet_id",
        "address",
        "txid",
        "vout",
        "block_height",
        to_money("value").alias("value"),
    )
