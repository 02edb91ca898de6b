"""Test that the pooled payment graph is exact and stays compact when there are many sender-receiver pairs."""

import pytest
from pyspark.sql import functions as F

from chaintally.operators import centrality, payments
from chaintally.queries.support import read_ledger
from tests.brute_force import graphs as expected
from tests.brute_force.tables import Tables
from tests.support import assert_same_rows

NUM_PARTIES = 2000


@pytest.mark.parametrize("narrow", [0, 2])
def test_top_counterparties_are_independent_of_wide_transaction_threshold(
    spark, odd_dir, monkeypatch, narrow
):
    monkeypatch.setattr(payments, "NARROW", narrow)
    actual_df = payments.top_counterparties(read_ledger(spark, odd_dir))
    assert_same_rows(actual_df, expected.top_counterparties(Tables(odd_dir)))


def test_address_rank_deduplicates_pairs_across_wide_and_narrow_transactions(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(payments, "NARROW", 2)
    assert_same_rows(
        centrality.address_rank(read_ledger(spark, odd_dir)),
        expected.address_rank(Tables(odd_dir)),
    )


def test_wide_transactions_between_the_same_parties_are_not_expanded_into_pairs(spark):
    # All senders pay all receivers in three shared transactions. Each also pays one receiver in a separate transaction.
    movements_df = spark.range(2 * NUM_PARTIES).selectExpr(
        "CAST(id AS string) AS address",
        "explode(array('first', 'second', 'third', CAST(id div 2 AS string))) AS txid",
        "id % 2 = 0 AS sends",
        "id % 2 = 1 AS receives",
        "1 AS received",
    )
    graph = payments.PaymentGraph(movements_df)
    sender_edges_df, pool_edges_df, receiver_edges_df = graph.pools()
    assert (
        sender_edges_df.count() + pool_edges_df.count() + receiver_edges_df.count()
        <= 12 * NUM_PARTIES + 1
    )

    direct_pools_df = sender_edges_df.filter("sender = '0'").selectExpr(
        "pool", "1L AS share"
    )
    pools_df = direct_pools_df.union(
        direct_pools_df.join(pool_edges_df, "pool").select("target", "weight")
    )
    edges_df = (
        pools_df.join(receiver_edges_df, "pool")
        .groupBy("receiver")
        .agg(F.expr("sum(share * weight)"))
    )
    assert_same_rows(
        edges_df, [(str(receiver), 1) for receiver in range(1, 2 * NUM_PARTIES, 2)]
    )
    top_pairs_df = (
        graph.leading_pairs(2).filter("sender = '0'").select("receiver", "tx_count")
    )
    assert_same_rows(top_pairs_df, [("1", 4), ("1001", 3)])


def test_senders_in_different_sets_of_wide_transactions_add_few_rows_each(spark):
    # Every receiver is paid in all 24 transactions, and every sender pays in about a quarter of them.
    movements_df = spark.range(2 * NUM_PARTIES).selectExpr(
        "CAST(id AS string) AS address",
        "explode(CAST(sequence(1, 24) AS array<string>)) AS txid",
        "id % 2 = 0 AS sends",
        "id % 2 = 1 AS receives",
        "id % 7 AS received",
    )
    graph = payments.PaymentGraph(
        movements_df.filter("receives OR pmod(xxhash64(address, txid), 4) = 0")
    )
    assert sum(df.count() for df in graph.pools()) <= 36 * NUM_PARTIES
    assert graph.circle_contenders(4).count() <= 4 * NUM_PARTIES
