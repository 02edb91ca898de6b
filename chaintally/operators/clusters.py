"""Common-input-ownership clustering: addresses spent together, directly or transitively, probably share an owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import total
from chaintally.operators import graphs
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import skew_join, stack
from chaintally.operators.wallets import holdings_by_address_set
from chaintally.sources.scratch import materialize


def cluster_addresses(ledger: Ledger) -> DataFrame:
    """Return the addresses in clusters of two or more, with the cluster's ID (its lowest address) and size.

    Multi-address outputs are excluded because they have multiple owners.
    """
    single_address_spends = ledger.spends.filter("size(array_distinct(addresses)) = 1")
    spenders = materialize(
        single_address_spends.selectExpr("txid", "addresses[0] AS a").distinct()
    )
    # Linking each spender to one hub per transaction gives the same components as linking all pairs.
    hubs = spenders.groupBy("txid").agg(F.expr("min(a) AS b"))
    edges = (
        skew_join(spenders, hubs, ["txid"]).filter("a != b").select("a", "b").distinct()
    )
    members = graphs.connected_components(edges).toDF("address", "component")
    clusters = members.groupBy("component").agg(
        F.expr("min(address) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return skew_join(members, clusters, ["component"]).drop("component")


def address_clusters(ledger: Ledger) -> DataFrame:
    """Return every output address with its cluster. Unlinked addresses form singleton clusters."""
    addresses = ledger.listings.select("address").distinct()
    return addresses.join(cluster_addresses(ledger), "address", "left").selectExpr(
        "address",
        "coalesce(cluster_id, address) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def compute_cluster_balances(ledger: Ledger, labels: DataFrame) -> DataFrame:
    """Compute the unspent balance and most common label category for each cluster of two or more addresses."""
    members = materialize(cluster_addresses(ledger))
    holdings = skew_join(holdings_by_address_set(ledger.coins), members, ["address"])
    balances = holdings.select(
        "cluster_id", "cluster_size", "address_set", "balance"
    ).distinct()
    votes = (
        labels.filter("category IS NOT NULL")
        .select("address", "category")
        .distinct()
        .join(members, "address")
        .groupBy("cluster_id", "category")
        .agg(F.expr("count(*) AS votes"))
    )
    return (
        stack(balances, votes)
        .groupBy("cluster_id")
        .agg(
            F.expr("max(cluster_size) AS cluster_size"),
            total("balance").alias("balance"),
            F.expr(
                "min_by(category, IF(votes > 0, struct(-votes, category), NULL)) AS category"
            ),
            F.expr("coalesce(max(votes), 0) AS votes"),
        )
    )
