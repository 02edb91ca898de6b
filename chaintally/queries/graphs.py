"""Queries on the transaction and address graphs."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.functions.hashes import hex_encode_binary_columns
from chaintally.operators import centrality, clusters, flows, payments
from chaintally.queries.support import read_ledger
from chaintally.sources.tables import read_table


def spent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction graph's edges, weighted by the value each transaction spends from each parent."""
    return hex_encode_binary_columns(flows.spent_edges(read_ledger(spark, data_dir)))


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from reported scam addresses for up to six further hops."""
    return hex_encode_binary_columns(
        flows.trace_funds(
            read_ledger(spark, data_dir), read_table(spark, data_dir, "address_labels")
        )
    )


def taint_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each output's share of funds from reported scam addresses, propagated proportionally over ten hops."""
    return hex_encode_binary_columns(
        flows.compute_taint_share(
            read_ledger(spark, data_dir), read_table(spark, data_dir, "address_labels")
        )
    )


def peel_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of transactions that repeatedly split a small payment off a larger amount."""
    return hex_encode_binary_columns(flows.peel_chains(read_ledger(spark, data_dir)))


def block_dependency_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's dependency depth within its block."""
    return hex_encode_binary_columns(
        flows.dependency_depths(read_ledger(spark, data_dir))
    )


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses by probable owner using the common-input-ownership heuristic."""
    return clusters.address_clusters(read_ledger(spark, data_dir))


def cluster_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's balance and derive its category from its address labels."""
    return clusters.compute_cluster_balances(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "address_labels")
    )


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent payees of each address."""
    return payments.top_counterparties(read_ledger(spark, data_dir))


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's centrality in the payment graph."""
    return centrality.address_rank(read_ledger(spark, data_dir))
