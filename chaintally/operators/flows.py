"""Fund flow analysis on the transaction graph, in which each spend is an edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import to_money, total
from chaintally.operators import graphs, linking
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import skew_join, matching, stack
from chaintally.sources.scratch import materialize

MIN_PEEL_CHAIN = 3


def spent_edges(ledger: Ledger) -> DataFrame:
    """Aggregate spends by parent and child transaction: count, total value and maximum holding time in blocks."""
    return ledger.spends.groupBy(
        F.col("output_txid").alias("parent_txid"), F.col("txid").alias("child_txid")
    ).agg(
        F.expr("count(*) AS spends"),
        total("value").alias("value"),
        F.expr("max(block_height - output_block_height) AS blocks_held"),
    )


def _flag_source_outputs(ledger: Ledger, labels: DataFrame, category: str) -> DataFrame:
    """Return the outputs with `is_source`, which is true if any of their addresses is labeled with `category`."""
    labeled_addresses = labels.filter(F.col("category") == category).select("address")
    sources = (
        matching(ledger.listings, labeled_addresses)
        .selectExpr("txid", "vout", "true AS is_source")
        .distinct()
    )
    flagged = ledger.outputs.select("txid", "vout", "value").join(
        sources, list(linking.OUTPUT_KEY), "left"
    )
    return materialize(flagged.fillna(False, ["is_source"]))


def trace_funds(
    ledger: Ledger, labels: DataFrame, category: str = "scam", max_hops: int = 6
) -> DataFrame:
    """Return the outputs within `max_hops` transactions of an output paid to an address labeled with `category`.

    All outputs of a transaction are the same distance away, so the traversal runs over transactions.
    """
    outputs = _flag_source_outputs(ledger, labels, category)
    edges = materialize(
        linking.join_spent_outputs(ledger.inputs, outputs)
        .select("output_txid", "txid", "is_source")
        .distinct()
    )
    first_hop = edges.filter("is_source").selectExpr("txid", "1 AS hops")

    def expand_one_hop(reached: DataFrame) -> DataFrame:
        next_hop = skew_join(
            edges,
            reached.selectExpr("txid AS output_txid", "hops + 1 AS hops"),
            ["output_txid"],
        )
        return (
            stack(first_hop, next_hop.select("txid", "hops"))
            .groupBy("txid")
            .agg(F.expr("min(hops) AS hops"))
        )

    reached = graphs.repeat(expand_one_hop, first_hop.limit(0), max_hops)
    traced = skew_join(outputs, reached, ["txid"], "left").filter(
        "is_source OR hops IS NOT NULL"
    )
    return linking.mark_unspent(traced, ledger.inputs).select(
        "txid",
        "vout",
        F.expr("IF(is_source, 0, hops) AS hops"),
        to_money("value").alias("value"),
        "is_unspent",
    )


def compute_taint_share(
    ledger: Ledger, labels: DataFrame, category: str = "scam", steps: int = 10
) -> DataFrame:
    """Compute the share of each output that originates from `category` addresses within `steps` transactions.

    A transaction propagates the value-weighted mean taint of its inputs. Only tainted transactions are
    retained between iterations.
    """
    outputs = _flag_source_outputs(ledger, labels, category)
    input_values = (
        linking.join_spent_outputs(ledger.inputs, outputs.filter("value > 0"))
        .groupBy("txid", "output_txid", "is_source")
        .agg(total("value").cast("double").alias("value"))
    )
    input_totals = input_values.groupBy("txid").agg(F.expr("sum(value) AS funds"))
    edges = materialize(
        skew_join(input_values, input_totals, ["txid"]).selectExpr(
            "txid", "output_txid", "is_source", "value / funds AS share"
        )
    )
    direct_taint = edges.filter("is_source").selectExpr("txid", "share AS taint")

    def propagate_taint(tainted: DataFrame) -> DataFrame:
        inherited = skew_join(
            edges.filter("NOT is_source"),
            tainted.toDF("output_txid", "taint"),
            ["output_txid"],
        )
        contributions = stack(
            direct_taint, inherited.selectExpr("txid", "share * taint AS taint")
        )
        return contributions.groupBy("txid").agg(
            F.expr("least(sum(taint), 1D) AS taint")
        )

    return (
        skew_join(
            outputs,
            graphs.repeat(propagate_taint, direct_taint.limit(0), steps),
            ["txid"],
            "left",
        )
        .select(
            "txid",
            "vout",
            to_money("value").alias("value"),
            F.expr("IF(is_source, 1D, taint) AS taint"),
        )
        .filter("taint > 0")
    )


def peel_chains(ledger: Ledger) -> DataFrame:
    """Find peel chains: one-input, two-output transactions that each spend the larger output of the previous one."""
    single_input_txs = (
        ledger.inputs.groupBy("txid")
        .agg(
            F.expr("count(*) AS inputs"),
            *(F.max(name).alias(name) for name in ("block_height", *linking.OUTPOINT)),
        )
        .filter("inputs = 1 AND output_txid IS NOT NULL")
    )
    two_output_txs = (
        ledger.outputs.groupBy("txid")
        .agg(
            F.expr("count(*) AS outputs"),
            F.expr("min_by(vout, struct(-value, vout)) AS remainder"),
            F.expr("min(value) AS peeled_value"),
        )
        .filter("outputs = 2")
    )
    peels = materialize(
        single_input_txs.join(two_output_txs, "txid").drop("inputs", "outputs")
    )
    remainder_outpoints = peels.selectExpr(
        "txid AS output_txid", "remainder AS output_vout"
    )
    child_peels = skew_join(peels, remainder_outpoints, linking.OUTPOINT, "left_semi")
    descendants = graphs.climb(
        child_peels.selectExpr(
            "txid AS node",
            "output_txid AS parent",
            "block_height",
            "1L AS chain_position",
        ),
        near="block_height",
    ).withColumnsRenamed({"node": "txid", "root": "start_txid"})
    chain_sizes = descendants.groupBy("start_txid").agg(
        F.expr("count(*) + 1 AS chain_size")
    )
    chains = chain_sizes.filter(f"chain_size >= {MIN_PEEL_CHAIN}")
    members = stack(
        skew_join(descendants, chains, ["start_txid"]),
        chains.selectExpr("*", "start_txid AS txid", "0L AS chain_position"),
    )
    return members.join(peels.select("txid", "peeled_value"), "txid").select(
        "txid",
        "start_txid",
        "chain_position",
        "chain_size",
        to_money("peeled_value").alias("peeled_value"),
    )


def dependency_depths(ledger: Ledger) -> DataFrame:
    """For each transaction, count its parents earlier in the same block and measure its longest chain of such ancestors."""
    positions = materialize(
        ledger.transactions.selectExpr("txid AS node", "block_height", "tx_index")
    )
    edges = ledger.inputs.filter("output_txid IS NOT NULL").selectExpr(
        "txid AS node", "output_txid AS parent"
    )
    parent_positions = positions.toDF("parent", "block_height", "parent_place")
    same_block_edges = skew_join(
        skew_join(edges, positions, ["node"]),
        parent_positions,
        ["parent", "block_height"],
    )
    links = materialize(
        same_block_edges.filter("parent_place < tx_index").drop("tx_index").distinct()
    )
    parent_counts = links.groupBy("node").agg(F.expr("count(*) AS parents"))
    dependency_stats = parent_counts.join(
        graphs.compute_longest_paths(links, near="block_height"), "node"
    )
    return positions.join(dependency_stats, "node", "left").selectExpr(
        "node AS txid",
        "block_height",
        "coalesce(parents, 0) AS parent_count",
        "coalesce(depth, 0) AS dependency_depth",
    )
