"""Ancestor packages: a pending transaction together with all pending ancestors that must be mined before it.

The package of a single-parent transaction is its parent's package plus itself, so chains and trees reduce to path sums.
An ancestor can be reached twice only upstream of a multi-parent transaction or on a cycle. That *core* subgraph is
decomposed into disjoint paths, and a package there is the total of one prefix sum from each reachable path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import MONEY_TYPE, to_money, fee_per_byte, total
from chaintally.operators import graphs, mempool
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import (
    flagged,
    skew_join,
    matching,
    stack,
    anti_join,
)
from chaintally.sources.scratch import materialize, materialize_all

_WEIGHTS = ("transactions", "size", "fee", "unknown_fees")


def package_rates(sightings: DataFrame, ledger: Ledger) -> DataFrame:
    """Compute the transaction count, size, fee and fee rate of each pending transaction's package."""
    pending_txs = mempool.pending(sightings, ledger)
    nodes = pending_txs.selectExpr(
        "txid AS node",
        "seen_at",
        "1L AS transactions",
        "CAST(tx_size AS bigint) AS size",
        f"CAST(coalesce(fee, 0) AS {MONEY_TYPE}) AS fee",
        "IF(fee IS NULL, 1L, 0L) AS unknown_fees",
    )
    parent_refs = (
        mempool.explode_outpoints(pending_txs)
        .selectExpr("txid AS node", "output_txid AS parent")
        .filter("node != parent")
    )
    edges = materialize(
        matching(parent_refs, nodes.selectExpr("node AS parent")).distinct()
    )

    packages = sum_ancestor_weights(nodes, edges)
    return packages.select(
        F.col("node").alias("txid"),
        F.expr("transactions AS package_count"),
        F.expr("size AS package_size"),
        to_money("IF(unknown_fees = 0, fee, NULL)").alias("package_fee"),
    ).withColumn("package_rate", fee_per_byte("package_fee", "package_size"))


def sum_ancestor_weights(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum the weights of each `node` and its ancestors, counting each once. `edges` (node, parent) must be distinct."""
    merge_nodes = materialize(
        edges.groupBy("node").count().filter("count > 1").select("node")
    )
    merge_edges = matching(edges, merge_nodes, unique=True)
    start_nodes = merge_edges.selectExpr(
        "0 AS origin", "explode(array(node, parent)) AS node"
    )
    merge_ancestors = graphs.find_ancestors(
        start_nodes, anti_join(edges, merge_nodes, unique=True)
    ).select("node")
    # The traversal omits nodes that lead into a cycle, so they end up in the core.
    branches = graphs.climb(
        anti_join(edges, merge_ancestors, unique=True).join(nodes, "node"),
        near="seen_at",
    )
    core_subgraph = (
        anti_join(df, branches.select("node"), unique=True) for df in (nodes, edges)
    )
    core_nodes, core_edges = materialize_all(*core_subgraph)
    if not core_edges.isEmpty():
        prefix_sums = _prefix_sums(core_nodes, core_edges)
        reachability = graphs.compute_reachability(core_edges, prefix_sums)
        core_nodes = materialize(
            _sum_weights(
                skew_join(reachability, prefix_sums.drop("node"), ["path", "position"]),
                "node",
            )
        )
    root_weights = skew_join(
        branches.select("node", "root"),
        core_nodes.withColumnRenamed("node", "root"),
        ["root"],
    )
    return _sum_weights(stack(core_nodes, branches, root_weights), "node")


def _prefix_sums(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Build a path cover and return each node's `path`, `position` and cumulative weights along that path."""
    seen_times = nodes.select("node", "seen_at")
    timed_edges = skew_join(
        skew_join(edges, seen_times, ["node"]),
        seen_times.toDF("parent", "parent_seen_at"),
        ["parent"],
    )
    # Favor long paths by preferring a child that has children of its own, then the one that was seen next.
    cost_expr = """struct(NOT has_children AS ends, (seen_at, node) < (parent_seen_at, parent) AS goes_back,
        abs(seen_at - parent_seen_at) AS gap) AS cost"""
    flagged_edges = flagged(
        timed_edges, edges.selectExpr("parent AS node").distinct(), "has_children"
    )
    path_cover = graphs.build_path_cover(
        materialize(flagged_edges.selectExpr("node", "parent", cost_expr))
    )

    def traverse_to_roots(path_edges: DataFrame) -> DataFrame:
        return graphs.climb(path_edges.drop("cost").join(nodes, "node"), near="seen_at")

    traversed = traverse_to_roots(path_cover)
    cycle_edges = anti_join(path_cover, traversed.select("node"), unique=True)
    if not cycle_edges.isEmpty():
        traversed = stack(
            traversed, traverse_to_roots(cycle_edges.filter("NOT cost.goes_back"))
        )
    roots = anti_join(nodes, traversed.select("node"), unique=True).selectExpr(
        "*", "node AS root"
    )
    weights = stack(
        roots,
        traversed,
        skew_join(traversed.select("node", "root"), roots.drop("node"), ["root"]),
    )
    prefix_sums = _sum_weights(weights, "node", "root")
    return materialize(
        prefix_sums.selectExpr(
            "node", "root AS path", "transactions AS position", *_WEIGHTS
        )
    )


def _sum_weights(weights: DataFrame, *key: str) -> DataFrame:
    return weights.groupBy(*key).agg(
        *(
            (total(name) if name == "fee" else F.sum(name)).alias(name)
            for name in _WEIGHTS
        )
    )
