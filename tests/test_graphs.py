"""Test the graph algorithms on long paths and cycles that span multiple partitions."""

import random
from pathlib import Path

import pyarrow.dataset
import pytest

from chaintally.operators import graphs, packages
from chaintally.sources import scratch
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("scattered")


def test_climb_computes_depths_on_long_paths_and_excludes_cycles(spark):
    path = [(node, node - 1) for node in range(1, 3000)]
    cycle_with_tail = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -5)]
    rows = [(node, parent, node % 1000, 1) for node, parent in path + cycle_with_tail]
    actual_df = graphs.climb(
        create_df(spark, "node parent place depth", rows), near="place"
    )
    assert_same_rows(actual_df, [(node, 0, node) for node, _ in path])


def test_find_ancestors_stops_at_roots_and_traverses_cycles_once(spark):
    edges_df = create_df(
        spark,
        "node parent",
        [*((node, node - 1) for node in range(1, 9)), (20, 21), (21, 22), (22, 20)],
    )
    actual_df = graphs.find_ancestors(
        create_df(spark, "origin node", [("path", 6), ("cycle", 21)]), edges_df
    )
    assert_same_rows(
        actual_df,
        [("path", node) for node in range(7)]
        + [("cycle", node) for node in (20, 21, 22)],
    )


def test_reachability_covers_all_ancestors_across_paths_and_cycles(spark):
    rng = random.Random(3)
    positions = [(node, node // 10, node % 10 + 1) for node in range(60)]
    edges = {(node, node - 1) for node in range(60) if node % 10}
    edges |= {(rng.randrange(60), rng.randrange(60)) for _ in range(12)}
    expected = []
    for origin in range(60):
        visited = {origin}
        while (
            frontier := {parent for node, parent in edges if node in visited} - visited
        ):
            visited |= frontier
        max_position_by_path = dict(positions[node][1:] for node in sorted(visited))
        expected += [
            (origin, path, position) for path, position in max_position_by_path.items()
        ]
    actual_df = graphs.compute_reachability(
        create_df(spark, "node parent", edges),
        create_df(spark, "node path position", positions),
    )
    assert_same_rows(actual_df, expected)


def test_ancestor_weights_on_ladder_graph_write_few_rows_per_transaction(
    spark, monkeypatch
):
    num_nodes = 1000
    row_counts = []
    original_write = scratch.write_parquet

    def write_and_count(df, path, *partition_by):
        original_write(df, path, *partition_by)
        row_counts.append(pyarrow.dataset.dataset(path).count_rows())

    monkeypatch.setattr(scratch, "write_parquet", write_and_count)
    weight_exprs = (
        "1L AS transactions",
        "id AS size",
        "CAST(1 AS decimal(30,0)) AS fee",
        "0L AS unknown_fees",
    )
    nodes_df = spark.range(num_nodes).selectExpr(
        "id AS node", "timestamp_seconds(id) AS seen_at", *weight_exprs
    )
    edges = [
        (node, node - offset)
        for node in range(num_nodes)
        for offset in (1, 2)
        if node >= offset
    ]
    edges_df = create_df(spark, "node parent", edges)
    actual_df = packages.sum_ancestor_weights(nodes_df, edges_df).select(
        "node", "transactions", "size"
    )
    assert_same_rows(
        actual_df,
        [(node, node + 1, node * (node + 1) // 2) for node in range(num_nodes)],
    )
    assert max(row_counts) <= 3 * num_nodes


def test_longest_paths_take_few_iterations_and_skip_converged_groups(
    spark, monkeypatch
):
    rng = random.Random(5)
    parents = {
        node: {rng.randrange(max(node - 30, 0), node) for _ in range(2)}
        for node in range(1, 400)
    }
    depths = {0: 0}
    for node, node_parents in parents.items():
        depths[node] = 1 + max(depths[parent] for parent in node_parents)
    edges = [
        (node, parent, 0, parent)
        for node, node_parents in parents.items()
        for parent in node_parents
    ]
    isolated_edges = [
        (1000 + 2 * block, 1001 + 2 * block, block, 0) for block in range(1, 21)
    ]
    original, edge_counts = graphs.climb, []
    monkeypatch.setattr(
        graphs,
        "climb",
        lambda df, *args: edge_counts.append(df.count()) or original(df, *args),
    )
    actual_df = graphs.compute_longest_paths(
        create_df(spark, "node parent block parent_place", edges + isolated_edges),
        near="block",
    )
    assert_same_rows(
        actual_df,
        [(node, depths[node]) for node in parents]
        + [(node, 1) for node, *_ in isolated_edges],
    )
    assert len(edge_counts) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert set(edge_counts[1:]) == {len(parents)}


def test_connected_components_of_a_long_path_and_a_star(spark):
    edges = [(node, node + 1) for node in range(2000)] + [
        (5000, leaf) for leaf in range(5001, 6000)
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    actual_df = graphs.connected_components(
        create_df(spark, "a b", edges).repartition(4)
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1
    components_df = actual_df.groupBy("component").agg({"node": "min", "*": "count"})
    assert_same_rows(
        components_df.select("min(node)", "count(1)"), [(0, 2001), (5000, 1000)]
    )
