"""Graph algorithms implemented as iterative joins. Traversals use path doubling, so long paths take few iterations.

Each loop checkpoints its iterations to scratch space, releases those it no longer needs, and retains only its result.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.contraction import measure_parents, merge_edges, shorten_paths
from chaintally.operators.relational import (
    first_per_key,
    skew_join,
    matching,
    stack,
    anti_join,
)
from chaintally.operators.running import RunningMax, with_running_metrics
from chaintally.sources.scratch import Scratch, materialize

# Steps within one query plan reuse the edge shuffle, but losing an executor forces all of them to be recomputed.
_STEPS_PER_PLAN = 4
# Maximum matching rounds for a path cover; unmatched nodes try another parent in each. Results don't depend on it.
_MATCHING_PASSES = 3


def repeat(
    step: Callable[[DataFrame], DataFrame], rows: DataFrame, num_iterations: int
) -> DataFrame:
    """Apply `step` to its own result `num_iterations` times, truncating the lineage every few steps."""
    with Scratch(rows.sparkSession) as scratch:
        for iteration in range(num_iterations):
            rows = step(
                scratch.keep(rows)
                if iteration and iteration % _STEPS_PER_PLAN == 0
                else rows
            )
        return materialize(rows)


def climb(
    links: DataFrame, near: str, keep: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Follow each `node`'s single `parent` link to its `root`, the ancestor that has no parent.

    The remaining columns are non-null edge weights and are returned summed over the path. `near` names the
    range partitioning column, in which a node and its parent should have similar values; it is dropped from
    the result. Nodes whose path enters a cycle are excluded. `keep` materializes the result.
    """
    partitioned = (
        links.repartitionByRange(near, "node").sortWithinPartitions(near).drop(near)
    )
    paths = partitioned.withColumnRenamed("parent", "ancestor")
    with Scratch(links.sparkSession) as scratch:
        pointers = scratch.keep(
            paths.mapInPandas(shorten_paths, paths.schema).selectExpr(
                "*", "false AS at_root"
            )
        )
        unresolved_count = None
        while True:
            pointers = scratch.advance(
                pointers,
                stack(
                    pointers.where("at_root"),
                    _jump_pointers(pointers.where("NOT at_root"), pointers),
                ),
            )
            unresolved_count, previous_count = (
                pointers.where("NOT at_root").count(),
                unresolved_count,
            )
            # Each iteration resolves at least the node nearest to a root, so only cycles can stall progress.
            if unresolved_count in (0, previous_count):
                return keep(
                    pointers.where("at_root")
                    .drop("at_root")
                    .withColumnRenamed("ancestor", "root")
                )


def _jump_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    weight_types = dict(pointers.drop("node", "ancestor", "at_root").dtypes)
    ancestor_pointers = pointers.selectExpr(
        "node AS ancestor",
        f"struct(ancestor, at_root, {', '.join(weight_types)}) AS above",
    )
    return skew_join(unresolved, ancestor_pointers, ["ancestor"], "left").selectExpr(
        "node",
        "coalesce(above.ancestor, ancestor) AS ancestor",
        "coalesce(above.at_root, true) AS at_root",
        # Sums on a cycle are unbounded and may overflow before the cycle is detected.
        *(
            f"try_cast(try_add({name}, coalesce(above.{name}, 0)) AS {sql_type}) AS {name}"
            for name, sql_type in weight_types.items()
        ),
    )


def find_ancestors(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the (origin, node) pairs in `start_nodes`, plus each origin paired with every ancestor of its nodes.

    Each `node` in `links` has one `parent`. Cycles are allowed. Only paths from `start_nodes` are enumerated.
    """
    with Scratch(links.sparkSession) as scratch:
        reached, pointers = scratch.keep_all(
            start_nodes.distinct(), links.select("node", "parent")
        )
        while True:
            ancestors = (
                skew_join(reached, pointers, ["node"])
                .selectExpr("origin", "parent AS node")
                .distinct()
            )
            doubled = skew_join(
                pointers.toDF("start", "node"), pointers, ["node"]
            ).selectExpr("start AS node", "parent")
            new_ancestors, next_pointers = scratch.keep_all(
                anti_join(ancestors, reached, unique=True), doubled
            )
            scratch.release(pointers)
            if new_ancestors.isEmpty():
                return materialize(reached)
            reached, pointers = stack(reached, new_ancestors), next_pointers


def build_path_cover(links: DataFrame) -> DataFrame:
    """Greedily select `links` (node, parent, cost), lowest cost first, so that no two share a node or a parent.

    The selected links form disjoint paths and possibly cycles.
    """
    with Scratch(links.sparkSession) as scratch:
        selected = links.limit(0)
        for _ in range(_MATCHING_PASSES):
            available = anti_join(
                anti_join(links, selected.select("node"), unique=True),
                selected.select("parent"),
                unique=True,
            )
            candidates = first_per_key(available, ["node"], ["cost", "parent"])
            matched = scratch.keep(
                first_per_key(candidates, ["parent"], ["cost", "node"])
            )
            if matched.isEmpty():
                break
            selected = stack(selected, matched)
        return materialize(selected)


def compute_reachability(links: DataFrame, path_positions: DataFrame) -> DataFrame:
    """Return the highest `position` on each `path` that each `node` reaches via `links` (node, parent), including itself.

    `path_positions` assigns every node to a path, on which it links to the node at the previous position. Reaching a
    position implies reaching all lower ones, so only the highest is stored (Jagadish, 1990). The row count scales with
    nodes times reachable paths rather than with reachable node pairs. Cycles are allowed.
    """
    positions = path_positions.select("node", "path", "position")
    source_positions = positions.toDF("node", "own_path", "own_position")
    cross_edges = skew_join(
        skew_join(links, source_positions, ["node"]),
        positions.toDF("parent", "path", "position"),
        ["parent"],
    )
    cross_edges = cross_edges.where("path != own_path OR position > own_position")

    def get_max_positions(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node", "path").agg(F.expr("max(position) AS position"))

    with Scratch(links.sparkSession) as scratch:
        # An edge to another path is reachable from every later node on its source path.
        first_cross_edges = cross_edges.groupBy("own_path", "path").agg(
            F.expr("min(own_position) AS first_leap")
        )
        eligible_nodes = skew_join(
            source_positions, first_cross_edges, ["own_path"]
        ).where("own_position >= first_leap")
        eligible_nodes = eligible_nodes.join(
            get_max_positions(cross_edges), ["node", "path"], "left"
        )
        propagated = with_running_metrics(
            eligible_nodes,
            ["own_path", "path"],
            ["own_position"],
            highest=RunningMax("position"),
        )
        reachable = scratch.keep(
            get_max_positions(
                stack(
                    positions,
                    propagated.selectExpr("node", "path", "highest AS position"),
                )
            )
        )
        position_sum = None
        # Positions start at 1 and never decrease, so their sum is unchanged exactly when the result has converged.
        while position_sum != (
            position_sum := reachable.selectExpr(
                "sum(CAST(position AS decimal(20,0)))"
            ).first()
        ):
            frontier = skew_join(
                reachable.toDF("origin", "path", "position"),
                positions,
                ["path", "position"],
            ).select("origin", "node")
            expanded = skew_join(frontier, reachable, ["node"]).selectExpr(
                "origin AS node", "path", "position"
            )
            reachable = scratch.advance(reachable, get_max_positions(expanded))
        return materialize(reachable)


def compute_longest_paths(links: DataFrame, near: str) -> DataFrame:
    """Compute the `depth` of each `node` in a DAG: the length of its longest path to a node without a `parent`.

    Linked nodes must have the same `near` value, and `parent_place` must decrease along every path. Each node
    selects its deepest parent based on partition-local data and the depths found so far, and `climb` computes the
    depths in the resulting forest. A group converges once none of its nodes has a deeper parent, which takes at most
    one iteration per partition it spans. Later iterations process only the unconverged groups.
    """
    sort_columns = (near, "parent_place", "node")
    deepest_parent = F.expr("max(struct(parent_depth, parent_place, parent)) AS best")
    active_edges = links.selectExpr("*", "0L AS parent_depth")
    converged_depths = []
    with Scratch(links.sparkSession) as scratch:
        edge_depths = None
        while True:
            sorted_edges = active_edges.repartitionByRange(
                *sort_columns
            ).sortWithinPartitions(*sort_columns)
            best_parents = (
                sorted_edges.mapInPandas(measure_parents, sorted_edges.schema)
                .groupBy("node", near)
                .agg(deepest_parent)
            )
            root_paths = climb(
                best_parents.selectExpr("node", "best.parent", near, "1L AS depth"),
                near,
                scratch.keep,
            )
            depths = root_paths.select("node", "depth")
            parent_depths = skew_join(
                active_edges.drop("parent_depth"),
                depths.toDF("parent", "parent_depth"),
                ["parent"],
                "left",
            )
            edge_depths = scratch.advance(
                edge_depths,
                skew_join(parent_depths.fillna(0, ["parent_depth"]), depths, ["node"]),
            )
            scratch.release(root_paths)
            active_groups = scratch.keep(
                edge_depths.where("parent_depth >= depth").select(near).distinct()
            )
            converged_depths.append(
                materialize(
                    anti_join(edge_depths, active_groups, unique=True)
                    .select("node", "depth")
                    .distinct()
                )
            )
            if active_groups.isEmpty():
                return stack(*converged_depths)
            active_edges = matching(edge_depths, active_groups, unique=True).drop(
                "depth"
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with the ID of its connected `component`.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration re-ranks the nodes by a hash
    and merges every node into the best-ranked one in its neighborhood, which shrinks any graph by a constant factor.
    """
    node_type = dict(edges.dtypes)["a"]
    with Scratch(edges.sparkSession) as scratch:
        mappings, checkpoint = [], None
        for seed in count():
            ranked = edges.selectExpr(
                "a",
                "b",
                f"xxhash64(a, {seed}) AS rank_a",
                f"xxhash64(b, {seed}) AS rank_b",
            )
            leader_edges = scratch.advance(
                checkpoint,
                ranked.mapInPandas(
                    merge_edges, f"node {node_type}, leader {node_type}"
                ),
            )
            best_leader = F.expr(
                f"min_by(leader, xxhash64(leader, {seed})) AS component"
            )
            mappings.append(
                mapping := scratch.keep(leader_edges.groupBy("node").agg(best_leader))
            )
            source_mapped = skew_join(leader_edges, mapping.toDF("node", "a"), ["node"])
            component_edges = skew_join(
                source_mapped, mapping.toDF("leader", "b"), ["leader"]
            ).where("a != b")
            contracted = component_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
            edges = checkpoint = scratch.advance(leader_edges, contracted)
            if edges.isEmpty():
                break
        components = mappings.pop()
        for mapping in reversed(mappings):
            components = skew_join(
                mapping, components.toDF("component", "final"), ["component"], "left"
            ).selectExpr("node", "coalesce(final, component) AS component")
        return materialize(components)
