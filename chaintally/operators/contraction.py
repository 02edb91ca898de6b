"""Partition-local graph contraction.

These functions are combiners: the algorithms in `graphs` are correct without them, but converge in fewer
iterations when each task first compresses the paths within its own partition.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Serialize this module with the task, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of edges a task holds in memory at once, regardless of partition size.
CHUNK_ROWS = 500_000


def _coalesce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= CHUNK_ROWS:
            yield pd.concat(buffer, ignore_index=True)
            buffer, row_count = [], 0
    if row_count:
        yield pd.concat(buffer, ignore_index=True)


def shorten_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Point each `node` at the furthest `ancestor` reachable in its chunk, summing other columns along the path."""
    for chunk in _coalesce_batches(batches):
        columns = {name: chunk[name].to_numpy(copy=True) for name in chunk.columns}
        weights = [
            values
            for name, values in columns.items()
            if name not in ("node", "ancestor")
        ]
        ancestor_indices = pd.Index(columns["node"]).get_indexer(columns["ancestor"])
        for _ in range(len(chunk).bit_length()):
            active_rows = np.flatnonzero(ancestor_indices >= 0)
            next_rows = ancestor_indices[active_rows]
            for values in weights:
                values[active_rows] += values[next_rows]
            columns["ancestor"][active_rows] = columns["ancestor"][next_rows]
            ancestor_indices[active_rows] = ancestor_indices[next_rows]
        yield pd.DataFrame(columns)


def measure_parents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Increase each edge's `parent_depth` where its chunk has a longer path. Edges must be in topological order."""
    for chunk in _coalesce_batches(batches):
        depths, parent_depths = {}, []
        for node, parent, known_depth in zip(
            *(chunk[name].tolist() for name in ("node", "parent", "parent_depth"))
        ):
            parent_depths.append(max(known_depth, depths.get(parent, 0)))
            depths[node] = max(depths.get(node, 0), parent_depths[-1] + 1)
        yield chunk.assign(parent_depth=parent_depths)


def merge_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each `node` in a chunk of edges (a, b) to its `leader`, the lowest-ranked node of its connected component."""
    for chunk in _coalesce_batches(batches):
        rank_order = np.argsort(
            np.concatenate([chunk["rank_a"], chunk["rank_b"]]), kind="stable"
        )
        endpoints = np.empty(len(rank_order), dtype=np.int64)
        endpoints[rank_order], nodes = pd.factorize(
            np.concatenate([chunk["a"], chunk["b"]])[rank_order]
        )
        a, b = np.split(endpoints, 2)
        leader = np.arange(len(nodes))
        while (leader[a] != leader[b]).any():
            np.minimum.at(
                leader,
                np.maximum(leader[a], leader[b]),
                np.minimum(leader[a], leader[b]),
            )
            while (leader != leader[leader]).any():
                leader = leader[leader]
        yield pd.DataFrame({"node": nodes, "leader": nodes[leader]})
