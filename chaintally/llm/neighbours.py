"""Nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012) of learned binary codes.

Vectors are centred, rotated by a matrix learned with iterative quantization (Gong and Lazebnik, 2011), and
binarized by sign. Each code is split into m substrings, each with its own hash table. Two codes within Hamming
radius r differ by at most r // m bits in some substring, so probing every table to that radius finds all matches.
The candidates are then re-ranked by exact distance.

Vectors are partitioned into shards and queries into blocks. Each task indexes one shard and runs one block of
queries against it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.texts import as_matrix, lengths_to_offsets

_ROTATION_ROUNDS = 20
# Maps a query's id and vector to candidate ids and their distances.
SearchFn = Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as binary codes with `substring_bits` bits per hash table."""

    centre: np.ndarray
    projection: np.ndarray
    substring_bits: int

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        signs = ((vectors - self.centre) @ self.projection > 0).reshape(
            len(vectors), -1, self.substring_bits
        )
        return signs @ (1 << np.arange(self.substring_bits, dtype=np.uint32))


def fit_binary_encoder(
    sample: np.ndarray, num_tables: int, substring_bits: int, seed: int = 0
) -> BinaryEncoder:
    """Fit an encoder by projecting onto the principal axes and learning a rotation with iterative quantization.

    With more bits than dimensions, the rotation embeds the vectors in the larger space and preserves their angles.
    """
    num_bits = num_tables * substring_bits
    centre = sample.mean(axis=0)
    # Signs depend only on direction, so normalize to stop a few high-norm vectors from dominating the axes.
    normalized = (sample - centre) / np.maximum(
        _l2_norms(sample - centre), np.finfo(float).tiny
    )[:, None]
    axes = np.linalg.eigh(normalized.T @ normalized).eigenvectors[:, -num_bits:]
    projected = normalized @ axes
    rotation = _nearest_rotation(
        np.random.default_rng(seed).normal(size=(axes.shape[1], num_bits))
    )
    for _ in range(_ROTATION_ROUNDS):
        rotation = _nearest_rotation(projected.T @ np.sign(projected @ rotation))
    return BinaryEncoder(centre, axes @ rotation, substring_bits)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


class MultiIndex:
    """Inverted index with one table per substring, mapping each substring value to its row indices."""

    def __init__(self, substrings: np.ndarray, substring_bits: int):
        self.substrings = substrings
        self.tables = substrings.shape[1]
        values = np.arange(1 << substring_bits)
        self._flips = [
            values[np.bitwise_count(values) == num_flips]
            for num_flips in range(substring_bits + 1)
        ]
        self._table_starts = np.arange(self.tables) << substring_bits
        keys = (substrings + self._table_starts).ravel()
        self._rows = (np.argsort(keys, kind="stable") // self.tables).astype(np.int32)
        self._bounds = lengths_to_offsets(
            np.bincount(keys, minlength=self.tables << substring_bits)
        )
        self._last_place = np.empty(len(substrings), np.int32)

    def probe(self, code: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Probe at increasing Hamming distances, yielding the new rows and the radius fully searched so far."""
        seen = np.empty(0, np.int32)
        for num_flips, flip_masks in enumerate(self._flips):
            rows = self._postings(code, flip_masks)
            # A row can match in several tables. Deduplicate by last position so the cost is independent of index size.
            positions = np.arange(len(rows), dtype=np.int32)
            self._last_place[rows] = positions
            self._last_place[seen] = -1
            new_rows = rows[self._last_place[rows] == positions]
            seen = np.concatenate([seen, new_rows])
            yield new_rows, self.tables * (num_flips + 1) - 1

    def _postings(self, code: np.ndarray, flip_masks: np.ndarray) -> np.ndarray:
        keys = ((code + self._table_starts)[:, None] ^ flip_masks).ravel()
        starts = self._bounds[keys]
        sizes = self._bounds[keys + 1] - self._bounds[keys]
        return self._rows[
            np.repeat(starts - lengths_to_offsets(sizes)[:-1], sizes)
            + np.arange(sizes.sum())
        ]

    def hamming(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.substrings[rows] ^ code).sum(
            axis=1, dtype=np.uint16
        )


def _build_hash_search(
    ids: np.ndarray, vectors: np.ndarray, k: int, coder: BinaryEncoder, margin: float
) -> SearchFn:
    index = MultiIndex(coder.substrings(vectors), coder.substring_bits)
    num_bits = coder.projection.shape[1]
    norms = _l2_norms(vectors - coder.centre)
    min_norm, max_norm = norms.min(), norms.max()

    def estimate_radius(query_norm: float, distance: float) -> float:
        """Estimate the Hamming radius covering rows within `distance`. Each bit differs with probability angle / pi."""
        row_norm = np.clip(
            math.sqrt(max(query_norm**2 - distance**2, 0)), min_norm, max_norm
        )
        cosine = (
            (query_norm**2 + row_norm**2 - distance**2) / (2 * query_norm * row_norm)
            if query_norm * row_norm
            else -1
        )
        flip_prob = math.acos(np.clip(cosine, -1, 1)) / math.pi
        return (
            num_bits * flip_prob
            + margin * math.sqrt(num_bits * flip_prob * (1 - flip_prob))
            + 1
        )

    def search(query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code, query_norm, radius = (
            coder.substrings(query[None])[0],
            _l2_norms(query - coder.centre),
            num_bits,
        )
        retrieved, top_distances = [], np.empty(0)
        for rows, searched_radius in index.probe(code):
            rows = rows[ids[rows] != query_id]
            hamming = index.hamming(code, rows)
            # The closest codes so far bound the k-th distance, and therefore the radius. Keep them as candidates.
            closest = np.argsort(hamming, kind="stable")[: 2 * k]
            top_distances = np.sort(
                np.append(top_distances, _l2_norms(vectors[rows[closest]] - query))
            )[:k]
            hamming[closest] = 0
            retrieved.append((rows, hamming))
            if len(top_distances) == k:
                radius = estimate_radius(query_norm, top_distances[-1])
            if radius <= searched_radius:
                break
        candidates = np.concatenate(
            [rows[hamming <= radius] for rows, hamming in retrieved]
        )
        return ids[candidates], _l2_norms(vectors[candidates] - query)

    return search


def _build_brute_force_search(ids: np.ndarray, vectors: np.ndarray, k: int) -> SearchFn:
    return lambda query_id, query: (
        ids[ids != query_id],
        _l2_norms(vectors[ids != query_id] - query),
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    num_tables: int = 16,
    substring_bits: int = 12,
    margin: float = 2.0,
    sample_rows: int = 8192,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Find the approximate `k` nearest `vectors` per query, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. The score is the Euclidean distance in double precision; ties go to
    the smaller id, and a query never matches its own id. Each query's search radius is the Hamming radius expected
    to contain any row closer than its k-th neighbour, plus `margin` standard deviations; all codes within it are
    ranked. The rotation is learned from at most `sample_rows` rows, but every row is indexed.

    A row is dropped if its id is null, or if its vector is null, is zero, has a null or non-finite component, or
    doesn't have the most common dimension in `vectors`. Duplicate ids count once, at their minimum distance. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    vectors, queries, width, count = _filter_valid_vectors(vectors, queries)
    sample_df = vectors.orderBy(F.xxhash64("vec_id"), "embedding").limit(sample_rows)
    sample = (
        _to_embedding_matrix(sample_df.toArrow(), width)
        if count
        else np.zeros((1, width))
    )
    build_search = partial(
        _build_hash_search,
        coder=fit_binary_encoder(sample, num_tables, substring_bits),
        margin=margin,
    )
    return _search_tiles(
        vectors,
        queries,
        build_search,
        k,
        width,
        math.ceil(count / shard_rows),
        shard_rows,
    )


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 16_384
) -> DataFrame:
    """Find the exact `k` nearest neighbours by brute force, as ground truth for the `recall` of `nearest_neighbours`."""
    vectors, queries, width, count = _filter_valid_vectors(vectors, queries)
    return _search_tiles(
        vectors,
        queries,
        _build_brute_force_search,
        k,
        width,
        math.ceil(count / shard_rows),
        shard_rows,
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact` is empty."""
    hits = exact.join(
        approximate.selectExpr("query_id", "vec_id", "true AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(try_divide(count(hit), count(*)), 1D)").first()[0]


def _filter_valid_vectors(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame, int, int]:
    """Return the valid rows of both inputs, the embedding dimension, and the number of valid `vectors`."""
    # Spark sorts NaN above infinity.
    is_valid = """vec_id IS NOT NULL AND size(array_compact(embedding)) = size(embedding)
        AND array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
        AND (array_max(embedding) > 0 OR array_min(embedding) < 0)"""
    vectors, queries = (
        df.filter(is_valid).selectExpr("bigint(vec_id) AS vec_id", "embedding")
        for df in (vectors, queries)
    )
    width_counts = vectors.groupBy(F.size("embedding").alias("width")).count()
    width, count = width_counts.orderBy(F.desc("count"), "width").first() or (1, 0)
    return (
        vectors.filter(f"size(embedding) = {width}"),
        queries.filter(f"size(embedding) = {width}"),
        width,
        count,
    )


def _to_embedding_matrix(table: pa.Table, width: int) -> np.ndarray:
    return as_matrix(table["embedding"], width).astype(np.float64)


def _search_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    build_search: Callable[[np.ndarray, np.ndarray, int], SearchFn],
    k: int,
    width: int,
    num_shards: int,
    queries_per_block: int,
) -> DataFrame:
    num_shards = max(num_shards, 1)
    num_blocks = max(math.ceil(queries.count() / queries_per_block), 1)

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        """Deduplicate rows, hash each into one bucket, and replicate it for every bucket of the other input."""
        return df.distinct().selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id, embedding), {num_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = {"query_id": [], "vec_id": [], "score": []}
        if len(shard) and len(block):
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            # Duplicate ids can push other rows out of the top k, so over-fetch by the number of duplicates.
            fetch_k = k + len(ids) - len(np.unique(ids))
            search = build_search(ids, _to_embedding_matrix(shard, width), fetch_k)
            for query_id, query in zip(
                block["vec_id"].to_pylist(), _to_embedding_matrix(block, width)
            ):
                candidates, distances = search(query_id, query)
                top_indices = np.lexsort((candidates, distances))[:fetch_k]
                top_indices = top_indices[
                    np.sort(np.unique(candidates[top_indices], return_index=True)[1])[
                        :k
                    ]
                ]
                matches["query_id"] += [query_id] * len(top_indices)
                matches["vec_id"] += candidates[top_indices].tolist()
                matches["score"] += distances[top_indices].tolist()
        return pa.table(
            matches,
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ),
        )

    tiles = assign_tiles(vectors, "shard", num_shards, "block", num_blocks).groupBy(
        "shard", "block"
    )
    tiles = tiles.cogroup(
        assign_tiles(queries, "block", num_blocks, "shard", num_shards).groupBy(
            "shard", "block"
        )
    )
    matches = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score double"
    )
    pairs = matches.groupBy("query_id", "vec_id").agg(F.expr("min(score) AS score"))
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return pairs.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )
