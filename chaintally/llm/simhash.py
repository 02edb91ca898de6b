"""Near-duplicate detection with SimHash (Charikar, 2002), indexed by deletion-variant signatures.

If two fingerprints differ in at most d bits and are split into d // 2 + 1 segments, then some segment differs in at
most one bit. They therefore match on that segment once that bit is replaced by a wildcard. These segments are much
longer than the d + 1 segments that exact matching needs, so far fewer unrelated fingerprints collide.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.texts import (
    Words,
    lengths_to_offsets,
    is_visible,
    map_texts,
    offsets_to_segment_ids,
)
from chaintally.operators.graphs import connected_components
from chaintally.operators.relational import skew_join
from chaintally.sources.scratch import Scratch, materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
# Blocks with up to this many fingerprints are inlined in their signature rows and prefiltered in the join condition.
_FEW = 3


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 512,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and empty texts have
    fingerprint 0, which matches like any other. Duplicate rows are preserved. Rows with a null `doc_id` are matched
    but never supply the component id, so a component of only such rows has a null id. Other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.keep(compute_fingerprints(docs, shingle_words))
        distinct_fingerprints = scratch.keep(
            fingerprints.groupBy("fingerprint").agg(F.expr("min(doc_id) AS first_id"))
        )
        edges = find_spanning_edges(
            distinct_fingerprints.select("fingerprint"),
            max_distance,
            block_size,
            scratch,
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        assignments = scratch.keep(
            distinct_fingerprints.join(components, "fingerprint", "left").selectExpr(
                "fingerprint",
                "first_id",
                "coalesce(component, fingerprint) AS component",
            )
        )
        component_ids = assignments.groupBy("component").agg(
            F.expr("min(first_id) AS component_id")
        )
        doc_components = skew_join(
            fingerprints,
            skew_join(assignments, component_ids, ["component"]),
            ["fingerprint"],
        )
        return materialize(
            doc_components.select("doc_id", "fingerprint", "component_id")
        )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's `doc_id` and 64-bit `fingerprint`, the strict bitwise majority of its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces; every occurrence counts.
    A text with fewer words forms a single shingle.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        partial(_compute_simhash, width=shingle_words),
        "fingerprint bigint",
    )


def _compute_simhash(texts: pa.Array, width: int) -> list[np.ndarray]:
    hashes, offsets = _hash_shingles(Words.of(pc.ascii_lower(texts)), width)
    bin_offsets = offsets_to_segment_ids(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    # Normalize whitespace to one space after each word so that every shingle is a contiguous slice.
    buffer = words.data.copy()
    keep_mask = is_visible(words.data)
    buffer[words.ends], keep_mask[words.ends] = ord(" "), True
    normalized = buffer[keep_mask].tobytes()
    word_offsets = lengths_to_offsets(words.ends - words.starts + 1)

    shingle_offsets = lengths_to_offsets(
        np.maximum(words.counts - width + 1, words.counts > 0)
    )
    text_ids = offsets_to_segment_ids(shingle_offsets)
    first_word = np.arange(len(text_ids)) + (words.bounds - shingle_offsets)[text_ids]
    starts = word_offsets[first_word]
    ends = word_offsets[np.minimum(first_word + width, words.bounds[text_ids + 1])] - 1
    shingles = map(
        normalized.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(text_ids),
        ),
        shingle_offsets,
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints with the same connectivity as all pairs within `max_distance`.

    Fingerprints with the same value in a segment form a bucket (`cell`), split into blocks of about `block_size`.
    The join pairs blocks rather than fingerprints, and each block pair emits only a spanning forest of its edges.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"the distance must be from 0 to {FINGERPRINT_BITS - 1}: {max_distance}"
        )
    blocks = scratch.keep(
        _build_blocks(fingerprints, max_distance // 2 + 1, block_size, scratch),
        numbered=True,
    )
    members = blocks.select("row_id", "members")
    pairs = _find_candidate_block_pairs(blocks, max_distance)
    for side in ("low", "high"):
        pairs = skew_join(pairs, members.toDF(f"{side}_id", side), [f"{side}_id"])
    rebalanced = pairs.select("low", "high").hint("rebalance")
    return rebalanced.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a bigint, b bigint"
    )


def _build_blocks(
    fingerprints: DataFrame, num_segments: int, block_size: int, scratch: Scratch
) -> DataFrame:
    bucket_structs = ", ".join(
        f"struct({start} AS first_bit, {end - 1} AS last_bit, "
        f"shiftleft(shiftrightunsigned(shiftleft(fingerprint, {FINGERPRINT_BITS - end}), {FINGERPRINT_BITS - end + start}), {start}) AS cell)"
        for start, end in pairwise(
            FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
    )
    keys = ["first_bit", "last_bit", "cell"]
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"inline(array({bucket_structs}))"
    )
    hot_buckets = scratch.keep(
        bucketed.groupBy(*keys).count().filter(f"count > {block_size}")
    )
    block = F.expr(
        f"coalesce(pmod(xxhash64(fingerprint), ceil(count / {block_size})), 0) AS block"
    )
    return (
        skew_join(bucketed, hot_buckets, keys, "left")
        .groupBy(*keys, block)
        .agg(F.expr("collect_list(fingerprint) AS members"))
    )


def _find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return the unique pairs of blocks that share a single-wildcard variant of their segment.

    The low side has the variants whose wildcard masks a 0, and the high side those that mask a 1. Blocks in the same
    bucket share all their variants, so they join on a dedicated signature: a wildcard outside the segment.
    """

    def build_signatures(side: str, masked_bit: int) -> DataFrame:
        variants = blocks.selectExpr(
            "row_id",
            "cell",
            f"IF(size(members) <= {_FEW}, members, NULL) AS few",
            f"explode(array_append(sequence(first_bit, last_bit), {FINGERPRINT_BITS} + first_bit)) AS wildcard",
        )
        return variants.filter(
            f"IF(wildcard < {FINGERPRINT_BITS}, getbit(cell, wildcard) = {masked_bit}, true)"
        ).selectExpr(
            "wildcard",
            f"IF(wildcard < {FINGERPRINT_BITS}, cell & ~shiftleft(1L, wildcard), cell) AS variant",
            f"row_id AS {side}_id",
            f"few AS {side}",
        )

    low = build_signatures("low", 0).alias("l")
    high = build_signatures("high", 1).alias("h")
    has_match = f"exists(low, a -> exists(high, b -> bit_count(a ^ b) BETWEEN 1 AND {max_distance}))"
    join_condition = f"""l.wildcard = h.wildcard AND l.variant = h.variant AND (l.wildcard < {FINGERPRINT_BITS} OR low_id <= high_id)
        AND (low IS NULL OR high IS NULL OR {has_match})"""
    return low.join(high, F.expr(join_condition)).select("low_id", "high_id")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for low, high in zip(batch["low"], batch["high"]):
            low = low.values.to_numpy()
            high = high.values.to_numpy()
            rows, columns = np.nonzero(
                np.bitwise_count((low[:, None] ^ high).view(np.uint64)) <= max_distance
            )
            if len(rows):
                nodes = np.concatenate([low, high])
                forest = np.stack(
                    [
                        nodes,
                        nodes[
                            _find_component_roots(len(nodes), rows, columns + len(low))
                        ],
                    ]
                )
                forests.append(forest[:, forest[0] != forest[1]])
        yield pa.record_batch(
            list(np.hstack(forests).copy(order="C")), names=["a", "b"]
        )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given undirected edges (src, dst)."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
