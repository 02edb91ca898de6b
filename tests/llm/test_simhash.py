"""Tests for SimHash fingerprints and connected components against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash

from chaintally.llm.simhash import find_near_duplicates, find_spanning_edges
from chaintally.sources.scratch import Scratch
from tests.llm.corpus import (
    documents,
    lower_ascii,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows


def fingerprint(text):
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def find_pairs_within_distance(fingerprints, max_distance):
    fingerprints = np.array(list(fingerprints))
    return fingerprints[
        np.argwhere(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= max_distance
        )
    ].tolist()


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def test_components_match_all_pairs_comparison(spark):
    rng, texts = random.Random(1), []
    for _ in range(12):
        words = generate_text(rng, 400).split(" ")
        texts += [" ".join(words), " \t".join(words).upper()]
        for _ in range(6):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    rows = with_edge_case_rows([*texts, "five words make a tie"])
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = connected_components(
        [value for _, value in fingerprints],
        find_pairs_within_distance({value for _, value in fingerprints}, 4),
    )
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_doc_ids = {components[value]: doc_id for doc_id, value in rows_with_id}
    assert len(set(components.values())) < len(components)

    actual_df = find_near_duplicates(
        with_conflicting_columns(
            documents(spark, rows), "fingerprint component component_id"
        )
    )
    assert_same_rows(
        actual_df,
        [
            (doc_id, value, min_doc_ids.get(components[value]))
            for doc_id, value in fingerprints
        ],
    )


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_spanning_edges_preserve_connectivity_and_sparsify_dense_clusters(
    spark, max_distance
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, num_bits, positions=range(64)):
        value = value % 2**64 ^ sum(1 << bit for bit in rng.sample(positions, num_bits))
        return value - (value >> 63 << 64)

    centres = [flip_random_bits(0, 32) for _ in range(200)]
    fingerprints = {
        flip_random_bits(centre, num_bits)
        for centre in centres
        for num_bits in (0, max_distance, max_distance + 1)
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(1, 4), range(52, 64))
        for _ in range(1500)
    }
    with Scratch(spark) as scratch:
        fingerprints_df = create_partitioned_df(
            spark, "fingerprint bigint", [(value,) for value in fingerprints]
        )
        edges = find_spanning_edges(
            fingerprints_df, max_distance, block_size=128, scratch=scratch
        ).collect()
    pairs = find_pairs_within_distance(fingerprints, max_distance)
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, pairs
    )
    assert max_distance < 4 or len(edges) < len(pairs) / 4


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
