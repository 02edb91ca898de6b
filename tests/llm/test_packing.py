"""Tests that packing preserves all tokens, splits documents only when needed, and matches a naive best fit."""

import random
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from chaintally.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    pack_sequences,
)
from chaintally.llm.subwords import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows

CAPACITY = 256


def test_segment_tree_best_fit_matches_linear_scan():
    rng, bin_loads = random.Random(1), []
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    for length, bin_index, offset in zip(lengths, *best_fit(lengths, 100)):
        assert offset == max(
            (load for load in bin_loads if load + length <= 100), default=0
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        assert bin_loads[bin_index] == offset
        bin_loads[bin_index] += length


@pytest.mark.parametrize("length", [0, 101])
def test_best_fit_rejects_empty_or_oversized_piece(length):
    with pytest.raises(ValueError):
        best_fit([length], 100)


def test_sequences_contain_every_piece_exactly_once(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    boundary_texts = [" a" * (CAPACITY - 1), " a" * CAPACITY]
    rows = with_edge_case_rows(
        [
            *boundary_texts,
            *(generate_text(rng, rng.randint(1, 120)) for _ in range(300)),
        ]
    )
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids), 0, -CAPACITY)[::-1]
        expected += [
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in enumerate(zip([0, *ends], ends))
        ]

    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, rows), "piece length ids"),
        capacity=CAPACITY,
    )
    packed_df = pack_sequences(
        with_conflicting_columns(pieces_df, "shard draw sequence_id offset"),
        CAPACITY,
        shard_pieces=400,
    )
    piece_by_position = {
        (row.sequence_id, row.offset): row for row in packed_df.collect()
    }
    actual = []
    sequences = assemble_sequences(packed_df).collect()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        sequence_pieces = [
            piece_by_position[sequence.sequence_id, offset]
            for offset in sequence.offsets
        ]
        assert [*sequence.offsets, len(ids)] == [
            0,
            *accumulate(row.length for row in sequence_pieces),
        ] and len(ids) <= CAPACITY
        actual += [
            (
                row.doc_id,
                row.piece,
                row.start,
                ids[row.offset : row.offset + row.length],
            )
            for row in sequence_pieces
        ]
    assert_same_rows(actual, expected)
    assert len(sequences) <= 1.02 * sum(len(row[3]) for row in expected) / CAPACITY


def test_duplicate_pieces_are_balanced_across_shards(spark):
    packed_df = pack_sequences(
        spark.range(3000).selectExpr("7L AS doc_id", "100L AS length"),
        CAPACITY,
        shard_pieces=500,
    )
    shard_counts = packed_df.groupBy(packed_df.sequence_id % 6).count().collect()
    assert (
        sum(size for _, size in shard_counts) == 3000
        and max(size for _, size in shard_counts) < 650
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_sequences(tokenize_and_split(documents(spark, [])))
        ).collect()
        == []
    )
