"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. `tokenize_and_split` produces the tokenized pieces,
`pack_sequences` assigns them to sequences, and `assemble_sequences` concatenates the pieces of each sequence.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.subwords import SharedTokenizer, resolve_tokenizer_path
from chaintally.llm.texts import (
    segments_to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    chunk_batches,
)
from chaintally.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
# Use larger chunks than the default, because each chunk costs one pass over the encoder's cache.
_CHUNK_BYTES = 4 << 20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split into pieces of `capacity` tokens; the first may be shorter.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids` (encoded as
    little-endian unsigned 32-bit integers). Null or empty text produces only `eos_id`. Duplicate rows produce
    duplicate pieces, and a null `doc_id` is passed through. Other columns are ignored.
    """
    tokenizer = SharedTokenizer(
        docs.sparkSession, tokenizer_path or resolve_tokenizer_path("byte_bpe_50k.json")
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, size=_CHUNK_BYTES):
            token_ids, token_offsets = tokenizer.encoder().encode(chunk["text"])
            doc_lengths = np.diff(token_offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_indices = offsets_to_segment_ids(piece_offsets)
            row_indices = np.arange(len(doc_indices))
            end = (
                doc_lengths[doc_indices]
                - (piece_offsets[doc_indices + 1] - 1 - row_indices) * capacity
            )
            start = np.maximum(end - capacity, 0)
            ids_with_eos = np.insert(token_ids, token_offsets[1:], eos_id).astype(
                "<u4", copy=False
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": (row_indices - piece_offsets[doc_indices]).astype(
                        np.int32
                    ),
                    "start": start,
                    "length": end - start,
                    "ids": segments_to_binary_array(
                        ids_with_eos, lengths_to_offsets(end - start)
                    ).cast(pa.binary()),
                }
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(make_valid_utf8(text), '') AS text"
    )
    return texts.mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 32_768
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset`. Each `length` must be from 1 to `capacity`.

    Pieces are randomly partitioned into shards of about `shard_pieces`, and each shard is packed independently.
    A random shard has the same length distribution as the full dataset, so it packs nearly as tightly. Sharding
    uses a hash of the row's input position, which spreads out duplicate rows and also breaks ties in length. Only
    lengths are shuffled to the shards; other columns are joined back afterwards. Existing `sequence_id` and
    `offset` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        pieces.selectExpr(
            "length", "monotonically_increasing_id() AS row_id", "struct(*) AS piece"
        )
    )
    num_shards = max(1, math.ceil(indexed.count() / shard_pieces))
    sharded = indexed.selectExpr(
        "row_id",
        "length",
        "xxhash64(row_id) AS draw",
        f"pmod(draw, {num_shards}) AS shard",
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("draw", "ascending")])
        bin_ids, offsets = best_fit(shard["length"].to_numpy().tolist(), capacity)
        sequence_ids = np.array(bin_ids) * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row_id": shard["row_id"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "row_id bigint, sequence_id bigint, offset bigint"
    )
    # Use a shuffle hash join with the assignments as the build side to avoid sorting the token data.
    return indexed.join(assignments.hint("shuffle_hash"), "row_id").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, `ids`, and the `doc_ids` and `offsets` for attention masks."""
    sorted_parts = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.expr("sum(length) AS length"), sorted_parts)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the fullest bin that can hold it. Return the bin ids and offsets."""
    open_bins = _BinCapacityTree(capacity)
    bin_ids, offsets, num_bins = [], [], 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit a sequence of {capacity}"
            )
        bin_id, free_space = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets


class _BinCapacityTree:
    """Segment tree of bins indexed by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free_space = free_space if self._bins[free_space] else 0
        while node and self._most[node] != max_free_space:
            self._most[node] = max_free_space
            max_free_space = max(max_free_space, self._most[node ^ 1])
            node //= 2
