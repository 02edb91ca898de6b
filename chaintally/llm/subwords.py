"""Subword encoding with a pretrained tokenizer, cached so that each distinct word is tokenized only once."""

import base64
import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chaintally.llm.texts import (
    segments_to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    is_space,
)

# Per-worker cache limits: the number of words (about 50 bytes per entry) and the word length in bytes.
MAX_CACHED_WORDS = 1 << 20
MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 64
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": _TOKEN_IDS_TYPE})
# The GPT-2 family's pre-tokenization pattern, which rank files don't include. Whitespace runs are capped here
# because a run of a million characters would overflow the regex engine's stack.
_SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s{1,65536}(?!\S)|\s"
)


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a file in the TOKENIZER_DIR directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A `tokenizers` file or `tiktoken` rank file, broadcast so that executors don't need a local copy."""

    def __init__(
        self, spark: SparkSession, path: str, remembered_words: int = MAX_CACHED_WORDS
    ):
        definition = Path(path).read_text(encoding="utf-8")
        self.size = len(_load_tokenizer(definition).token_bytes)
        self._shared = spark.sparkContext.broadcast(
            {"arguments": (definition, remembered_words)}
        )

    def encoder(self) -> "Encoder":
        """Return this worker's encoder. It is stored on the broadcast value so that later tasks reuse its cache."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(*worker_state["arguments"])
        return worker_state["encoder"]


class Encoder:
    """Caching encoder that produces exactly the tokenizer's ids, without adding special tokens."""

    def __init__(self, definition: str, remembered_words: int = MAX_CACHED_WORDS):
        self._encode, self._token_bytes, self._by_word = _load_tokenizer(definition)
        self._limit = remembered_words
        self._memory: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text within them."""
        data, text_offsets = to_bytes_and_offsets(texts)
        split_mask = _word_end_mask(data) & self._by_word
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = segments_to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        cache = pa.Table.from_batches(self._memory, _CACHE_SCHEMA)
        match_indices = pc.index_in(cache["word"], value_set=distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        order = np.empty(len(distinct_words), np.int32)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(distinct_words)
        )

        uncached_words = distinct_words.take(miss_indices)
        new_entries = pa.record_batch(
            [uncached_words, self.encode_words(uncached_words)], _CACHE_SCHEMA
        )
        self._memory.append(
            new_entries.filter(
                pc.less_equal(pc.binary_length(uncached_words), MAX_CACHED_WORD_LENGTH)
            )
        )
        if len(cache) + len(new_entries) > self._limit:
            # Frequent words are cached early, so evict the newer half of the batches.
            del self._memory[len(self._memory) // 2 :]
        return pa.concat_arrays(
            [*cache["ids"].filter(match_indices.is_valid()).chunks, new_entries["ids"]]
        ).take(order)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids for each word, without reading or updating the cache."""
        if not self._by_word:
            return self._tokenize(words)
        # Call overhead exceeds the per-word cost, so tokenize words in batches and split the ids by byte length.
        data, offsets = to_bytes_and_offsets(words)
        merge_mask = _word_end_mask(data)[offsets]
        merge_mask[::_WORDS_PER_CALL] = False
        ids = self._tokenize(
            segments_to_binary_array(data, offsets[~merge_mask])
        ).values
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                np.array(self._encode(text.decode()), np.uint32)
                for text in texts.to_pylist()
            ),
            _TOKEN_IDS_TYPE,
        )


class _LoadedTokenizer(NamedTuple):
    encode: Callable[[str], list[int]]
    token_bytes: np.ndarray
    never_merges_words: bool


def _load_tokenizer(definition: str) -> _LoadedTokenizer:
    if definition.lstrip().startswith("{"):
        tokenizer = Tokenizer.from_str(definition)
        by_word = _never_merges_words(json.loads(definition))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }

        def encode(text: str) -> list[int]:
            return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    else:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, definition.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        encode = encoding.encode_ordinary
        lengths = {rank: len(token) for token, rank in ranks.items()}
        by_word = True
    return _LoadedTokenizer(
        encode,
        np.bincount(list(lengths), list(lengths.values())).astype(np.int64),
        by_word,
    )


def _never_merges_words(definition: dict) -> bool:
    """Return whether the tokenizer always splits where whitespace follows non-whitespace, ignoring earlier context."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] for token in definition["added_tokens"]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to len(data), true where whitespace follows a known non-whitespace character.

    In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    mask = np.zeros(len(data) + 1, bool)
    mask[3:-1] = (
        is_space(data[3:])
        & (data[2:-1] > 0x20)
        & (data[1:-2] != 0xC2)
        & (data[:-3] - 0xE1 > 0xE3 - 0xE1)
    )
    return mask
