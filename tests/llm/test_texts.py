"""Tests that vectorized word and subword tokenization match the reference implementations on arbitrary text."""

from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chaintally.llm.subwords import Encoder, resolve_tokenizer_path
from chaintally.llm.texts import Words, is_alphanumeric, chunk_batches
from tests.llm.corpus import words_of

FRAGMENTS = [
    *"ab1'. \t\n\r\x0b\x1c\x85\xa0é   　測😀",
    "'s",
    "  ",
    "word",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    strings = [word.decode() for word in words.strings().to_pylist()]
    assert [strings[start:end] for start, end in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )


def test_alphanumeric_words_are_split_on_punctuation_and_symbols():
    words = Words.of(pa.array(["“Señor”—©2020\xa0x_y"]), is_alphanumeric)
    assert words.strings().cast(pa.string()).to_pylist() == ["Señor", "2020", "x", "y"]


def test_chunk_batches_emits_each_row_once_without_splitting_it():
    batch = pa.record_batch(
        {"text": ["aaa", None, "b" * 50, "", "ccc", "ddd", "eee", "f"]}
    )
    chunks = [
        chunk["text"].to_pylist() for chunk in chunk_batches([batch, batch[:0]], size=8)
    ]
    assert chunks == [["aaa", None, "b" * 50], ["", "ccc"], ["ddd", "eee", "f"]]


@pytest.fixture(
    scope="module",
    params=["byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "word_bpe_49k.json"],
)
def tokenizer_and_encoder(request):
    path = Path(resolve_tokenizer_path(request.param))
    tokenizer = Tokenizer.from_file(str(path.with_suffix(".json")))
    # A tiktoken rank file defines no special tokens.
    tokenizer.encode_special_tokens = path.suffix == ".tiktoken"
    return tokenizer, Encoder(path.read_text(), remembered_words=20)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_encoder_matches_tokenizer_regardless_of_cache_state(
    tokenizer_and_encoder, texts
):
    tokenizer, encoder = tokenizer_and_encoder
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
