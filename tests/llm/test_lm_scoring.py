"""Test attention model numerics and training, and check the unigram baseline against reference counts."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chaintally.llm import lm_scoring
from chaintally.llm.attention import AttentionModel, ModelConfig, HuffmanTree, Windows
from chaintally.llm.lm_scoring import TrainingSchedule, score_documents
from chaintally.llm.optimizer import Adam
from chaintally.llm.subwords import Encoder, SharedTokenizer
from chaintally.llm.texts import lengths_to_offsets
from chaintally.llm.word_index import WordIndex
from tests.llm.corpus import (
    lower_ascii,
    create_partitioned_df,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, held_out boolean"
MODEL_SHAPE = ModelConfig(width=6, window=5, stride=3)
VOCAB_SIZE = 300


@pytest.fixture
def model():
    """Return a model with random double-precision weights."""
    base_model = AttentionModel(
        MODEL_SHAPE, HuffmanTree(1 / np.arange(1, VOCAB_SIZE + 1)).edges, end=0
    )
    return AttentionModel(
        MODEL_SHAPE,
        base_model.edges,
        0,
        np.random.default_rng(0).normal(0, 0.5, len(base_model.parameters)),
    )


def last_log_probabilities(model, contexts, targets):
    padded = np.full((len(targets), MODEL_SHAPE.stride), model.padding)
    padded[:, -1] = targets
    return model.log_probabilities(
        Windows(np.array(contexts), padded, np.arange(len(targets)))
    )


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_next_token_probabilities_sum_to_one(model, precision):
    model = AttentionModel(
        MODEL_SHAPE, model.edges, model.end, model.parameters.astype(precision)
    )
    log_probs = last_log_probabilities(
        model, [[5, 9, 200, 3, 3]] * VOCAB_SIZE, np.arange(VOCAB_SIZE)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_windows_overlap_and_target_each_token_and_end_token_once(model):
    lengths = [0, 1, 2, 3, 11]
    leaves = np.arange(1, sum(lengths) + 1, dtype=np.uint16)
    offsets = lengths_to_offsets(lengths)
    windows = model.windows(leaves, offsets)
    for text_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
        targets = windows.targets[windows.text == text_index]
        assert targets[targets != model.padding].tolist() == [
            *leaves[start:end],
            model.end,
        ]
    assert windows.inputs[-4:-2].tolist() == [[0, 0, 0, 7, 8], [7, 8, 9, 10, 11]]


def test_prediction_depends_only_on_earlier_tokens(model):
    inputs = np.array([[1, 2, 3, 4, 5], [1, 2, 3, 77, 88], [99, 2, 3, 4, 5]])
    first_target = np.array([[4, model.padding, model.padding]] * 3)
    original, later_changed, earlier_changed = model.log_probabilities(
        Windows(inputs, first_target, np.arange(3))
    )
    assert original == pytest.approx(later_changed) and original != pytest.approx(
        earlier_changed
    )


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(1)
    windows = model.windows(
        rng.integers(0, VOCAB_SIZE, 38).astype(np.uint16), np.array([0, 13, 38])
    )
    for weight_index in range(len(model.weights)):
        direction = AttentionModel(
            MODEL_SHAPE, model.edges, 0, np.zeros_like(model.parameters)
        )
        direction.weights[weight_index][:] = rng.normal(
            size=direction.weights[weight_index].shape
        )
        model_plus, model_minus = (
            AttentionModel(
                MODEL_SHAPE,
                model.edges,
                0,
                model.parameters + step * direction.parameters,
            )
            for step in (1e-6, -1e-6)
        )
        slope = (
            (
                model_minus.log_probabilities(windows)
                - model_plus.log_probabilities(windows)
            ).sum()
            / 2e-6
            / 40
        )
        assert model.gradient(windows) @ direction.parameters == pytest.approx(
            slope, rel=1e-4
        )


def test_scoring_does_not_retain_activations_for_backward_pass():
    tree = HuffmanTree(np.ones(256))
    model = AttentionModel.untrained(ModelConfig(), tree, tree.leaf_of[0], seed=0)
    windows = model.windows(np.tile(tree.leaf_of, 100), np.array([0, 25_600]))
    tracemalloc.start()
    try:
        model.log_probabilities(windows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 750 * windows.targets.size


def test_attention_learns_dependency_on_earlier_token():
    # In each group of four tokens, the first determines the last and the middle two are random.
    rng = np.random.default_rng(2)
    first_tokens = rng.integers(0, 8, 3000)
    tree = HuffmanTree(np.ones(33))
    middle_tokens = rng.integers(0, 8, (3000, 2)) + [8, 16]
    leaves = tree.leaf_of[
        np.column_stack([first_tokens, middle_tokens, first_tokens + 24]).ravel()
    ]
    model = AttentionModel.untrained(ModelConfig(), tree, end=tree.leaf_of[32], seed=0)
    training, held_out = (
        model.windows(half, np.array([0, 6000])) for half in np.split(leaves, 2)
    )
    optimizer = Adam(model.parameters)
    for _ in range(150):
        optimizer.descend(model.gradient(training), 0.02)
    assert -model.log_probabilities(held_out).sum() / 6000 < 0.85 * math.log(8)


def compute_unigram_baseline(rows):
    tokenized_docs = [[*words_of(lower_ascii(text)), None] for _, text, _ in rows]
    counts = Counter(
        token
        for tokens, row in zip(tokenized_docs, rows)
        if row[2] is False
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens, (doc_id, _, held_out) in zip(tokenized_docs, rows):
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, held_out is not False, len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def test_baseline_matches_reference_and_held_out_text_outscores_shuffled_text(spark):
    rng = random.Random(3)
    slots = [
        ["The", "A"],
        ["old", "red", "shy"],
        ["cat", "dog", "owl"],
        ["sees", "likes"],
        ["us.", "them."],
    ]
    texts = [
        " ".join(rng.choice(slot) for slot in slots * 60) + f" rare{doc_id % 400}"
        for doc_id in range(600)
    ]
    texts += [" ".join(rng.sample(text.split(), 301)) for text in texts[580:]]
    rows = [
        (doc_id, text, doc_id and (580 <= doc_id < 620 or doc_id % 5 == 1))
        for doc_id, text in with_edge_case_rows(texts)
    ]
    rows = [
        (doc_id, text, None if held_out is None else bool(held_out))
        for doc_id, text, held_out in rows
    ]

    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, DOCUMENT_SCHEMA, rows),
        "score stage subwords word n row_id",
    )
    results = score_documents(
        docs_df,
        schedule=TrainingSchedule(first_words=60_000, growth=2),
        broadcast_words=50,
    ).collect()
    assert_same_rows([row[:6] for row in results], compute_unigram_baseline(rows))
    assert all(-math.inf < row.score < 0 for row in results)
    by_id = {row.doc_id: row for row in results}
    assert all(
        by_id[doc_id].score
        > 0.7 * max(by_id[doc_id].base_score, by_id[doc_id + 20].score)
        for doc_id in range(580, 600)
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing to learn from", True)]])
def test_scoring_handles_empty_training_set(spark, rows):
    results = score_documents(
        create_partitioned_df(spark, DOCUMENT_SCHEMA, rows)
    ).collect()
    assert [(*row[:5], round(row.base_score, 9)) for row in results] == list(
        compute_unigram_baseline(rows)
    )
    assert all(math.isfinite(row.score) for row in results)


@pytest.mark.parametrize("listed", [0, 1, 2000])
def test_word_index_distinguishes_words_by_bytes_and_length(listed):
    rng = random.Random(5)
    suffixes = [
        b"",
        b"\0",
        b"\0\0",
        b"\x0f",
        b"\x10",
        b"\x80",
        b"\xff",
        *(rng.randbytes(2) for _ in range(60)),
    ]
    words = sorted(
        {
            byte * length + suffix
            for byte in (b"\0", b"a", b"\xff")
            for length in range(20)
            for suffix in suffixes
        }
    )
    position_by_word = {
        word: position for position, word in enumerate(rng.sample(words, listed))
    }
    index = WordIndex(pa.array(list(position_by_word), pa.large_binary()))
    for query_words in (words, []):
        positions = index.places(pa.array(query_words, pa.large_binary()))
        assert positions.tolist() == [
            position_by_word.get(word, -1) for word in query_words
        ]


def test_broadcast_words_are_tokenized_once_and_do_not_change_scores(
    spark, monkeypatch
):
    tokenized_bytes = spark.sparkContext.accumulator(0)

    class CountingTokenizer(SharedTokenizer):
        def encoder(self):
            encoder = super().encoder()

            def count_and_tokenize(texts):
                tokenized_bytes.add(sum(map(len, texts.to_pylist())))
                return Encoder._tokenize(encoder, texts)

            encoder._tokenize = count_and_tokenize
            return encoder

    monkeypatch.setattr(lm_scoring, "SharedTokenizer", CountingTokenizer)
    rng = random.Random(6)
    words = [f"{'süß' * (number % 5)}word{number}" for number in range(100)]
    rows = [
        (doc_id, " ".join(rng.sample(words, len(words))), doc_id == 1)
        for doc_id in range(8)
    ]
    docs_df = create_partitioned_df(spark, DOCUMENT_SCHEMA, rows).repartition(
        4, "doc_id"
    )
    with_broadcast = sorted(score_documents(docs_df).collect())
    assert tokenized_bytes.value == sum(len(f" {word}".encode()) for word in words)
    without_broadcast = sorted(score_documents(docs_df, broadcast_words=0).collect())
    assert np.array(with_broadcast) == pytest.approx(np.array(without_broadcast))
