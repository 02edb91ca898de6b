"""Score documents with a causal self-attention subword model and a word unigram baseline.

Both models are trained on all training documents. The text is scanned twice: once to count words, and once to look
up those counts and store the subword ids that the attention model uses for training and inference.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.attention import AttentionModel, ModelConfig, HuffmanTree, Windows
from chaintally.llm.optimizer import Adam
from chaintally.llm.subwords import SharedTokenizer, resolve_tokenizer_path
from chaintally.llm.texts import (
    Words,
    segments_to_binary_array,
    to_bytes_and_offsets,
    map_texts,
    chunk_batches,
    sum_segments,
)
from chaintally.llm.word_index import WordIndex
from chaintally.operators.relational import skew_join
from chaintally.sources.scratch import Scratch, materialize

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.5
# Larger chunks contain more repeated words, which can be counted or looked up together.
_WORD_SLAB_BYTES = 6 << 20
_BATCH_TOKENS = 24_576
_FIRST_BATCH_TOKENS = 3072


@dataclass(frozen=True)
class TrainingSchedule:
    """Schedule for one training epoch, in stages that each grow the cumulative data by a factor of about `growth`.

    Within a stage, each task trains a model replica on its own partition, and the replicas are averaged (local SGD;
    Stich, 2019). Averaging requires a shared starting point, so the first stage is a single-task warm-up on about
    `first_words` words, regardless of corpus size, with one pass at each learning rate in `first_rates`. After
    that, the learning `rate` decays with each stage.
    """

    first_words: int = 400_000
    first_rates: tuple[float, ...] = (0.04, 0.02, 0.005)
    growth: int = 16
    rate: float = 0.02
    seed: int = 0

    def shares(self, words: int) -> list[float]:
        """Return the cumulative fraction of documents processed after each stage except the last."""
        stages = round(math.log(max(words / self.first_words, 1), self.growth))
        return [
            self.first_words * self.growth**stage / words for stage in range(stages)
        ]


@dataclass(frozen=True)
class SubwordModel:
    """Attention model weights and the mapping from subword ids to Huffman tree leaves.

    All ids unseen during training share one leaf and split its probability evenly.
    """

    shape: ModelConfig
    edges: np.ndarray
    end: int
    parameters: np.ndarray
    leaf_of: np.ndarray

    def network(self) -> AttentionModel:
        return AttentionModel(self.shape, self.edges, self.end, self.parameters.copy())

    def windows(self, network: AttentionModel, packed_ids: pa.Array) -> Windows:
        ids, offsets = _unpack_token_ids(packed_ids, len(self.leaf_of))
        return network.windows(self.leaf_of.take(ids), offsets)

    def log10_probabilities(self, packed_ids: pa.Array) -> np.ndarray:
        network = self.network()
        windows = self.windows(network, packed_ids)
        log_probs = [
            network.log_probabilities(batch)
            for batch in windows.batches(_BATCH_TOKENS // self.shape.stride)
        ]
        ids, offsets = _unpack_token_ids(packed_ids, len(self.leaf_of))
        shared_leaf_penalty = sum_segments(
            np.log(np.bincount(self.leaf_of)[self.leaf_of]).take(ids), offsets
        )
        return (
            np.bincount(windows.text, np.concatenate(log_probs)) - shared_leaf_penalty
        ) / math.log(10)


def score_documents(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    config: ModelConfig = ModelConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Train on the `text` of rows that are not `held_out`, then score all rows.

    Each text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The output has
    `doc_id`, `held_out`, `n_tokens` (words plus EOS), `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (smoothed unigram log10 probability), `n_subwords` and `score` (the attention model's log10
    probability of the subwords and EOS).

    Null or empty text yields only the EOS token, and a null `held_out` is treated as true. Duplicate rows are
    counted separately, null ids are preserved, and other columns are ignored. Up to `broadcast_words` of the most
    frequent words use a broadcast lookup and the rest use a join; this setting does not affect the result.
    """
    spark = docs_df.sparkSession
    docs_df = docs_df.selectExpr(
        "doc_id",
        "coalesce(held_out, true) AS held_out",
        "make_valid_utf8(text) AS text",
    )
    tokenizer = SharedTokenizer(
        spark, tokenizer_path or resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    with Scratch(spark) as scratch:
        train_df = docs_df.filter("NOT held_out")
        counts_df = scratch.keep(count_words(train_df))
        eos_count = train_df.count()
        # Safe to collect: N tokens produce fewer than sqrt(2N) distinct counts.
        count_histogram = dict(counts_df.groupBy("n").count().collect())
        num_tokens = eos_count + sum(
            n * num_words for n, num_words in count_histogram.items()
        )
        vocab_size = (eos_count > 0) + sum(count_histogram.values())
        threshold = _find_count_threshold(count_histogram, broadcast_words)

        stage_cutoffs = schedule.shares(num_tokens)
        uniform_expr = (
            f"(xxhash64({schedule.seed}, doc_id, subwords) / power(2, 64) + 0.5)"
        )
        stage_expr = " + ".join(
            ["0", *(f"int({uniform_expr} >= {cutoff!r}D)" for cutoff in stage_cutoffs)]
        )
        encoded_df = _encode(docs_df, counts_df.filter(f"n > {threshold}"), tokenizer)
        encoded_df = encoded_df.selectExpr(
            "*", f"IF(held_out, -1, {stage_expr}) AS stage"
        )
        # The ids are read only three times before being dropped, so compression isn't worth the overhead.
        encoded_df = scratch.keep(
            encoded_df,
            numbered=True,
            partition_by=["stage"],
            compression="uncompressed",
        )

        model = train(
            encoded_df, len(stage_cutoffs) + 1, tokenizer.size, config, schedule
        )
        subwords_df = encoded_df.drop("rare_words", "stage").withColumnRenamed(
            "subwords", "text"
        )
        scored_df = map_texts(
            subwords_df,
            lambda packed_ids: [model.log10_probabilities(packed_ids)],
            "score double",
        )
        log_counts = (
            f"common_logs + coalesce(rare_logs, 0) + log10({eos_count + SMOOTHING}D)"
        )
        return materialize(
            scored_df.join(
                _aggregate_rare_words(
                    encoded_df, counts_df.filter(f"n <= {threshold}")
                ),
                "row_id",
                "left",
            ).selectExpr(
                "doc_id",
                "held_out",
                "n_words + 1 AS n_tokens",
                f"n_words - coalesce(unknown, 0) + {int(eos_count > 0)} AS n_known",
                f"{num_tokens}L AS train_tokens",
                f"{log_counts} - (n_words + 1) * log10({num_tokens + SMOOTHING * (vocab_size + 1)}D) AS base_score",
                "score",
                "n_subwords",
            )
        )


def count_words(docs_df: DataFrame) -> DataFrame:
    """Return each distinct `word`, as ASCII-lowercased bytes, and its count `n` across all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                Words.of(pc.ascii_lower(chunk["text"].fill_null(""))).strings()
                for chunk in chunk_batches([batch])
            ]
            counts = pc.value_counts(pa.chunked_array(words, pa.large_binary()))
            yield pa.record_batch(
                {
                    "word": counts.field("values").cast(pa.binary()),
                    "n": counts.field("counts"),
                }
            )

    return (
        docs_df.select("text")
        .mapInArrow(count, "word binary, n bigint")
        .groupBy("word")
        .agg(F.expr("sum(n) AS n"))
    )


def _find_count_threshold(count_histogram: dict[int, int], max_words: int) -> int:
    """Return the lowest count threshold exceeded by at most `max_words` words."""
    for n in sorted(count_histogram, reverse=True):
        max_words -= count_histogram[n]
        if max_words < 0:
            return n
    return 0


def _encode(
    docs_df: DataFrame, common_df: DataFrame, tokenizer: SharedTokenizer
) -> DataFrame:
    """Encode each text as subword ids, the summed log counts of its words in `common_df`, and a list of the rest.

    Common words are tokenized once and broadcast, so a single lookup returns both their counts and their ids.
    """
    vocab_df = map_texts(
        common_df.selectExpr("*", "word AS text"),
        lambda words: [_encode_words(words, tokenizer)],
        "ids binary",
    )
    vocab = vocab_df.toArrow().sort_by([("n", "descending")])
    vocab_words, vocab_ids = (
        vocab[name].cast(pa.large_binary()).combine_chunks() for name in ("word", "ids")
    )
    # Append a sentinel at index -1 for words missing from the lookup.
    vocab_log_counts = np.append(np.log10(vocab["n"].to_numpy() + SMOOTHING), 0)
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (WordIndex(vocab_words), vocab_log_counts, vocab_ids)
    )

    def encode_texts(texts: pa.Array) -> list:
        index, common_log_counts, common_ids = vocab_broadcast.value
        words = Words.of(pc.ascii_lower(texts))
        strings = words.strings()
        vocab_indices = index.places(strings)
        log_count_sums = sum_segments(
            common_log_counts.take(vocab_indices), words.bounds
        )
        rare_indices = np.flatnonzero(vocab_indices < 0)
        rare_words = pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, words.bounds), strings.take(rare_indices)
        )

        rare_encoded = rare_words.values.dictionary_encode()
        vocab_indices[rare_indices] = len(common_ids) + rare_encoded.indices.to_numpy()
        ids = pa.concat_arrays(
            [common_ids, _encode_words(rare_encoded.dictionary, tokenizer)]
        ).take(vocab_indices)
        ids, word_offsets = _unpack_token_ids(ids, tokenizer.size)
        offsets = word_offsets[words.bounds]
        return [
            words.counts,
            log_count_sums,
            rare_words,
            np.diff(offsets),
            segments_to_binary_array(ids, offsets),
        ]

    schema = "n_words bigint, common_logs double, rare_words array<binary>, n_subwords bigint, subwords binary"
    return map_texts(docs_df, encode_texts, schema, _WORD_SLAB_BYTES)


def _encode_words(words: pa.Array, tokenizer: SharedTokenizer) -> pa.Array:
    """Tokenize each word with a leading space and pack its subword ids as binary."""
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    ids = tokenizer.encoder().encode_words(
        pc.binary_join_element_wise(empty, words, space)
    )
    return segments_to_binary_array(
        ids.values.to_numpy().astype(np.min_scalar_type(tokenizer.size)),
        ids.offsets.to_numpy(),
    )


def _unpack_token_ids(
    packed_ids: pa.Array, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(packed_ids)
    ids = data.view(np.min_scalar_type(vocab_size))
    return ids, offsets // ids.itemsize


def _aggregate_rare_words(encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    joined_df = skew_join(
        encoded_df.selectExpr("row_id", "explode(rare_words) AS word"),
        counts_df,
        ["word"],
        "left",
    )
    return joined_df.groupBy("row_id").agg(
        F.expr(f"sum(log10(coalesce(n, 0) + {SMOOTHING}D)) AS rare_logs"),
        F.expr("count_if(n IS NULL) AS unknown"),
    )


def train(
    df: DataFrame,
    stages: int,
    vocab_size: int,
    config: ModelConfig,
    schedule: TrainingSchedule,
) -> SubwordModel:
    """Train the attention model on the `subwords` of rows where 0 <= `stage` < `stages`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for chunk in chunk_batches(batches, "subwords"):
            counts[:-1] += np.bincount(
                _unpack_token_ids(chunk["subwords"], vocab_size)[0],
                minlength=vocab_size,
            )
            counts[-1] += len(chunk)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = (
        df.filter("stage >= 0")
        .select("subwords")
        .mapInArrow(count, "id bigint, n bigint")
    )
    totals = partial_counts_df.groupBy("id").agg(F.expr("sum(n) AS n")).toArrow()
    *counts, eos_count = np.bincount(
        totals["id"].to_numpy(), totals["n"].to_numpy(), vocab_size + 1
    )
    seen_ids = np.flatnonzero(counts)
    tree = HuffmanTree(
        np.array([SMOOTHING, eos_count + SMOOTHING, *np.take(counts, seen_ids)])
    )
    unseen_leaf, eos_leaf = tree.leaf_of[:2]
    id_to_leaf = np.full(vocab_size, unseen_leaf)
    id_to_leaf[seen_ids] = tree.leaf_of[2:]

    initial_network = AttentionModel.untrained(config, tree, eos_leaf, schedule.seed)
    model = SubwordModel(
        config, tree.edges, eos_leaf, initial_network.parameters, id_to_leaf
    )
    warmup_df = (
        df.filter("stage = 0")
        .select("subwords")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("subwords"))
    )
    for seed, learning_rate in enumerate(schedule.first_rates, schedule.seed):
        _train_stage(warmup_df, model, _FIRST_BATCH_TOKENS, learning_rate, seed)
    for stage in range(1, stages):
        stage_df = df.filter(f"stage = {stage}").select("subwords")
        batch_tokens = min(_FIRST_BATCH_TOKENS * 3**stage, _BATCH_TOKENS)
        _train_stage(
            stage_df, model, batch_tokens, schedule.rate / (stage + 1), schedule.seed
        )
    return model


def _train_stage(
    rows: DataFrame,
    model: SubwordModel,
    batch_tokens: int,
    learning_rate: float,
    seed: int,
) -> None:
    """Train a replica per partition and update `model` in place with their mean delta, weighted by window count."""
    width = model.shape.width

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.network()
        rng = np.random.default_rng(seed)
        num_windows = 0
        optimizer = Adam(network.parameters)
        for chunk in chunk_batches(batches, "subwords"):
            windows = model.windows(network, chunk["subwords"])
            for batch in windows.batches(
                batch_tokens // model.shape.stride, rng.permutation(len(windows.text))
            ):
                optimizer.descend(network.gradient(batch), learning_rate)
            num_windows += len(windows.text)
        deltas = np.resize(
            network.parameters - model.parameters,
            (-(-len(model.parameters) // width), width),
        )
        updated = np.flatnonzero(deltas.any(axis=1))
        yield pa.record_batch(
            [updated, np.full(len(updated), num_windows), *deltas[updated].T.copy()],
            ["row", "seen", *delta_cols],
        )

    delta_cols = [f"unit_{i}" for i in range(width)]
    deltas_df = rows.mapInArrow(
        train_partition,
        ", ".join(
            ["row bigint", "seen bigint", *(f"{col} float" for col in delta_cols)]
        ),
    )
    means = (
        deltas_df.groupBy("row")
        .agg(*(F.expr(f"sum(seen * {col}) / sum(seen) AS {col}") for col in delta_cols))
        .toArrow()
    )
    mean_deltas = np.zeros((-(-len(model.parameters) // width), width), np.float32)
    mean_deltas[means["row"].to_numpy()] = np.column_stack(
        [means[col].to_numpy() for col in delta_cols]
    )
    model.parameters[:] += mean_deltas.ravel()[: len(model.parameters)]
