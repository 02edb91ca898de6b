"""A quality classifier with hierarchical empirical Bayes over hosts and paths.

A logistic model scores each text independently. Scores are then pooled per host and per path within the host, each
shrunk toward its parent level, and the pooled rate replaces the corpus-wide prior in the document's odds. Shrinkage
strength is estimated from the corpus: if sites don't differ, the score depends only on the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.hierarchy import sum_arrays, with_priors
from chaintally.llm.labelled import sample_labelled_texts
from chaintally.llm.texts import (
    Words,
    as_matrix,
    map_texts,
    matrix_to_list_array,
    offsets_to_segment_ids,
    sum_segments,
)
from chaintally.sources.scratch import Scratch, materialize

# Byte classes whose bigrams capture a text's structure. Lower-case letters and all non-ASCII bytes are class 0.
_BYTE_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\v\f\r",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_KINDS = len(_BYTE_KINDS) + 1
_KIND_OF_BYTE = np.array(
    [
        sum(
            class_id
            for class_id, members in enumerate(_BYTE_KINDS, 1)
            if byte in members
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_FEATURES = _KINDS**2 + 5
_L2_PENALTY = 0.02
# Keep probabilities away from 0 and 1 so the site prior can always affect the score.
_MAX_LOG_ODDS = 12.0
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e6


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on language-independent structural features of a text."""

    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality. Texts with no words get the minimum score."""
        words = Words.of(texts)
        return _sigmoid(
            np.where(words.counts > 0, _extract_features(words) @ self.weights, -np.inf)
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit the model on at most `max_examples` rows of `labels` (doc_id, label), with 1 as the positive class.

    With no training examples, the model predicts even odds.
    """
    sample = sample_labelled_texts(docs, labels, max_examples)
    examples = map_texts(
        sample,
        lambda texts: [matrix_to_list_array(_extract_features(Words.of(texts)))],
        "features array<double>",
    )
    examples = examples.toArrow().sort_by("doc_id")
    features = as_matrix(examples["features"], _NUM_FEATURES)
    targets = examples["label"].to_numpy()
    weights = np.zeros(_NUM_FEATURES)
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(_NUM_FEATURES)
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - _L2_PENALTY * weights
        )
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return QualityModel(weights)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def _extract_features(words: Words) -> np.ndarray:
    num_texts = len(words.counts)
    word_counts = np.maximum(words.counts, 1)
    byte_counts = np.diff(words.text_bounds)
    byte_classes = _KIND_OF_BYTE.take(words.data)
    # Every text ends with a space, so rolling puts one before each text's first byte.
    bigram_keys = np.repeat(np.arange(num_texts) * _KINDS**2, byte_counts) + (
        np.roll(byte_classes, 1) * _KINDS + byte_classes
    )
    bigram_freqs = (
        np.bincount(bigram_keys, minlength=num_texts * _KINDS**2).reshape(num_texts, -1)
        / byte_counts[:, None]
    )

    vocab, word_ids = words.coded()
    vocab_size = max(len(vocab), 1)
    term_keys, term_counts = np.unique(
        offsets_to_segment_ids(words.bounds) * vocab_size + word_ids, return_counts=True
    )
    text_indices = term_keys // vocab_size
    return np.column_stack(
        [
            np.sqrt(bigram_freqs),
            np.bincount(text_indices, minlength=num_texts) / word_counts,
            np.sqrt(
                np.bincount(
                    text_indices, term_counts * (term_counts - 1), minlength=num_texts
                )
            )
            / word_counts,
            np.log1p(
                sum_segments(words.ends - words.starts, words.bounds) / word_counts
            ),
            np.log10(word_counts) / 4,
            np.ones(num_texts),
        ]
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    ids: Sequence[str] = ("doc_id",),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `ids`, `host`, `path`, `text_score`, `host_prior`, `path_prior`, final `score` and `kept`.

    `docs` needs `text`, `host` and `path`. The host prior is estimated from the host's other paths, and the path
    prior from the host prior and the path's other documents. Null hosts, null paths and single-page sites fall back
    to the parent level's prior. Null and empty texts score near 0. `kept` is true if the score is at least
    `threshold`. Duplicate rows are each counted, null ids are passed through, and other columns are ignored.
    """

    def score_texts(texts: pa.Array) -> list[pa.Array]:
        return [matrix_to_list_array(model.probabilities(texts)[:, None])]

    path = F.when(F.col("host").isNotNull(), F.col("path")).alias("path")
    inputs = docs.select(F.struct(*ids).alias("ids"), "text", "host", path)
    with Scratch(docs.sparkSession) as scratch:
        text_scores = scratch.keep(
            map_texts(inputs, score_texts, "evidence array<double>")
        )
        site_stats = scratch.keep(
            text_scores.groupBy("host", "path").agg(
                F.count("*").alias("members"),
                sum_arrays("evidence", 1).alias("mass"),
                F.expr("sum(evidence[0] * evidence[0]) AS squares"),
            )
        )
        global_prior = site_stats.selectExpr(
            "coalesce((sum(mass[0]) + 1) / (sum(members) + 2), 0.5D)"
        ).first()[0]
        strengths = {
            "host": estimate_prior_strength(site_stats, [], "host"),
            "path": estimate_prior_strength(site_stats, ["host"], "path"),
        }
        scores_with_priors = with_priors(
            text_scores, site_stats, strengths, [global_prior]
        ).selectExpr(
            "ids.*",
            "host",
            "path",
            "evidence[0] AS text_score",
            "host_prior[0] AS host_prior",
            "path_prior[0] AS path_prior",
        )
        positive = F.col("text_score") * F.col("path_prior") / global_prior
        negative = (
            (1 - F.col("text_score")) * (1 - F.col("path_prior")) / (1 - global_prior)
        )
        scored = scores_with_priors.withColumn(
            "score", positive / (positive + negative)
        )
        return materialize(scored.withColumn("kept", F.col("score") >= threshold))


def estimate_prior_strength(
    site_stats: DataFrame, parent_levels: Sequence[str], level: str
) -> float:
    """Estimate the parent prior's pseudo-count as the ratio of within-group to between-group variance.

    Both components come from an unbalanced ANOVA, which is the method of moments for a beta prior. Returns
    `_MAX_STRENGTH` if the groups differ no more than expected by chance, or if there is too little data to tell.
    """
    sum_exprs = (
        "sum(double(members)) AS n",
        "sum(mass[0]) AS mass",
        "sum(squares) AS squares",
    )
    groups = (
        site_stats.filter(f"{level} IS NOT NULL")
        .groupBy(*parent_levels, level)
        .agg(*map(F.expr, sum_exprs))
    )
    anova_exprs = (
        "sum(squares - mass * mass / n) AS within",
        "sum(n - 1) AS within_freedom",
        "sum(mass * mass / n) - sum(mass) * sum(mass) / sum(n) AS among",
        "count(*) - 1 AS among_freedom",
        "sum(n) - sum(n * n) / sum(n) AS weight",
    )
    within_var = "try_divide(sum(within), sum(within_freedom))"
    within_var, between_var = (
        groups.groupBy(*parent_levels)
        .agg(*map(F.expr, anova_exprs))
        .selectExpr(
            within_var,
            f"try_divide(sum(among) - sum(among_freedom) * {within_var}, sum(weight))",
        )
        .first()
    )
    return (
        float(np.clip(within_var / between_var, _MIN_STRENGTH, _MAX_STRENGTH))
        if between_var and between_var > 1e-12
        else _MAX_STRENGTH
    )
