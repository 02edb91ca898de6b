"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a low-dimensional latent vector, and each pair of terms in a text contributes the
dot product of their vectors. This captures interactions a linear model cannot, such as an insult and a group name
that are harmless separately but toxic together. Features are binary, so a long text doesn't dilute a few toxic words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from chaintally.llm.labelled import sample_labelled_texts
from chaintally.llm.optimizer import minimize
from chaintally.llm.presence import Presence
from chaintally.llm.texts import (
    Words,
    segments_to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    is_alphanumeric,
    map_texts,
    offsets_to_segment_ids,
)

# Word prefixes of these lengths are also used as terms, so the model generalizes across inflections.
STEM_BYTES = (4, 5, 7)
# Minimum gain in G statistic (against the label) of a pair over the sum of its two terms' statistics.
_MIN_PAIR_G_STATISTIC = 30.0
# L2 penalties (Gaussian priors) on weights and factors, applied to the summed loss.
_WEIGHT_PENALTY, _FACTOR_PENALTY = 0.01, 0.5
# Prior odds that a term is independent of the label.
_IRRELEVANT_TERM_ODDS = 30.0
# Convergence tolerance for each gradient component of the regularized, summed loss.
_TOLERANCE = 0.02
# Each round adds up to this many terms, or the model's term count if larger. Rounds repeat until no new term helps.
_MIN_TERMS_PER_ROUND = 256
_BLOCK_DOCS = 1024


@dataclass(frozen=True)
class FactorizationMachine:
    """`terms` holds sorted hashes. `parameters` has one row (weight, then factors) per term and a final bias row."""

    terms: np.ndarray
    parameters: np.ndarray

    @property
    def _paired(self) -> np.ndarray:
        return self.parameters[:-1, 1:].any(axis=1)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            self.log_odds(
                Presence.of(
                    _extract_term_hashes(_tokenize(texts), self.terms), self.terms
                )
            )[0]
        )

    def log_odds(
        self, presence: Presence | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds and summed factor vectors for each row of a binary document-term matrix."""
        weights = self.parameters[:-1, 0]
        factors = self.parameters[:-1, 1:]
        bias = self.parameters[-1, 0]
        sums = presence[:, self._paired] @ factors[self._paired]
        return (
            bias
            + presence @ (weights - (factors**2).sum(axis=1) / 2)
            + (sums**2).sum(axis=1) / 2,
            sums,
        )

    def loss(self, presence: Presence | np.ndarray, labels: np.ndarray) -> float:
        """Return the mean log loss."""
        return np.logaddexp(0, self.log_odds(presence)[0] * (1 - 2 * labels)).mean()

    def gradient(
        self, presence: Presence | np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the mean log loss gradient with respect to the bias, all weights and nonzero factor vectors."""
        log_odds, sums = self.log_odds(presence)
        residuals = (_sigmoid(log_odds) - labels) / len(labels)
        gradient = np.zeros_like(self.parameters)
        gradient[:-1, 0] = residuals @ presence
        if self._paired.any():
            gradient[np.flatnonzero(self._paired), 1:] = (
                (residuals * sums.T) @ presence[:, self._paired]
            ).T
        gradient[:-1, 1:] -= gradient[:-1, :1] * self.parameters[:-1, 1:]
        gradient[-1, 0] = residuals.sum()
        return gradient


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its `text` as a whole is toxic.

    Null and empty texts get the same score as texts with no known terms. Rows are scored independently, including
    duplicates and rows with a null `doc_id`. Other columns are ignored.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [model.probabilities(texts)],
        "score double",
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    num_factors: int = 8,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model on a sample of at most `max_examples`, where `labels` (doc_id, label) marks toxic texts with 1.

    Every term in the sample gets a weight, subject only to regularization. Factors are limited to terms in
    significant interactions, which are searched for across all terms: if every term had factors, the pairs among a
    long text's thousands of terms would overwhelm the few informative ones. The model stores only terms with a
    nonzero parameter. With no examples, it predicts a probability of 0.5.
    """
    terms, presence, targets = _collect_training_data(
        sample_labelled_texts(docs, labels, max_examples)
    )
    pa.default_memory_pool().release_unused()
    bias = np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    model = FactorizationMachine(terms[:0], np.array([[bias]]))
    if not 0 < targets.sum() < len(targets):
        return model
    rng = np.random.default_rng(seed)
    interaction_terms = terms[:0]
    while True:
        model, residuals = _fit_all_terms(model, terms, presence, targets)
        new_terms = np.setdiff1d(
            terms[
                _select_interaction_terms(
                    docs.sparkSession, presence, targets, residuals
                )
            ],
            interaction_terms,
        )
        if not len(new_terms):
            return model
        model = _with_terms(model, new_terms, num_factors)
        interaction_terms = np.union1d(interaction_terms, new_terms)
        model.parameters[np.searchsorted(model.terms, new_terms), 1:] = rng.normal(
            0, 0.02, (len(new_terms), num_factors)
        )


def _collect_training_data(
    sample: DataFrame,
) -> tuple[np.ndarray, Presence, np.ndarray]:
    """Collect the sample's sorted terms, sparse document-term matrix (4 bytes per entry) and labels."""
    examples = map_texts(
        sample,
        lambda texts: [_extract_term_hashes(_tokenize(texts))],
        "terms array<int>",
    )
    examples = examples.toArrow().sort_by("doc_id")
    terms = np.sort(np.asarray(pc.unique(pc.list_flatten(examples["terms"]))))
    pa.default_memory_pool().release_unused()
    return (
        terms,
        Presence.of(examples["terms"], terms),
        examples["label"].to_numpy().astype(np.float64),
    )


def _with_terms(
    model: FactorizationMachine, new_terms: np.ndarray, num_factors: int
) -> FactorizationMachine:
    """Return a copy of the model, zero-padded to include `new_terms` and `num_factors` factor columns."""
    terms = np.union1d(model.terms, new_terms)
    parameters = np.zeros((len(terms) + 1, num_factors + 1))
    parameters[
        np.append(np.searchsorted(terms, model.terms), -1), : model.parameters.shape[1]
    ] = model.parameters
    return FactorizationMachine(terms, parameters)


def _fit_all_terms(
    model: FactorizationMachine,
    terms: np.ndarray,
    presence: Presence,
    labels: np.ndarray,
) -> tuple[FactorizationMachine, np.ndarray]:
    """Fit until no additional term improves the model, and return it with its per-example residuals.

    A weight stays at 0 while its gradient magnitude is within its L1 penalty. Each round therefore optimizes only
    the active set, then rechecks all excluded terms (grafting; Perkins, Lacker and Theiler, 2003).
    """
    doc_freqs = np.ones(len(labels)) @ presence
    l1_penalties = _adaptive_l1_penalties(
        doc_freqs, _g_statistic(labels @ presence, doc_freqs, labels.sum(), len(labels))
    )
    candidates = None
    while True:
        is_active = np.zeros(len(terms), bool)
        is_active[np.searchsorted(terms, model.terms)] = True
        active_presence = presence[:, is_active]
        fitted = _minimize_loss(model, active_presence, labels, l1_penalties[is_active])
        residuals = _sigmoid(fitted.log_odds(active_presence)[0]) - labels
        converged = candidates is not None and np.array_equal(
            fitted.parameters, model.parameters
        )
        is_nonzero = fitted.parameters[:-1].any(axis=1)
        model = FactorizationMachine(
            fitted.terms[is_nonzero], fitted.parameters[np.append(is_nonzero, True)]
        )

        excess_gradient = np.abs(residuals @ presence) - l1_penalties
        candidates = np.flatnonzero(~is_active & (excess_gradient > 2 * _TOLERANCE))
        if converged or not len(candidates):
            return model, residuals
        candidates = candidates[
            np.argsort(
                -(excess_gradient[candidates] ** 2) / doc_freqs[candidates],
                kind="stable",
            )
        ]
        max_new_terms = max(_MIN_TERMS_PER_ROUND, len(model.terms))
        model = _with_terms(
            model, terms[candidates[:max_new_terms]], model.parameters.shape[1] - 1
        )


def _adaptive_l1_penalties(
    doc_freqs: np.ndarray, g_statistics: np.ndarray
) -> np.ndarray:
    """Compute per-weight L1 penalties that keep a long text's many irrelevant terms from adding up (Zou, 2006).

    A penalty grows with the square root of document frequency, as gradient noise does, and decays with the G statistic.
    """
    return np.sqrt(doc_freqs / (1 + g_statistics)) * _sigmoid(
        np.log(_IRRELEVANT_TERM_ODDS) - g_statistics / 2
    )


def _minimize_loss(
    model: FactorizationMachine,
    presence: Presence,
    labels: np.ndarray,
    weight_l1_penalties: np.ndarray,
) -> FactorizationMachine:
    l2_penalties, l1_penalties = np.zeros((2, *model.parameters.shape))
    l2_penalties[:-1, 0], l2_penalties[:-1, 1:], l1_penalties[:-1, 0] = (
        _WEIGHT_PENALTY,
        _FACTOR_PENALTY,
        weight_l1_penalties,
    )

    def build_model(flat_params: np.ndarray) -> FactorizationMachine:
        return FactorizationMachine(
            model.terms, flat_params.reshape(l2_penalties.shape)
        )

    def objective(flat_params: np.ndarray) -> tuple[float, np.ndarray]:
        trial_model = build_model(flat_params)
        l2_gradient = l2_penalties.ravel() * flat_params
        loss = trial_model.loss(presence, labels)
        gradient = trial_model.gradient(presence, labels).ravel()
        return (
            len(labels) * loss + l2_gradient @ flat_params / 2,
            len(labels) * gradient + l2_gradient,
        )

    return build_model(
        minimize(objective, model.parameters.ravel(), l1_penalties.ravel(), _TOLERANCE)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), is_alphanumeric)


def _extract_term_hashes(
    words: Words, vocabulary: np.ndarray | None = None
) -> pa.Array:
    """Return the distinct 32-bit hashes of each text's words and stems, restricted to `vocabulary` if given."""
    (unique_words, codes), text_ids = words.coded(), offsets_to_segment_ids(
        words.bounds
    )
    lengths = pc.binary_length(unique_words).to_numpy()
    keys = []
    for stem_length in (0, *STEM_BYTES):
        stems = (
            pc.binary_slice(unique_words, 0, stem_length)
            if stem_length
            else unique_words
        ).dictionary_encode()
        hashes = _hash_strings(stems.dictionary, seed=stem_length)[stems.indices]
        mask = (
            (lengths > stem_length)
            & (vocabulary is None or np.isin(hashes.view(np.int32), vocabulary))
        )[codes]
        keys.append(text_ids[mask] << 32 | hashes[codes[mask]])
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    offsets = lengths_to_offsets(np.bincount(keys >> 32, minlength=len(words.counts)))
    return pa.ListArray.from_arrays(offsets, keys.astype(np.int32))


def _hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    hashes = (
        xxhash.xxh32_intdigest(string, seed)
        for string in strings.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint32, len(strings))


def _g_statistic(
    toxic_counts: np.ndarray,
    doc_freqs: np.ndarray,
    total_toxic: float,
    total_docs: float,
) -> np.ndarray:
    """Compute the G statistic for the association between each feature's presence and the label (Dunning, 1993)."""

    def log_likelihood(successes, trials):
        success_term, failure_term, trial_term = (
            count * np.log(np.maximum(count, 1.0))
            for count in (successes, trials - successes, trials)
        )
        return success_term + failure_term - trial_term

    return 2 * (
        log_likelihood(toxic_counts, doc_freqs)
        + log_likelihood(total_toxic - toxic_counts, total_docs - doc_freqs)
        - log_likelihood(total_toxic, total_docs)
    )


def _select_interaction_terms(
    spark: SparkSession, presence: Presence, labels: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Return the column indices of term pairs that are much more predictive jointly and can reduce `residuals`.

    A pair's factors outweigh their penalty only if the summed residual of its texts exceeds it in magnitude. Those
    texts are a subset of either term's texts, so terms with too little residual can be pruned. All pairs of the
    remaining terms are counted, partitioned across tasks by their first term.
    """
    is_candidate = (
        np.maximum(
            residuals.clip(min=0) @ presence, (-residuals).clip(min=0) @ presence
        )
        > _FACTOR_PENALTY
    )
    broadcast_data = spark.sparkContext.broadcast(
        (presence[:, is_candidate], labels, residuals)
    )
    num_tasks = 2 * spark.sparkContext.defaultParallelism

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_id in batch["id"].to_pylist():
                yield pa.record_batch(
                    {
                        "place": _search_interactions(
                            *broadcast_data.value, slice(task_id, None, num_tasks)
                        )
                    }
                )

    try:
        selected = (
            spark.range(num_tasks, numPartitions=num_tasks)
            .mapInArrow(search_partition, "place bigint")
            .toArrow()
        )
    finally:
        broadcast_data.destroy()
    return np.flatnonzero(is_candidate)[np.unique(selected["place"].to_numpy())]


def _search_interactions(
    presence: Presence, labels: np.ndarray, residuals: np.ndarray, first_columns: slice
) -> np.ndarray:
    """Return the columns of significant pairs starting in `first_columns`. All rows must use the same term order."""
    totals = labels.sum(), len(labels)
    marginal_g = _g_statistic(
        labels @ presence, np.ones(len(labels)) @ presence, *totals
    )
    is_assigned, is_selected = np.zeros((2, presence.width), bool)
    is_assigned[first_columns] = True
    entries = np.flatnonzero(is_assigned[presence.columns])
    entries = entries[np.argsort(presence.columns[entries], kind="stable")]
    columns, starts = np.unique(presence.columns[entries], return_index=True)
    for column, positions in zip(columns, np.split(entries, starts[1:])):
        rows = np.searchsorted(presence.bounds, positions, side="right") - 1
        toxic_counts, clean_counts = (
            _count_cooccurrences(presence, positions[mask], rows[mask])
            for mask in labels[rows] == [[1], [0]]
        )
        candidates = np.flatnonzero(toxic_counts + clean_counts)
        g_gain = (
            _g_statistic(
                toxic_counts[candidates],
                toxic_counts[candidates] + clean_counts[candidates],
                *totals,
            )
            - marginal_g[candidates]
            - marginal_g[column]
        )
        candidates = candidates[g_gain >= _MIN_PAIR_G_STATISTIC]
        if len(candidates):
            candidates = candidates[
                np.abs(
                    _count_cooccurrences(presence, positions, rows, residuals)[
                        candidates
                    ]
                )
                > _FACTOR_PENALTY
            ]
            is_selected[candidates] = True
            is_selected[column] |= len(candidates) > 0
    return np.flatnonzero(is_selected)


def _count_cooccurrences(
    presence: Presence,
    positions: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Count how often each column follows one of the sorted `positions` in its row, with optional row `weights`."""
    counts = np.zeros(presence.width)
    for start in range(0, len(rows), _BLOCK_DOCS):
        block = slice(start, start + _BLOCK_DOCS)
        offsets = np.column_stack(
            [positions[block] + 1, presence.bounds[rows[block] + 1]]
        ).ravel()
        suffix_bytes, _ = to_bytes_and_offsets(
            segments_to_binary_array(presence.columns, offsets).take(
                np.arange(0, len(offsets), 2)
            )
        )
        entry_weights = (
            None
            if weights is None
            else np.repeat(weights[rows[block]], np.diff(offsets)[::2])
        )
        counts += np.bincount(
            suffix_bytes.view(presence.columns.dtype), entry_weights, presence.width
        )
    return counts
