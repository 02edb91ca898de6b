"""Bayesian language identification from a page's text, declared language and site.

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | suffix, domain, host)

The first factor is a byte trigram model trained on labelled texts. The other two are estimated from the input
corpus by aggregating the text model's probabilities per declared language and per site. As a result, unreliable
declarations, such as a template's default, get little weight, and short, ambiguous texts follow the site prior.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.hierarchy import sum_arrays, with_priors
from chaintally.llm.texts import (
    to_bytes_and_offsets,
    is_letter,
    map_texts,
    matrix_to_list_array,
    chunk_batches,
    sum_segments,
)
from chaintally.operators.relational import skew_join
from chaintally.sources.scratch import Scratch, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Fraction of a text assumed to be names, code or other languages, distributed uniformly over all trigrams.
_NOISE = 0.05
# Each byte is in three trigrams, so their joint likelihood counts it three times.
_OVERLAP = 3
# Pseudo-count (in rows) given to the parent prior at each level of the hostname.
_SITE_STRENGTHS = {"suffix": 20.0, "domain": 5.0, "host": 5.0}
# Prior on declared languages: its pseudo-count (in rows) and the assumed accuracy of a declaration.
_DECLARATION_STRENGTH = 20.0
_DECLARATION_TRUST = 0.8


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios per language and trigram bucket, relative to a uniform distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return text-by-language log-likelihoods (plus a final 0 column for unknown) and per-text trigram counts."""
        buckets, offsets = _trigrams(texts)
        scores = [
            sum_segments(ratios.take(buckets), offsets) for ratios in self.log_ratios
        ]
        return np.column_stack([*scores, np.zeros(len(texts))]) / _OVERLAP, np.diff(
            offsets
        )


def fit_languages(docs_df: DataFrame) -> LanguageModel:
    """Fit a trigram model on each `text` with a known `lang`. Raise ValueError above `MAX_LANGUAGES` languages."""
    train_df = docs_df.filter(f"lang != '{UNDETERMINED}'").select("lang", "text")
    languages = sorted(
        row.lang
        for row in train_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _BUCKETS), np.int64)
        for chunk in chunk_batches(batches):
            for language in chunk["lang"].unique():
                buckets, _ = _trigrams(
                    chunk["text"].filter(pc.equal(chunk["lang"], language)).drop_null()
                )
                counts[languages.index(language.as_py())] += np.bincount(
                    buckets, minlength=_BUCKETS
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    cells = (
        train_df.mapInArrow(count, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS), np.float32)
    counts.ravel()[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        tuple(languages), np.log((1 - _NOISE) * _BUCKETS * frequencies + _NOISE)
    )


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the within-word trigram centred on each letter byte, and per-text offsets."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, text_offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(empty, pc.ascii_lower(texts), empty, space)
    )
    letter_mask = is_letter(data)
    codes = (data * letter_mask).astype(np.uint32)
    # Fibonacci hashing: multiply by 2^32 / golden ratio and keep the top bits.
    buckets = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _BUCKET_BITS)
    centres = np.flatnonzero(letter_mask[1:-1])
    return buckets[centres].astype(np.intp), np.searchsorted(centres, text_offsets)


def predict_languages(
    df: DataFrame,
    model: LanguageModel,
    ids: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return each row's `ids`, predicted `language`, `confidence`, text-only prediction `text_language` and `kept`.

    `df` has `text`, a `declared` language and a `host`; the last two are ignored when null. The language is
    `UNDETERMINED` if the text is null, has no letters, or resembles no known language. `kept` is true if a language
    is identified with at least `min_confidence`. Ties go to the first language in code point order. Duplicate rows
    are counted separately, null ids are preserved, and other columns are ignored.
    """
    classes = [*model.languages, UNDETERMINED]
    with Scratch(df.sparkSession) as scratch:
        evidence_df = scratch.keep(_compute_text_likelihoods(df, model, ids))
        agg_exprs = F.count("*").alias("members"), sum_arrays(
            "evidence", len(classes)
        ).alias("mass")
        sites_df, declarations_df = scratch.keep_all(
            evidence_df.groupBy(*_SITE_STRENGTHS).agg(*agg_exprs),
            evidence_df.groupBy("declared").agg(*agg_exprs),
        )
        masses = [
            1 + (mass or 0)
            for mass in declarations_df.select(
                sum_arrays("mass", len(classes))
            ).first()[0]
        ]
        prior = [mass / sum(masses) for mass in masses]

        joined_df = with_priors(evidence_df, sites_df, _SITE_STRENGTHS, prior)
        joined_df = skew_join(
            joined_df,
            _compute_declaration_ratios(declarations_df, classes, prior),
            ["declared"],
            "left",
        )
        joint_expr = "transform(evidence, (p, i) -> p * host_prior[i] * coalesce(declared_ratio[i], 1)) AS joint"
        argmax_expr = (
            "element_at(classes, int(array_position({0}, array_max({0}))))".format
        )
        scored_df = joined_df.select(
            "ids", "evidence", F.expr(joint_expr), F.lit(classes).alias("classes")
        ).selectExpr(
            "ids.*",
            f"{argmax_expr('joint')} AS language",
            "array_max(joint) / aggregate(joint, 0D, (total, p) -> total + p) AS confidence",
            f"{argmax_expr('evidence')} AS text_language",
        )
        is_identified = (F.col("language") != UNDETERMINED) & (
            F.col("confidence") >= min_confidence
        )
        return materialize(scored_df.withColumn("kept", is_identified))


def _compute_text_likelihoods(
    df: DataFrame, model: LanguageModel, ids: Sequence[str]
) -> DataFrame:
    """Return each row's hostname levels and its `evidence`, the text likelihoods normalized to sum to 1."""
    model_broadcast = df.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_ratios)
    )

    def score_texts(texts: pa.Array) -> list[pa.Array]:
        log_likelihoods, trigram_counts = LanguageModel(
            *model_broadcast.value
        ).log_likelihoods(texts)
        log_likelihoods[trigram_counts == 0, :-1] = -np.inf
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        return [
            matrix_to_list_array(likelihoods / likelihoods.sum(axis=1, keepdims=True))
        ]

    host = F.lower("host")
    input_df = df.select(
        F.struct(*ids).alias("ids"),
        "text",
        F.lower("declared").alias("declared"),
        host.alias("host"),
    )
    return map_texts(input_df, score_texts, "evidence array<double>").selectExpr(
        "*",
        "IF(host LIKE '%.%', substring_index(host, '.', -1), NULL) AS suffix",
        "substring_index(host, '.', -2) AS domain",
    )


def _compute_declaration_ratios(
    declarations_df: DataFrame, classes: list[str], global_prior: list[float]
) -> DataFrame:
    """Estimate P(declared | language) up to a constant, as P(language | declared) / P(language)."""
    accuracy = f"IF(array_contains(classes, declared), {_DECLARATION_TRUST}D, 0)"
    expected = f"IF(classes[i] = declared, {accuracy}, 0) + (1 - {accuracy}) * share"
    ratio = f"(mass[i] + {_DECLARATION_STRENGTH}D * ({expected})) / (members + {_DECLARATION_STRENGTH}D) / share"
    with_prior_df = declarations_df.withColumns(
        {"classes": F.lit(classes), "overall": F.lit(global_prior)}
    )
    return with_prior_df.selectExpr(
        "declared", f"transform(overall, (share, i) -> {ratio}) AS declared_ratio"
    )
