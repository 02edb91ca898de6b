"""Tests for the quality classifier on held-out documents and for pooling its scores by host and path."""

import random
from types import SimpleNamespace

import numpy as np
import pytest

from chaintally.llm.hierarchy import with_priors
from chaintally.llm.quality_classifier import (
    fit_quality_model,
    estimate_prior_strength,
    score_quality,
)
from tests.llm.corpus import (
    documents,
    labels,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, host string, path string"


def test_rejects_held_out_low_quality_documents_and_scores_edge_cases(spark):
    rng = random.Random(1)
    corruptions = {
        0: lambda text: text.replace(" ", " | "),
        1: str.upper,
        2: lambda text: f"{text[:5]} " * 80,
    }
    rows = with_edge_case_rows(
        [
            corruptions.get(doc_id % 10, str)(generate_text(rng, rng.randint(20, 400)))
            for doc_id in range(600)
        ]
    )
    model = fit_quality_model(
        documents(spark, rows),
        labels(spark, [(doc_id, int(doc_id % 10 > 2)) for doc_id in range(300)]),
    )
    docs_df = create_partitioned_df(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, rng.choice(["a", "b", None]), rng.choice(["/", None])) for row in rows],
    )

    scored_rows = score_quality(
        with_conflicting_columns(docs_df, "evidence ids score kept host_prior"), model
    ).collect()
    kept_by_doc_id = {row.doc_id: row.kept for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        sum(kept_by_doc_id[doc_id] == (doc_id % 10 > 2) for doc_id in range(300, 600))
        >= 297
    )
    assert not any(
        kept_by_doc_id[doc_id] for doc_id, text in rows if not words_of(text)
    )


def test_ambiguous_text_follows_path_and_host_priors_with_shrinkage_for_sparse_sites(
    spark,
):
    # The stub model parses each text as its probability of being high quality.
    model = SimpleNamespace(probabilities=lambda texts: texts.cast("double").to_numpy())
    site_rates = {
        ("good", "/"): 0.95,
        ("spam", "/"): 0.05,
        ("mixed", "/news/"): 0.95,
        ("mixed", "/forum/"): 0.05,
    }
    rows = [
        (0, str(rate + noise), *site)
        for site, rate in site_rates.items()
        for noise in (-0.04, 0.04) * 40
    ]
    rows += [(0, "0.05", "sparse", "/")]
    rows += [
        (1, "0.5", *site)
        for site in (
            *site_rates,
            ("spam", "/new/"),
            ("sparse", "/"),
            ("unseen", "/"),
            (None, "/"),
        )
    ]
    scored_rows = (
        score_quality(create_partitioned_df(spark, DOCUMENT_SCHEMA, rows), model)
        .filter("doc_id = 1")
        .collect()
    )
    scores = {(row.host, row.path): row.score for row in scored_rows}
    assert min(scores["good", "/"], scores["mixed", "/news/"]) > 0.9
    assert (
        max(scores["spam", "/"], scores["spam", "/new/"], scores["mixed", "/forum/"])
        < 0.1
    )
    assert 0.3 < scores["sparse", "/"] < 0.45
    assert scores["unseen", "/"] == pytest.approx(0.5) == scores[None, None]


def test_priors_exclude_current_row_and_its_subgroup(spark):
    site_schema = "host string, path string"
    evidence_df = create_partitioned_df(
        spark,
        f"{site_schema}, evidence array<double>",
        [("h", "x", [1.0]), ("h", "x", [0.0]), ("h", "y", [1.0])],
    )
    groups_df = create_partitioned_df(
        spark,
        f"{site_schema}, members bigint, mass array<double>",
        [("h", "x", 2, [1.0]), ("h", "y", 1, [1.0])],
    )
    priors_df = with_priors(evidence_df, groups_df, {"host": 3, "path": 1}, [0.2])
    actual_df = priors_df.selectExpr("concat(path, evidence[0])", "path_prior[0]")
    assert_same_rows(actual_df, [("x1.0", 0.2), ("x0.0", 0.7), ("y1.0", 0.32)])


def test_method_of_moments_recovers_beta_prior_strength(spark):
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 60, 2000)
    positive_counts = rng.binomial(sizes, rng.beta(7, 3, 2000)).astype(float).tolist()
    rows = [
        (str(host), size, [count], count)
        for host, (size, count) in enumerate(zip(sizes.tolist(), positive_counts))
    ]
    sites_df = create_partitioned_df(
        spark, "host string, members bigint, mass array<double>, squares double", rows
    )
    assert estimate_prior_strength(sites_df, [], "host") == pytest.approx(10, rel=0.15)


def test_empty_input_returns_no_scores(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert (
        score_quality(
            create_partitioned_df(spark, DOCUMENT_SCHEMA, []), model
        ).collect()
        == []
    )
