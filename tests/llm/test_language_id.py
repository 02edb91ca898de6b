"""Language ID tests: the declared language, domain suffix and host only decide the result for ambiguous text."""

import random

import pytest

from chaintally.llm import language_id
from chaintally.llm.language_id import UNDETERMINED, fit_languages, predict_languages
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
    with_edge_case_rows,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, declared string, host string"
LABELLED_SCHEMA = "lang string, text string"
SHARED_WORD = "ma"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (language, generate_text(rng, 300, language))
        for language in SYLLABLES
        for _ in range(20)
    ]
    return fit_languages(
        create_partitioned_df(
            spark, LABELLED_SCHEMA, [*rows, (None, "unlabelled"), ("aa", None)]
        )
    )


def test_metadata_resolves_ambiguous_text_without_overriding_unambiguous_text(
    spark, model
):
    rng = random.Random(2)
    background = [
        (
            generate_text(rng, 40, language),
            language,
            f"{host}.example.{suffix}",
            language,
        )
        for language in ("aa", "bb")
        for host, suffix in ((language, "com"), ("www", language))
        for _ in range(100)
    ]
    cases = [
        (SHARED_WORD, declared, host, language)
        for language in ("aa", "bb")
        for declared, host in (
            (language.upper(), None),
            (None, f"{language}.example.com"),
            (None, f"new.{language}"),
        )
    ]
    cases += [(generate_text(rng, 40, "cc"), "aa", "aa.example.com", "cc")]
    cases += [("ενα κειμενο σε αγνωστη γλωσσα " * 9, "aa", None, UNDETERMINED)]
    cases += [
        (text, "aa", "aa.example.com", UNDETERMINED) for text in (None, "", "12 + 3 …")
    ]
    docs_df = create_partitioned_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, *row[:3]) for doc_id, row in enumerate(cases + background)],
    )

    predictions = sorted(predict_languages(docs_df, model).collect())
    assert [row.language for row in predictions] == [
        row[3] for row in cases + background
    ]
    assert len({row.text_language for row in predictions[:6]}) == 1
    assert all(
        row.kept == (row.language != UNDETERMINED) and 0.5 < row.confidence <= 1
        for row in predictions
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [(*row, None, None) for row in with_edge_case_rows(["kati rone"])]
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, DOCUMENT_SCHEMA, rows),
        "evidence ids suffix language kept",
    )
    predictions = predict_languages(docs_df, model).collect()
    assert sorted(map(repr, (row.doc_id for row in predictions))) == sorted(
        repr(row[0]) for row in rows
    )
    assert all(0 < row.confidence <= 1 and row.kept is not None for row in predictions)


def test_untrained_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    untrained_model = fit_languages(create_partitioned_df(spark, LABELLED_SCHEMA, []))
    [row] = predict_languages(
        create_partitioned_df(spark, DOCUMENT_SCHEMA, [(1, "ma", "aa", "a.b")]),
        untrained_model,
    ).collect()
    assert (row.language, row.kept) == (UNDETERMINED, False)
    assert (
        predict_languages(
            create_partitioned_df(spark, DOCUMENT_SCHEMA, []), model
        ).collect()
        == []
    )


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError):
        fit_languages(
            spark.range(language_id.MAX_LANGUAGES + 1).selectExpr(
                "string(id) AS lang", "'ma' AS text"
            )
        )
