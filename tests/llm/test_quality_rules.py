"""Tests that text statistics match reference counts and decision lists recover the rules behind their labels."""

import random
from collections import Counter

from chaintally.llm.quality_rules import (
    DecisionList,
    apply_quality_rules,
    filter_by_quality,
    learn_decision_list,
    learn_quality_rules,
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
from tests.support import assert_same_rows, get_query_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_counts_without_python_udfs_or_shuffle(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "A ", "é\n", "\n"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    half_repeated_text = " ".join(["same"] * 30 + [f"w{i}" for i in range(30)])
    rows = with_edge_case_rows(
        [*repetitive_texts, half_repeated_text, "a a a", "a a a a", "ab c d a bc d"]
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), "words keys n_words rule kept"
    )
    expected = [(doc_id, *counts(text)) for doc_id, text in rows]
    assert_same_rows(
        apply_quality_rules(docs_df, DecisionList()).select("doc_id", *COUNT_COLUMNS),
        expected,
    )

    plan = get_query_plan(
        filter_by_quality(
            spark.range(9).selectExpr("string(id) AS text"),
            DecisionList((("word_length > 9",),)),
        )
    )
    assert (
        not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
        and plan.count("array_remove(split(") == 1
    )


def test_sequential_covering_learns_conjunction_and_second_rule_and_prunes_noise(spark):
    rng = random.Random(2)
    features = [(rng.random(), rng.random(), rng.random()) for _ in range(4000)]
    true_labels = [a > 0.6 and b < 0.5 or c < 0.1 for a, b, c in features]
    noisy_labels = [is_bad != (rng.random() < 0.03) for is_bad in true_labels]
    rows = [
        (*features[i], true_labels[i], noisy_labels[i], i % 3 > 0) for i in range(4000)
    ]
    schema = "a double, b double, c double, truth boolean, bad boolean, grows boolean"
    decision_list = learn_decision_list(
        create_partitioned_df(spark, schema, rows[:3000]), ["a", "b", "c"]
    )
    held_out_df = create_partitioned_df(spark, schema, rows[3000:])
    assert (
        held_out_df.filter(
            decision_list.first_match().isNotNull() == held_out_df.truth
        ).count()
        >= 970
    )
    assert {condition[:3] for condition in decision_list.rules[0][:2]} == {
        "a >",
        "b <",
    } and len(decision_list.rules) <= 5


def test_learned_rules_reject_unseen_low_quality_documents_and_preserve_columns(spark):
    rng = random.Random(3)
    corruptions = {0: lambda text: text.replace(" ", " ### "), 1: str.upper}
    rows = [
        (doc_id, corruptions.get(doc_id % 8, str)(generate_text(rng, 150)))
        for doc_id in range(400)
    ]
    label_rows = [(doc_id, int(doc_id % 8 > 1)) for doc_id in range(200)]
    docs_df = documents(spark, rows)
    rules = learn_quality_rules(
        docs_df,
        labels(
            spark,
            [*label_rows, *label_rows[:9], (None, 1), (300, None), (302, 0), (302, 1)],
        ),
    )
    filtered_df = filter_by_quality(
        with_conflicting_columns(docs_df, "kept doc"), rules
    )
    assert_same_rows(
        filtered_df, [(*row, "clash", "clash") for row in rows if row[0] % 8 > 1]
    )


def test_empty_input_returns_no_rules_and_no_rows(spark):
    docs_df = documents(spark, [])
    assert learn_quality_rules(docs_df, labels(spark, [])) == DecisionList()
    assert apply_quality_rules(docs_df, DecisionList()).collect() == []
