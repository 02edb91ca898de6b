"""Tests that cube sampling preserves totals and inclusion probabilities, and mixing meets hand-computed targets."""

import random

import numpy as np
import pytest

from chaintally.llm.mixing import (
    LANDING_DOCS,
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    round_oversized_docs,
    assign_round_robin_weights,
    count_document_words,
)
from tests.brute_force.tables import group_by
from tests.llm.corpus import (
    documents,
    create_partitioned_df,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(90)
    sizes = rng.choice([0, 5, 5, 5, 40, 700, 9000], 90).astype(float)
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(600)]
    )
    assert np.allclose(samples @ sizes, probabilities @ sizes) and np.allclose(
        samples.sum(axis=1), probabilities.sum()
    )
    assert (
        0 <= samples.min()
        and samples.max() <= 1
        and (samples % 1 > 0).sum(axis=1).max() <= LANDING_DOCS
    )
    assert np.abs(samples.mean(axis=0) - probabilities).max() < 0.08


def test_landing_phase_selects_closest_rounding():
    selection = run_landing_phase(
        np.array([1, 0.5, 0.5, 0.5, 0]), np.array([9.0, 10, 21, 30, 9])
    )
    assert selection.tolist() in ([1, 0, 0, 1, 0], [1, 1, 1, 0, 0])


@pytest.mark.parametrize("longest", [9000, 25_000])
@pytest.mark.parametrize("chance", [0.2, 0.5, 0.9])
def test_rounding_oversized_document_preserves_target_size(longest, chance):
    rng = np.random.default_rng(1)
    sizes = np.array(
        [longest, 3000, 2500, 2000, 1500, 1000, *rng.integers(50, 600, 60)], float
    )
    probabilities = round_oversized_docs(np.full(len(sizes), chance), sizes, rng)
    assert run_landing_phase(
        run_flight_phase(probabilities, sizes, rng), sizes
    ) @ sizes == pytest.approx(chance * sizes.sum(), rel=0.005)


def test_counts_words_for_every_row(spark):
    rows = with_edge_case_rows(["three short words"])
    sizes_df = count_document_words(
        with_conflicting_columns(documents(spark, rows), "source size")
    )
    assert_same_rows(
        sizes_df.drop("source"),
        [(doc_id, len(words_of(text))) for doc_id, text in rows],
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources_df = create_partitioned_df(
        spark,
        "source string",
        [(name,) for name in ("b", None, "a", "B", "😀", "￮", "a")],
    )
    expected = [("B", 5), ("a", 2), ("b", 1), ("￮", 5), ("😀", 2), (None, 1)]
    assert_same_rows(assign_round_robin_weights(sources_df, [5, 2, 1]), expected)


def test_mix_meets_capped_targets_and_does_not_depend_on_partitioning(spark):
    rng = random.Random(4)
    size_deltas = rng.choices(range(90), k=1500)
    hot_rows = [
        (doc_id, "hot", 100 + sign * delta)
        for doc_id, delta in enumerate(size_deltas)
        for sign in (1, -1)
    ]
    rows = [
        *hot_rows,
        *[(2000, "copies", 100)] * 900,
        *((doc_id, None, 50) for doc_id in range(100)),
    ]
    rows += [
        (None, "small", 1000),
        (2001, "small", None),
        (2002, "wordless", 0),
        (2003, "unwanted", 4000),
    ]
    source_weights = {"hot": 4, "copies": 1, None: 1, "small": 9, "wordless": 1}
    weights_df = create_partitioned_df(
        spark, "source string, weight int", source_weights.items()
    )
    # Two sources are capped at twice their size. The remaining 588,000 of the 600,000 words are split 4:1.
    targets = {
        "hot": 470_400,
        "copies": 117_600,
        None: 10_000,
        "small": 2000,
        "wordless": 0,
        "unwanted": 0,
    }

    sizes_df = with_conflicting_columns(
        create_partitioned_df(spark, DOCUMENT_SIZE_SCHEMA, rows),
        "target copies stratum draw block count",
    )
    mixed_rows = mix_sources(sizes_df, weights_df, volume=1.5, block_docs=200).collect()
    assert_same_rows(
        [row[:3] for row in mixed_rows],
        [(doc_id, source, size or 0) for doc_id, source, size in rows],
    )
    for source, source_rows in group_by(mixed_rows, lambda row: row.source).items():
        rate = targets[source] / max(source_rows[0].source_size, 1)
        assert source_rows[0].target == pytest.approx(targets[source]) and all(
            abs(row.copies - rate) < 1 for row in source_rows
        )
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            targets[source], abs=50
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=3
        )
    assert_same_rows(
        mix_sources(sizes_df.repartition(5), weights_df, volume=1.5, block_docs=200),
        mixed_rows,
    )


def test_excess_volume_is_capped_at_two_copies_per_document(spark):
    sizes_df = create_partitioned_df(
        spark, DOCUMENT_SIZE_SCHEMA, [(1, "a", 3), (2, "b", 4)]
    )
    assert [
        row.copies
        for row in mix_sources(
            sizes_df, assign_round_robin_weights(sizes_df, [5, 1]), volume=9
        ).collect()
    ] == [2, 2]


def test_empty_input_returns_empty_mix(spark):
    sizes_df = create_partitioned_df(spark, DOCUMENT_SIZE_SCHEMA, [])
    assert (
        mix_sources(sizes_df, assign_round_robin_weights(sizes_df, [1])).collect() == []
    )
