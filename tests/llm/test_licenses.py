"""Test license scanning on synthetic texts, and check winnowing and alignment against reference implementations."""

import random
import re

import numpy as np
import pytest

from chaintally.llm.license_templates import LicenseTemplate, standard_templates
from chaintally.llm.licenses import align, scan_licenses, winnow
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

LICENSE_TEXTS = [
    (template.license, template.text.replace("[", "").replace("]", ""))
    for template in standard_templates()
]


def matches(spark, texts, **options):
    """Return a list of (license, coverage, matched substring) tuples for each text."""
    results = sorted(
        scan_licenses(documents(spark, enumerate(texts)), **options).collect()
    )
    return [
        [
            (match.license, match.coverage, text[match.start : match.end])
            for match in row.matches
        ]
        for row, text in zip(results, texts)
    ]


def test_winnowing_selects_minimum_hash_per_window():
    hashes = np.random.default_rng(0).integers(0, 30, 500)
    expected = {
        min(range(start, start + 4), key=lambda index: (hashes[index], -index))
        for start in range(497)
    }
    assert winnow(hashes, 4).tolist() == sorted(expected) and len(expected) < 250


def test_wide_band_alignment_matches_full_matrix_score():
    rng = random.Random(1)
    for _ in range(200):
        template, text = rng.choices(range(4), k=12), rng.choices(range(4), k=15)
        scores = np.zeros((13, 16), int)
        for row, column in np.ndindex(12, 15):
            diagonal_score = scores[row, column] + (
                2 if template[row] == text[column] else -1
            )
            scores[row + 1, column + 1] = max(
                0,
                diagonal_score,
                scores[row, column + 1] - 1,
                scores[row + 1, column] - 1,
            )
        score, alignment = align(template, text, diagonal=2, band=15)
        assert score == scores.max() and all(
            template[i] == text[j] for i, j in alignment.items()
        )


def test_detects_every_template_with_correct_license_and_span(spark):
    rng = random.Random(2)
    texts = [
        f"😀 {generate_text(rng, 30, 'cc')}\n{license_text}\n{generate_text(rng, 30)}"
        for _, license_text in LICENSE_TEXTS
    ]
    assert matches(spark, texts) == [
        [(license_id, 1.0, license_text.rstrip("./"))]
        for license_id, license_text in LICENSE_TEXTS
    ]


def test_edits_reduce_coverage_and_changed_license_name_does_not_match(spark):
    mit_text = next(
        license_text
        for license_id, license_text in LICENSE_TEXTS
        if license_id == "MIT"
    )
    edited = mit_text.replace("THE AUTHORS OR COPYRIGHT", "ACME").replace(
        "merge, ", "merge, bend, fold, "
    )
    edited = edited.replace("\n", "\n * ")
    negatives = [
        "Released under the Zed License",
        "Licensed under CC BY-XY 4.0",
        "all the rights reserved",
        mit_text[:100],
    ]
    repeated = "All rights reserved. ALL  RIGHTS\nRESERVED"
    [(license_id, coverage, span)], repeated_matches, *unmatched = matches(
        spark, [edited, repeated, *negatives]
    )
    assert (license_id, span) == ("MIT", edited[:-1]) and 0.95 < coverage < 1
    assert [span for *_, span in repeated_matches] == [
        "All rights reserved",
        "ALL  RIGHTS\nRESERVED",
    ]
    assert unmatched == [[]] * len(negatives)


def test_grant_without_disclaimer_matches_with_lower_coverage(spark):
    disclaimers = {
        "MIT": ". THE SOFTWARE IS",
        "GPL-3.0": ". This program is distributed",
        "BSD-2-Clause": ". THIS SOFTWARE IS",
        "BSD-3-Clause": ". THIS SOFTWARE IS",
    }
    full_texts = dict(reversed(LICENSE_TEXTS))
    grants = [
        (license_id, full_texts[license_id].partition(marker)[0])
        for license_id, marker in disclaimers.items()
    ]
    grants.append(("MIT", full_texts["MIT"][:400].rpartition(" ")[0].rstrip(",")))
    actual = matches(
        spark,
        [f"{generate_text(random.Random(4), 30)} {grant}." for _, grant in grants],
    )
    assert actual == [
        [
            (
                license_id,
                len(re.findall(r"\w+", grant))
                / len(re.findall(r"\w+", full_texts[license_id])),
                grant,
            )
        ]
        for license_id, grant in grants
    ]


def test_custom_template_matches_at_end_of_long_text_and_short_template_is_rejected(
    spark,
):
    text = (
        generate_text(random.Random(3), 50_000) + " Alle Rechte für immer vorbehalten"
    )
    custom_templates = [
        LicenseTemplate("own", "notice", "Alle [Rechte] für immer und ewig vorbehalten")
    ]
    assert (
        matches(spark, [text], templates=custom_templates, min_coverage=0.5)[0][0][0]
        == "own"
    )
    with pytest.raises(ValueError):
        matches(
            spark, [text], templates=[LicenseTemplate("own", "notice", "too short")]
        )


def test_edge_case_rows_have_no_matches_and_empty_input_returns_no_rows(spark):
    rows = with_edge_case_rows(["All rights", "reserved"])
    results = scan_licenses(
        with_conflicting_columns(
            documents(spark, rows).coalesce(1).sort("doc_id"), "matches license"
        )
    ).collect()
    assert [row.matches for row in results] == [[]] * len(rows)
    assert matches(spark, []) == []
