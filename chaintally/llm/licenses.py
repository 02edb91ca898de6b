"""Detect license notices and texts in documents, and report the coverage and span of each match.

Templates are reduced by winnowing (Schleimer, Wilkerson and Aiken, 2003) to a few word trigram fingerprints, which
are stored in an inverted index. Each document trigram found in the index gives a candidate template and start
offset. Only these candidates are aligned with the document, using banded local alignment around that diagonal
(Smith and Waterman, 1981; Chao, Pearson and Miller, 1992). Case, punctuation, comment markers and line breaks are
ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chaintally.llm.license_templates import LicenseTemplate, standard_templates
from chaintally.llm.texts import Words, lengths_to_offsets, is_alphanumeric, map_texts

# Every run of GRAM + WINDOW - 1 consecutive template words contains at least one fingerprint.
GRAM, WINDOW = 3, 4
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MATCHES_SCHEMA = "matches array<struct<license: string, kind: string, coverage: double, start: bigint, end: bigint>>"


class Alignment(NamedTuple):
    """An alignment score and a mapping from each matched word's template position to its text position."""

    score: int
    partners: dict[int, int]


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.75,
    band: int = 24,
    word_threshold: int = 25,
) -> DataFrame:
    """Return each row's `doc_id` and its license `matches`, ordered by position.

    A match has the template's `license` and `kind`, its `coverage` (the fraction of template words matched), and a
    half-open span [`start`, `end`) in zero-based code points. A match must reach either `min_coverage` or
    `word_threshold` matched words, so a grant without its disclaimer is still detected, with lower coverage. The
    alignment may drift up to `band` words from any fingerprint's diagonal. Overlapping matches are resolved by
    highest score, then by template order. Templates are serialized in the task closure.

    Null or empty text has no matches. Rows are scanned independently, including duplicates and rows with a null
    `doc_id`. Other columns are ignored.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates,
        min_coverage,
        band,
        word_threshold,
    )
    return map_texts(
        docs_df.select("doc_id", "text"),
        lambda texts: [index.scan(texts)],
        _MATCHES_SCHEMA,
    )


class TemplateIndex:
    """Inverted index of template fingerprints. Word ids start at 1; out-of-vocabulary words map to 0."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_coverage: float,
        band: int,
        word_threshold: int,
    ):
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._band = band
        self._enough_words = word_threshold
        self._words: list[list[int]] = []
        self._required: list[list[range]] = []
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        word_to_id: dict[bytes, int] = {}
        for template_idx, template in enumerate(templates):
            parts = _tokenize(pa.array(re.split(r"[\[\]]", template.text)))
            word_ids = [
                word_to_id.setdefault(word, len(word_to_id) + 1)
                for word in parts.strings().to_pylist()
            ]
            if len(word_ids) < GRAM:
                raise ValueError(
                    f"a template needs at least {GRAM} words: {template.text!r}"
                )
            self._words.append(word_ids)
            self._required.append(
                [range(*bounds) for bounds in pairwise(parts.bounds.tolist())][1::2]
            )
            hashes = hash_ngrams(np.array(word_ids))
            # Use a smaller window for short notices, where one changed word could remove the only fingerprint.
            for pos in winnow(
                hashes, min(WINDOW, 1 + len(hashes) // (2 * WINDOW))
            ).tolist():
                self._postings[int(hashes[pos])].append((template_idx, pos))
        self._vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self._fingerprints = np.array(list(self._postings), np.uint64)

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        words = _tokenize(texts)
        word_ids = (
            pc.index_in(words.strings(), value_set=self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        hashes = hash_ngrams(word_ids)
        positions = np.flatnonzero(np.isin(hashes, self._fingerprints))
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        diagonals: dict[int, dict[int, list[int]]] = defaultdict(
            lambda: defaultdict(list)
        )
        hits = zip(
            text_indices.tolist(),
            (positions - words.bounds[text_indices]).tolist(),
            hashes[positions].tolist(),
        )
        for text_idx, text_pos, fingerprint in hits:
            for template_idx, template_pos in self._postings[fingerprint]:
                diagonals[text_idx][template_idx].append(text_pos - template_pos)

        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, candidates in diagonals.items():
            span = slice(*words.bounds[text_idx : text_idx + 2])
            if selected := _remove_overlaps(
                self._aligned(word_ids[span].tolist(), candidates)
            ):
                start_byte, end_byte = words.text_bounds[text_idx : text_idx + 2]
                # In UTF-8, every byte other than a continuation byte (10xxxxxx) starts a code point.
                byte_to_char = lengths_to_offsets(
                    words.data[start_byte:end_byte] & 0xC0 != 0x80
                )
                starts = byte_to_char[words.starts[span] - start_byte]
                ends = byte_to_char[words.ends[span] - start_byte]
                for first, last, template_idx, coverage in selected:
                    matches[text_idx].append(
                        (
                            *self._templates[template_idx][:2],
                            coverage,
                            starts[first],
                            ends[last],
                        )
                    )
        return matches

    def _aligned(
        self, text: list[int], candidates: dict[int, list[int]]
    ) -> Iterator[tuple]:
        """Yield a sort key and a match (first word, last word, template index, coverage) per accepted candidate."""
        for template_idx, diagonals in candidates.items():
            word_ids, required = self._words[template_idx], self._required[template_idx]
            band = min(self._band, (len(word_ids) - 1) // 2)
            covered_diagonals = set()
            min_words = min(self._min_coverage * len(word_ids), self._enough_words)
            for diagonal in sorted(set(diagonals)):
                nearby_ids = set(
                    text[max(diagonal - band, 0) : diagonal + len(word_ids) + band]
                )
                cannot_match = (
                    any(
                        word_ids[pos] not in nearby_ids
                        for phrase in required
                        for pos in phrase
                    )
                    or sum(word_id in nearby_ids for word_id in word_ids) < min_words
                )
                if cannot_match or diagonal in covered_diagonals:
                    continue
                score, pairs = align(word_ids, text, diagonal, band)
                covered_diagonals.update(
                    text_pos - template_pos for template_pos, text_pos in pairs.items()
                )
                coverage = len(pairs) / len(word_ids)
                if (
                    pairs
                    and len(pairs) >= min_words
                    and all(
                        _is_exact_phrase_match(phrase, pairs) for phrase in required
                    )
                ):
                    yield (-score, template_idx), (
                        min(pairs.values()),
                        max(pairs.values()),
                        template_idx,
                        coverage,
                    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), is_alphanumeric)


def _is_exact_phrase_match(phrase: range, pairs: dict[int, int]) -> bool:
    return (
        all(pos in pairs for pos in phrase)
        and len({pairs[pos] - pos for pos in phrase}) <= 1
    )


def _remove_overlaps(ranked_matches: Iterator[tuple]) -> list[tuple]:
    covered_positions, selected = set(), []
    for _, match in sorted(ranked_matches):
        span = range(match[0], match[1] + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(match)
    return sorted(selected)


def hash_ngrams(word_ids: np.ndarray) -> np.ndarray:
    """Hash every n-gram of `GRAM` consecutive word ids."""
    hashes = np.zeros(max(len(word_ids) - GRAM + 1, 0), np.uint64)
    for shift in range(GRAM):
        # The multiplier is 2^64 / golden ratio.
        hashes = (
            hashes + word_ids[shift : shift + len(hashes)].astype(np.uint64)
        ) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return hashes


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, choosing the rightmost on ties."""
    reversed_windows = np.lib.stride_tricks.sliding_window_view(hashes, window_size)[
        :, ::-1
    ]
    return np.unique(
        np.arange(window_size - 1, len(hashes)) - reversed_windows.argmin(axis=1)
    )


def align(
    template: Sequence[int], text: Sequence[int], diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment that keeps template word i within `band` of text position `diagonal + i`.

    Column c of the score row for word i maps to text position `diagonal + i - band + c - 1`. The first and last
    columns are zero padding.
    """
    scores, best = [[0] * (2 * band + 3)], (0, 0, 0)
    for template_pos, word_id in enumerate(template):
        prev_row = scores[-1]
        row = [0] * (2 * band + 3)
        shift = diagonal + template_pos - band - 1
        for col in range(max(1, -shift), min(2 * band + 2, len(text) - shift)):
            diagonal_score = prev_row[col] + (
                _MATCH if text[shift + col] == word_id else _MISMATCH
            )
            row[col] = max(
                0, diagonal_score, prev_row[col + 1] + _GAP, row[col - 1] + _GAP
            )
        scores.append(row)
        best = max(best, (max(row), template_pos, row.index(max(row))))

    (score, template_pos, col), pairs = best, {}
    while cell_score := scores[template_pos + 1][col]:
        text_pos = diagonal + template_pos - band - 1 + col
        is_match = text[text_pos] == template[template_pos]
        if cell_score == scores[template_pos][col] + (
            _MATCH if is_match else _MISMATCH
        ):
            if is_match:
                pairs[template_pos] = text_pos
            template_pos -= 1
        elif cell_score == scores[template_pos][col + 1] + _GAP:
            template_pos, col = template_pos - 1, col + 1
        else:
            col -= 1
    return Alignment(score, pairs)
