"""Detect licence notices in documents using patience alignment against templates.

Notices are often rewrapped, partly reworded or interrupted by names, so they are aligned word by word. Words that are
unique in both the template and the passage serve as anchors. The longest common subsequence of anchors is aligned
first, then the gaps between them are aligned recursively. Coverage is the fraction of template words aligned.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.license_templates import TEMPLATES, LicenseTemplate
from tillwise.llm.text import TokenizedBatch, map_slices, text_or_empty

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"

# A passage may be padded on each side of a keyword by this fraction of the template length plus two words.
_STRETCH = 0.5

_MATCHES = "array<struct<license: string, coverage: double, start: long, end: long>>"
_MATCH_FIELDS = {
    "license": pa.string(),
    "coverage": pa.float64(),
    "start": pa.int64(),
    "end": pa.int64(),
}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, best-match ``license`` and ``coverage``, ``n_matches`` and ``matches``.

    A match must cover at least ``min_coverage`` of a template and all its required words, ignoring case and
    punctuation. Its ``start`` and ``end`` are zero-based code point offsets. Matches are ranked by aligned minus
    missing words, then by template and position. A match that overlaps a higher-ranked one is dropped.

    Runs in a single pass with no shuffle. Texts with no match, including null and empty ones, get a null licence and
    coverage 0. Duplicate rows and rows with a null id each get a result. Only ``doc_id`` and ``text`` are read.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    scanner = _LicenseScanner(templates, min_coverage)
    matches_df = docs.select(
        "doc_id",
        map_slices(text_or_empty("text"), lambda: scanner.scan, _MATCHES).alias(
            "matches"
        ),
    )
    best_match = F.get("matches", 0)
    summary = (
        best_match["license"],
        F.coalesce(best_match["coverage"], F.lit(0.0)),
        F.size("matches"),
    )
    return matches_df.select("doc_id", *summary, "matches").toDF(
        "doc_id", "license", "coverage", "n_matches", "matches"
    )


def patience_alignment(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Return the index pairs of aligned words in ``text`` and ``template``, ascending in both."""
    aligned = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, stop, tmpl_start, tmpl_stop = gaps.pop()
        if start == stop or tmpl_start == tmpl_stop:
            continue
        anchors = _find_unique_anchors(
            text, template, start, stop, tmpl_start, tmpl_stop
        )
        if not anchors:
            # With no unique anchors, a matching word at either end of the gap can still extend the adjacent match.
            endpoints = [(start, tmpl_start), (stop - 1, tmpl_stop - 1)]
            anchors = [
                (i, j)
                for i, j in endpoints[:: 1 if start else -1]
                if text[i] == template[j]
            ][:1]
        if anchors:
            aligned += anchors
            bounds = [(start - 1, tmpl_start - 1), *anchors, (stop, tmpl_stop)]
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in pairwise(bounds)
            ]
    return sorted(aligned)


def _find_unique_anchors(
    text: Sequence,
    template: Sequence,
    start: int,
    stop: int,
    tmpl_start: int,
    tmpl_stop: int,
) -> list:
    text_counts = Counter(text[start:stop])
    tmpl_counts = Counter(template[tmpl_start:tmpl_stop])
    tmpl_pos = {
        template[j]: j
        for j in range(tmpl_start, tmpl_stop)
        if tmpl_counts[template[j]] == 1
    }
    pairs = [
        (i, tmpl_pos[text[i]])
        for i in range(start, stop)
        if text[i] in tmpl_pos and text_counts[text[i]] == 1
    ]
    return [
        pairs[index] for index in longest_increasing_subsequence([j for _, j in pairs])
    ]


def longest_increasing_subsequence(values: Sequence[int]) -> list[int]:
    """Return the indices of a longest increasing subsequence, using patience sorting."""
    pile_tops, predecessors = [], []
    for index, value in enumerate(values):
        pile = bisect_left(pile_tops, value, key=values.__getitem__)
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    indices = pile_tops[-1:]
    while indices and predecessors[indices[-1]] is not None:
        indices.append(predecessors[indices[-1]])
    return indices[::-1]


class _Match(NamedTuple):
    """A candidate match; better matches sort first. ``first`` and ``last`` are word indices within the batch."""

    shortfall: int
    template_no: int
    first: int
    last: int
    coverage: float


def _tokenize_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts into lowercase alphanumeric tokens, preserving character offsets."""
    return TokenizedBatch(
        pc.ascii_lower(pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " ")),
        _SEPARATORS,
    )


class _LicenseScanner:
    """Aligns templates with the passages around their keywords. Words are encoded with the template vocabulary."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        words = _tokenize_words(
            pa.array(
                [part for tmpl in templates for part in (tmpl.text, tmpl.required)],
                pa.string(),
            )
        )
        parts = [
            words.codes[start:stop].tolist() for start, stop in pairwise(words.bounds)
        ]
        self._vocabulary = words.vocabulary
        self._licenses = [tmpl.license for tmpl in templates]
        self._wordings = parts[::2]
        self._required = list(map(set, parts[1::2]))
        self._needed = [
            math.ceil(min_coverage * len(tmpl_codes) - 1e-9)
            for tmpl_codes in self._wordings
        ]

        # Choose keywords so that every match contains one: a single required word, or one more word than a match
        # may omit. Prefer long words because they are rarer.
        longest_first = (-pc.binary_length(words.vocabulary).to_numpy()).__getitem__
        self._is_key = np.zeros((len(templates), len(words.vocabulary) + 1), bool)
        for tmpl_idx, (tmpl_codes, required) in enumerate(
            zip(self._wordings, self._required, strict=True)
        ):
            n_keywords = 1 if required else len(tmpl_codes) - self._needed[tmpl_idx] + 1
            self._is_key[
                tmpl_idx, sorted(required or tmpl_codes, key=longest_first)[:n_keywords]
            ] = True

    def scan(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_words(texts)
        codes = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        keyword_positions = np.flatnonzero(self._is_key.any(axis=0)[codes])
        candidates = {
            match
            for tmpl_idx, is_keyword in enumerate(self._is_key)
            for keyword_pos in keyword_positions[
                is_keyword[codes[keyword_positions]]
            ].tolist()
            for match in self._matches_around(words, codes, keyword_pos, tmpl_idx)
        }

        matches = [[] for _ in range(len(texts))]
        is_matched = np.zeros(len(words), bool)
        continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
        for match in sorted(candidates):
            if not is_matched[match.first : match.last + 1].any():
                is_matched[match.first : match.last + 1] = True
                text_idx = words.text_of[match.first]
                byte_offsets = np.array(
                    [
                        words.text_bounds[text_idx],
                        words.starts[match.first],
                        words.ends[match.last],
                    ]
                )
                base, start, end = byte_offsets - np.searchsorted(
                    continuation_bytes, byte_offsets
                )
                matches[text_idx].append(
                    (
                        self._licenses[match.template_no],
                        match.coverage,
                        start - base,
                        end - base,
                    )
                )
        return pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))

    def _matches_around(
        self, words: TokenizedBatch, codes: np.ndarray, keyword_pos: int, tmpl_idx: int
    ) -> Iterator[_Match]:
        tmpl_codes = self._wordings[tmpl_idx]
        min_aligned = self._needed[tmpl_idx]
        text_idx = words.text_of[keyword_pos]
        for offset in (
            offset
            for offset, code in enumerate(tmpl_codes)
            if code == codes[keyword_pos]
        ):
            # Try an unpadded passage first: in a wider one, a second notice can make anchors non-unique.
            for padding in (0, int(_STRETCH * len(tmpl_codes)) + 2):
                start = max(keyword_pos - offset - padding, int(words.bounds[text_idx]))
                passage = codes[
                    start : min(
                        keyword_pos - offset + len(tmpl_codes) + padding,
                        words.bounds[text_idx + 1],
                    )
                ].tolist()
                if len(passage) - passage.count(-1) < min_aligned:
                    continue
                pairs = patience_alignment(passage, tmpl_codes)
                if len(pairs) >= min_aligned and self._required[tmpl_idx] <= {
                    tmpl_codes[j] for _, j in pairs
                }:
                    first = start + pairs[0][0]
                    last = start + pairs[-1][0]
                    yield _Match(
                        len(tmpl_codes) - 2 * len(pairs),
                        tmpl_idx,
                        first,
                        last,
                        len(pairs) / len(tmpl_codes),
                    )
                    if len(pairs) == len(tmpl_codes):
                        break
