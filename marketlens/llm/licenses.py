"""Licence texts inside documents.

Winnowed fingerprints of the templates form an inverted index. Fingerprints
that a document shares with a template propose where it may lie, and a banded
alignment of words reports how much of the template is there, and where. Words
that a template has in braces must all be there, with none between them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cached_property

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import ngram_hashes, text_records
from marketlens.llm.license_texts import TEMPLATES

# A template's fingerprints are among all its runs of GRAM words; any 5 of its words in a row hold one.
GRAM = 3
WINDOW = 3
# Words that a passage may have inserted or left out and still be aligned: a
# quarter of the template's, so that repeats of a short line stay apart, up to this.
BAND = 12
MIN_COVERAGE = 0.8
# A whole licence shares single phrases with much other text, and with itself at many places. It is
# aligned only where at least one in VOTES of its fingerprints lies.
LONG_TEMPLATE, VOTES = 500, 10

WORDS = re.compile(r"[^\W_]+")
NAMING = re.compile(r"\{([^{}]*)\}")
FIELDS = {"license": "string", "coverage": "double", "start": "int", "end": "int"}


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def holds(words: np.ndarray, phrases: list[np.ndarray]) -> bool:
    """Whether each phrase stands in ``words`` without other words in between."""
    return all(len(phrase) <= len(words) and (np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any()
               for phrase in phrases)


def winnow(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the word runs that are the smallest of some WINDOW neighbours."""
    grams = ngram_hashes(hashes, GRAM)
    if len(grams) <= WINDOW:
        return np.arange(len(grams)), grams
    last = len(grams) - WINDOW + 1
    least = np.minimum.reduce([grams[i:i + last] for i in range(WINDOW)])
    chosen = np.zeros(len(grams), bool)
    for i in range(WINDOW):
        chosen[i:i + last] |= grams[i:i + last] == least
    places = np.flatnonzero(chosen)
    return places, grams[places]


def align(template: np.ndarray, text: np.ndarray, diagonal: int, band: int) -> tuple[int, int, int]:
    """Words matched by the best local alignment near ``diagonal``, and its first and end place in ``text``.

    A match scores 1 and each skipped or replaced word -0.5; cells further than
    ``band`` from the diagonal are left out.
    """
    none = (0.0, 0, 0, 0)
    best, above = none, {}
    for i, word in enumerate(template.tolist()):
        row, left = {}, none
        for j in range(max(0, i + diagonal - band), min(len(text), i + diagonal + band + 1)):
            before, up = above.get(j - 1, none), above.get(j, none)
            if text[j] == word:
                here = (before[0] + 1, before[1] + 1, before[2] if before[1] else j, j + 1)
            else:
                here = max(before, up, left)
                here = (here[0] - 0.5, *here[1:]) if here[0] > 0.5 else none
            row[j] = left = here
            best = max(best, here, key=lambda cell: cell[:2])
        above = row
    return best[1:]


class LicenseIndex:
    """Templates by their winnowed fingerprints."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.templates = templates

    def __reduce__(self):
        return LicenseIndex, (self.templates,)

    @cached_property
    def _words(self) -> list[np.ndarray]:
        return [word_hashes(WORDS.findall(text.lower())) for _, text in self.templates]

    @cached_property
    def _naming(self) -> list[list[np.ndarray]]:
        return [[word_hashes(WORDS.findall(part.lower())) for part in NAMING.findall(text)] for _, text in self.templates]

    @cached_property
    def _postings(self) -> tuple[np.ndarray, dict[int, list[tuple[int, int]]]]:
        postings = defaultdict(list)
        for number, words in enumerate(self._words):
            for place, mark in zip(*(x.tolist() for x in winnow(words))):
                postings[mark].append((number, place))
        return np.array(sorted(postings), np.uint64), postings

    def _promising(self, number: int, offsets: np.ndarray, band: int) -> list[int]:
        """The distinct diagonals near which enough of a template's fingerprints lie."""
        length = len(self._words[number])
        needed = len(winnow(self._words[number])[0]) // VOTES if length > LONG_TEMPLATE else 1
        votes = np.searchsorted(offsets, offsets + band, "right") - np.arange(len(offsets))
        return np.unique(offsets[votes >= needed]).tolist()

    def find(self, text: str) -> list[tuple]:
        """FIELDS of each passage that covers a template, by start; of overlapping ones the longest match stays."""
        words = word_hashes(WORDS.findall(text.lower()))
        # All runs of the text are looked up, since a line of few words may lose its own to its neighbours'.
        marks = ngram_hashes(words, GRAM)
        places = np.arange(len(marks))
        known, postings = self._postings
        if not len(marks) or not len(known):
            return []
        shared = known[np.minimum(np.searchsorted(known, marks), len(known) - 1)] == marks
        diagonals = defaultdict(list)
        for place, mark in zip(places[shared].tolist(), marks[shared].tolist()):
            for number, at in postings[mark]:
                diagonals[number].append(place - at)
        found = []
        for number, offsets in diagonals.items():
            template, done = self._words[number], None
            band = min(BAND, len(template) // 4)
            for diagonal in self._promising(number, np.sort(offsets), band):
                # Alignments around nearby diagonals see the same passage.
                if done is not None and diagonal - done <= band // 2:
                    continue
                done = diagonal
                low = max(0, diagonal - band)
                part = words[low:max(0, diagonal + len(template) + band)]
                if not holds(part, self._naming[number]):
                    continue
                matched, start, end = align(template, part, diagonal - low, band)
                if matched >= MIN_COVERAGE * len(template) and holds(part[start:end], self._naming[number]):
                    found.append((matched, low + start, low + end, number))
        kept: list[tuple] = []
        for match in sorted(found, key=lambda m: (-m[0], m[3], m[1])):
            if all(match[2] <= other[1] or other[2] <= match[1] for other in kept):
                kept.append(match)
        if not kept:
            return []
        spans = [m.span() for m in WORDS.finditer(text)]
        return [(self.templates[number][0], matched / len(self._words[number]), spans[start][0], spans[end - 1][1])
                for matched, start, end, number in sorted(kept, key=lambda m: m[1])]


def license_passages(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row for each licence passage: its SPDX name, the share of the template's words matched, and its span.

    Offsets are code points, ends exclusive. Null and empty texts hold none;
    repeated rows are scanned each on their own. Columns other than ``doc_id``
    and ``text`` are ignored.
    """
    found = text_records(LicenseIndex(templates).find, FIELDS)
    return documents.select("doc_id", F.inline(found("text")))
