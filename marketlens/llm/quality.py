"""Quality rules: how much of a text lies in repeated word sequences and lines, or is symbols.

Words are runs of characters other than ASCII white space. Each document is
judged alone, so the work needs no shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import MIX, text_record

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Largest share of a text's word characters inside sequences of so many words
# that occur at least twice, all occurrences counted.
MAX_COVERAGE = {5: 0.40, 6: 0.36, 8: 0.32, 10: 0.30}
# Largest share of the characters in lines equal to an earlier line.
MAX_DUPLICATE_LINES = 0.30
# Largest share of symbols among the characters in words. Prose has next to none;
# menus, tables and broken markup have more.
MAX_SYMBOLS = 0.05

FIELDS = {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
    "n_repeat_words": "bigint", "ngram_coverage": "double", "line_coverage": "double",
    "base_failed": "boolean", "kept": "boolean",
}


def repeated_words(hashes: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each window length, which words lie in a window that occurs at least twice."""
    found = {}
    rolling, size, factor = np.zeros(len(hashes), np.uint64), 0, np.uint64(1)
    none = np.zeros(len(hashes), bool)
    repeats = True
    for length in sorted(lengths):
        # A repeated longer window holds a repeated shorter one.
        if not repeats or len(hashes) <= length:
            found[length] = none
            continue
        while size < length:
            rolling = rolling[: len(hashes) - size] + hashes[size:] * factor
            size, factor = size + 1, factor * MIX
        order = np.argsort(rolling)
        ranked = rolling[order]
        same = ranked[1:] == ranked[:-1]
        twice = np.zeros(len(rolling), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        steps = np.zeros(len(hashes) + 1, np.int32)
        steps[:len(twice)] += twice
        steps[length:] -= twice
        found[length] = np.cumsum(steps[:-1]) > 0
        repeats = bool(same.any())
    return found


def measure(text: str) -> tuple:
    """The values of FIELDS for one text."""
    data = text.encode()
    words = data.split()
    n_words = len(words)
    word_chars = len(text) - (len(data) - len(data.translate(None, WHITE_SPACE)))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))

    seen: set[bytes] = set()
    n_dup_lines = dup_bytes = 0
    for line in data.split(b"\n"):
        if line.strip():
            if line in seen:
                n_dup_lines += 1
                dup_bytes += len(line)
            seen.add(line)

    with np.errstate(over="ignore"):
        hashes = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
        repeated = repeated_words(hashes, [*MAX_COVERAGE, REPEAT_WINDOW])
    n_repeat_words = int(repeated[REPEAT_WINDOW].sum())
    coverage = dict.fromkeys(MAX_COVERAGE, 0.0)
    if repeated[min(MAX_COVERAGE)].any():
        sizes = np.fromiter(map(len, words), np.int64, n_words)
        coverage = {n: float(sizes[repeated[n]].sum() / sizes.sum()) for n in MAX_COVERAGE}
    line_coverage = dup_bytes / max(1, len(data))

    base_failed = n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    kept = not base_failed and line_coverage <= MAX_DUPLICATE_LINES and n_symbols <= MAX_SYMBOLS * word_chars and all(
        coverage[n] <= most for n, most in MAX_COVERAGE.items())
    return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
            max(coverage.values()), line_coverage, base_failed, kept)


def quality(documents: DataFrame) -> DataFrame:
    """One row per document with its counts, repetition shares and verdict.

    A null or empty text has zero counts and fails; repeated rows are judged
    each on their own, and an empty table gives an empty result. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    return documents.select("doc_id", text_record(measure, FIELDS)("text").alias("measured")).select("doc_id", "measured.*")


def quality_report(documents: DataFrame) -> DataFrame:
    """One row per document: the counts and the verdict first, then the shares behind it."""
    return quality(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                     "base_failed", "kept", "ngram_coverage", "line_coverage")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return documents.where(text_record(measure, FIELDS)("text")["kept"])
