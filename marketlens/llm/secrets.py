"""Secrets in texts: known formats, and credential values that would be hard to guess.

A value's guess cost is the cheapest way to build it from common words, letters
that read like a word, dates, repeated characters, keyboard walks and brute
force, in powers of ten.
Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import digest, spans_text, text_record, text_records
from marketlens.llm.common_words import COMMON_WORDS

# Kinds that a fixed format defines, in report order, and the kind that only
# the guess cost admits.
BASE_KINDS = ["assign", "access", "hex"]
GUESSED = "credential"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Wider credential contexts, whose values are reported only if hard to guess.
# A value follows a sign or "is"; after a mere space it does so only in "bearer ...".
CREDENTIAL = re.compile(
    r"""(?:(?:pwd|pass ?phrase|pass ?code|pass ?word|passwd|credentials?|(?:private|access|api|secret)_?key|auth|bearer|secret|token)"""
    r"""["']?(?: +is(?: *[:=] *| +)| *[:=] *)|\bbearer +)(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))""", re.ASCII | re.IGNORECASE)
# Code that names where a value comes from: a call, an index or attributes.
REFERENCE = re.compile(r"[a-z_]+(?:\.[a-z_]+)+")
# Every credential context holds one of these, which is quick to rule out.
CONTEXT_PARTS = ["pass", "pwd", "secret", "token", "key", "credential", "auth", "bearer"]
MIN_VALUE = 8
MIN_ACCESS = 16
# Ten to this many guesses make a value a secret; ordinary words stay below.
MIN_COST = 10.0

KEYBOARD = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz"]
DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/.]?[01][0-9](?:[-/.]?[0-3][0-9])?)?|[0-3][0-9][-/.]?[01][0-9][-/.]?(?:19|20)?[0-9]{2}")
DATE_COST = math.log10(365 * 120)
# A word's rank is its cost.
WORD_COST = {word: math.log10(rank + 1) for rank, word in enumerate(COMMON_WORDS, 1)}
LONGEST_WORD = max(map(len, COMMON_WORDS))
# Letters that follow each other in several common words. A run of them reads like a word, and no list of
# words is complete: such a run costs what a dictionary of a million words would.
PAIRS = {pair for pair, times in Counter(w[i:i + 2] for w in COMMON_WORDS for i in range(len(w) - 1)).items() if times >= 5}
UNLISTED_COST = 6.0
NEXT_KEYS = {a + b for row in KEYBOARD for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
# A run of lower-case letters is mostly language, which is cheaper than random letters.
CHARACTER_COSTS = [(re.compile("[a-z]"), math.log10(8)), (re.compile("[0-9]"), 1.0), (re.compile("[A-Z]"), math.log10(26))]
OTHER_COST = math.log10(33)
# Joining two parts costs a guess at where they meet.
JOIN_COST = 0.3

FIELDS = {"kind": "string", "start": "int", "end": "int", "cost": "double"}


def _run_ends(value: str, same_run) -> list[int]:
    """For each character, where the run that holds it and its follower ends."""
    ends = [len(value)] * len(value)
    for i in range(len(value) - 2, -1, -1):
        ends[i] = ends[i + 1] if same_run(value[i], value[i + 1]) else i + 1
    return ends


def guess_cost(value: str) -> float:
    """Power of ten of the guesses that the cheapest segmentation of ``value`` needs."""
    lower, n = value.lower(), len(value)
    repeats = _run_ends(value, lambda a, b: a == b)
    walks = _run_ends(lower, lambda a, b: a + b in NEXT_KEYS)
    readable = _run_ends(value[:1].lower() + value[1:], lambda a, b: a + b in PAIRS)
    best = [0.0] + [math.inf] * n
    for i in range(n):
        here = best[i] + JOIN_COST * (i > 0)
        char = next((cost for kind, cost in CHARACTER_COSTS if kind.match(value[i])), OTHER_COST)
        # A brute-force span goes on without another join.
        best[i + 1] = min(best[i + 1], best[i] + char)
        if readable[i] - i >= 4:
            best[readable[i]] = min(best[readable[i]], here + UNLISTED_COST)
        for end, cost in ((repeats[i], char), (walks[i], 1.3)):
            if end - i >= 3:
                best[end] = min(best[end], here + cost + math.log10(end - i))
        for end in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            if (cost := WORD_COST.get(lower[i:end])) is not None:
                best[end] = min(best[end], here + cost + 0.3 * (value[i:end] != lower[i:end]))
        if (date := DATE.match(value, i)):
            best[date.end()] = min(best[date.end()], here + DATE_COST)
    return best[n]


def known_formats(text: str, in_context: bool) -> Iterator[tuple[str, int, int, str]]:
    for m in ASSIGN.finditer(text) if in_context else ():
        if len(m[2]) >= MIN_VALUE:
            yield "assign", *m.span(), m[2]
    for m in ACCESS.finditer(text):
        if len(m[0]) >= MIN_ACCESS:
            yield "access", *m.span(), m[0]
    for m in HEX.finditer(text):
        yield "hex", *m.span(), m[0]


def find_secrets(text: str) -> list[tuple]:
    """(kind, start, end, guess cost) of every span to report, by start and kind.

    A credential value inside a span of a known format is not reported again.
    """
    lower = text.lower()
    in_context = any(part in lower for part in CONTEXT_PARTS)
    found = [(kind, start, end, guess_cost(value)) for kind, start, end, value in known_formats(text, in_context)]
    known = sorted((start, end) for _, start, end, _ in found)
    place = reach = 0
    for m in CREDENTIAL.finditer(text) if in_context else ():
        start, end = m.span(m.lastindex)
        while place < len(known) and known[place][0] < end:
            reach, place = max(reach, known[place][1]), place + 1
        if reach <= start and end - start >= MIN_VALUE:
            if (cost := guess_cost(m[m.lastindex])) >= MIN_COST:
                found.append((GUESSED, start, end, cost))
    order = [*BASE_KINDS, GUESSED]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``secrets``, the array of (kind, start, end, cost) found in each text.

    A null or empty text has an empty array; repeated rows are searched each on
    their own. An existing column ``secrets`` is replaced.
    """
    return documents.withColumn("secrets", text_records(find_secrets, FIELDS)("text"))


def secrets_report(documents: DataFrame) -> DataFrame:
    """Counts per known format, and the spans as text with a digest of the known formats."""
    found = secrets(documents.select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), digest(spans_text(base)).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))


def _names_its_source(text: str, start: int, end: int) -> bool:
    """Whether an assignment takes its value from a call, an index or attributes, as code does."""
    return text[end:end + 1] in ("(", "[") or bool(REFERENCE.fullmatch(ASSIGN.match(text, start)[2]))


def redact(text: str) -> str:
    """``text`` with every secret replaced by ``[secret]``; overlapping spans become one.

    Assignments in code stay if they hold no value themselves.
    """
    kept, done = [], 0
    for kind, start, end, _ in find_secrets(text):
        if kind == "assign" and _names_its_source(text, start, end):
            continue
        if start >= done:
            kept += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join(kept) + text[done:]


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets replaced in ``text``; null texts stay null, and ``n_chars`` follows if it is there."""
    hidden = text_record(lambda text: (redact(text),), {"text": "string"})("text")["text"]
    changed = documents.withColumn("text", F.when(F.col("text").isNotNull(), hidden))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(kind))
    return changed
