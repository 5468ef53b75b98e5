"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import digest, spans_text, text_records

# Kinds reported wherever their pattern and check hold, in report order.
BASE_KINDS = ["email", "ip", "card", "phone"]
# Kinds reported only when checksum and context together reach MIN_SCORE.
SCORED_KINDS = ["iban", "short_card", "social_security"]
MIN_SCORE = 0.7

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: the run's first digit would have matched.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9]{4})")
# Account numbers of countries that IBAN_LENGTHS does not name.
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD FK", 19: "MK SI", 20: "AT BA EE KZ LT LU XK MN", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL OM SO", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
SOCIAL_SECURITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# The score of a confirmed span, and the words within CONTEXT_CHARS before or
# after it that raise or lower that score by CONTEXT_STEP.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "short_card": 0.5, "social_security": 0.5}
SUPPORTING = {
    "email": re.compile(r"mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|credit|debit|visa|payment", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
    "short_card": re.compile(r"card|credit|debit|amex|payment", re.I),
    "social_security": re.compile(r"\bssn\b|social security|tax", re.I),
}
OPPOSING = re.compile(r"version|order no|invoice|isbn|serial|example only|dummy", re.I)
CONTEXT_CHARS = 40
CONTEXT_STEP = 0.25

FIELDS = {"kind": "string", "start": "int", "end": "int", "score": "double"}


def _iban_of_length(length: int) -> re.Pattern:
    groups, rest = divmod(length - 4, 4)
    last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
    return re.compile(f"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}(?![A-Za-z0-9])")


IBANS = {country: _iban_of_length(length) for country, length in IBAN_LENGTHS.items()}


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number's check digits hold (letters count as 10 to 35)."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their ``@``, so that long runs without one cost no rescans."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern matches and whose validator agrees."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card" if len(digits) >= 16 else "short_card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()
    for start in IBAN_START.finditer(text):
        m = IBANS.get(start[1], IBAN).match(text, start.start())
        if m and 15 <= len(plain := m[0].replace(" ", "")) <= 34 and mod_97(plain):
            yield "iban", *m.span()
    for m in SOCIAL_SECURITY.finditer(text):
        yield "social_security", *m.span()


def find_spans(text: str) -> list[tuple]:
    """(kind, start, end, score) of every span to report, by kind and start."""
    found = []
    for kind, start, end in confirmed(text):
        around = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS]
        score = SCORES[kind] + CONTEXT_STEP * (bool(SUPPORTING[kind].search(around)) - bool(OPPOSING.search(around)))
        if kind in BASE_KINDS or score >= MIN_SCORE:
            found.append((kind, start, end, round(min(1.0, score), 2)))
    order = [*BASE_KINDS, *SCORED_KINDS]
    return sorted(found, key=lambda s: (order.index(s[0]), s[1]))


def personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``pii``, the array of (kind, start, end, score) found in each text.

    A null or empty text has an empty array; repeated rows are searched each on
    their own. An existing column ``pii`` is replaced.
    """
    return documents.withColumn("pii", text_records(find_spans, FIELDS)("text"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts per kind, and the spans as text with a digest of the pattern-defined kinds."""
    found = personal_data(documents.select("doc_id", "text")).select("doc_id", "pii")
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("pii", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), digest(spans_text(base)).alias("base_sha256"),
                        spans_text(F.col("pii")).alias("spans"))
