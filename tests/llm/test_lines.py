"""Line removal against a plain loop over the documents."""

import hashlib
import random
from collections import Counter

from marketlens.llm import line_dedup
from tests.llm.rows import odd_documents, prose, table

BLANK = " \t\n\x0b\x0c\r"


def plain_report(rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(BLANK).translate(lower)
    order = lambda i: (i is not None, i)
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), i), i, key=order)
    want = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < line_dedup.SHORTEST or first[key(line)] == i]
        want[i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    return want


def rows_with_common_lines():
    draw = random.Random(8)
    pool = [prose(draw, 4, "abÀé") for _ in range(40)] + ["Read more HERE \x0c", "short", "ÀÉ upper stays", "àé upper stays"]
    rows = odd_documents()
    for i in range(200, 320):
        lines = draw.choices(pool, k=draw.randint(0, 150)) + ["  read MORE here"] + [prose(draw, 5)]
        rows.append((i, "\n".join(draw.sample(lines, len(lines)))))
    return rows + [(201, "Read more here\nother text of the same document"), rows[-1]]


def test_report_equals_a_plain_loop(spark, monkeypatch):
    rows = rows_with_common_lines()
    for frequent in (line_dedup.FREQUENT, 3):
        monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
        assert Counter(map(tuple, line_dedup.line_report(table(spark, rows)).collect())) == plain_report(rows)
    assert line_dedup.line_report(table(spark, rows).limit(0)).count() == 0


def test_other_columns_and_documents_without_copies_stay(spark):
    docs = table(spark, rows_with_common_lines())
    kept = line_dedup.drop_repeated_lines(docs)
    assert set(kept.columns) == {*docs.columns, "n_lines", "n_dropped"} and kept.count() == docs.count()
    assert kept.where("n_dropped = 0").join(docs, ["doc_id", "text"]).count() >= 60


def test_lines_are_shuffled_by_ranges_of_their_hash(spark):
    plan = line_dedup.keep_bitmaps(table(spark, rows_with_common_lines()))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(line_hash" in plan and "Python" not in plan and "Arrow" not in plan
    assert "hashpartitioning(line_hash" not in plan.split("BroadcastExchange")[0]
