"""Small document tables with unusual rows. All texts are made up for the tests."""

import random


def prose(draw: random.Random, words: int, letters: str = "abcdeéß") -> str:
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(1, 9))) for _ in range(words))


def odd_documents() -> list[tuple]:
    """(doc_id, text) with nulls, empty, blank and very long texts, ties and repeated rows."""
    draw = random.Random(3)
    rows = [(i, prose(draw, draw.randint(1, 120))) for i in range(60)]
    rows += [(100, rows[5][1]), (101, rows[5][1] + " end"), rows[7], (102, None), (103, ""), (104, " \t\n\x0b "), (None, rows[5][1]),
             (None, None), (105, prose(draw, 30_000)), (106, "z" * 5000), (107, "one\x00two"), (108, "x y\n" * 50)]
    return rows


def table(spark, rows, schema="doc_id bigint, text string"):
    """The rows with further columns whose names an operator might use itself."""
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "'a' AS lang", "1 AS shard", "2 AS slot", "'b' AS pii", "'c' AS print", "3 AS component", "4 AS row", "5 AS ids",
        "6 AS secrets", "7 AS text_hash", "8 AS first_id", "9 AS grown_shard", "'d' AS kept")
