"""Near copies, repeated passages and benchmark items against brute force over small tables."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from marketlens.llm import decontamination, graph, repeats, simhash
from tests.llm.rows import odd_documents, prose, table


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return group


def near_copy_rows():
    draw, rows = random.Random(4), odd_documents()
    base = prose(draw, 400).split()
    for i in range(40):
        words = list(base)
        words[draw.randrange(len(words))] = f"edit{i}"
        rows.append((300 + i, " ".join(words)))
    return rows


def test_near_duplicate_groups_equal_brute_force(spark):
    rows = near_copy_rows()
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = plain_components(prints)
    first = {g: min((i for (i, _), h in zip(rows, groups) if h == g and i is not None), default=None) for g in groups}
    want = Counter((i, f"{p:016x}", first[g]) for (i, _), p, g in zip(rows, prints, groups))
    assert Counter(map(tuple, simhash.near_duplicate_report(table(spark, rows)).collect())) == want
    kept = simhash.keep_first(table(spark, rows))
    assert kept.count() == len(set(groups)) and set(kept.columns) == set(table(spark, rows).columns)
    assert simhash.near_duplicate_report(table(spark, rows).limit(0)).count() == 0


def test_some_mask_avoids_any_four_bits():
    draw = random.Random(0)
    for level in range(simhash.LEVELS):
        masks = simhash.covering_masks(level)
        for _ in range(3000):
            flipped = sum(1 << b for b in draw.sample(range(64), 4))
            assert any(not mask & flipped for mask in masks)


def test_large_buckets_come_back_to_be_divided(monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 5)
    prints = np.arange(40, dtype=np.int64)
    buckets = np.repeat([1, 2, 3, 4], [2, 30, 3, 5])
    batches = [pa.RecordBatch.from_arrays([pa.array(buckets[i:i + 7]), pa.array(np.full(len(prints[i:i + 7]), 9)), pa.array(prints[i:i + 7])],
                                          names=["bucket", "mask", "print"]) for i in range(0, 40, 7)]
    rows = [r for b in simhash._bucket_links(iter(batches)) for r in b.to_pylist()]
    assert sorted(r["a"] for r in rows if r["mask"]) == list(range(2, 32))
    assert {x for r in rows if not r["mask"] for x in (r["a"], r["b"])} == {0, 1, *range(32, 40)}


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 180)] + [(200, 200), (-5, -4), (-4, -5), (-4, 300)]
    got = dict(map(tuple, graph.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 180)}, -5: -5, -4: -5, 300: -5}


def plain_repeats(rows, size=repeats.MATCH):
    texts = [(t or "").encode() for _, t in rows]
    times = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    want = []
    for (doc_id, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - size + 1):
            if times[t[i:i + size]] > 1:
                gone[i:i + size] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])
        runs = int(np.sum(gone & ~np.concatenate([[False], gone[:-1]])))
        want.append((doc_id, len(t), len(t) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return Counter(want)


def passage_rows():
    draw, rows = random.Random(5), [r for r in odd_documents() if len(r[1] or "") < 20_000]
    passages = [prose(draw, draw.randint(60, 200)) for _ in range(6)]
    for i in range(80):
        text = prose(draw, draw.randint(0, 80))
        for _ in range(draw.randint(0, 3)):
            p = draw.choice(passages)
            text += p[draw.randint(0, len(p) // 2):draw.randint(len(p) // 2, len(p))] + prose(draw, draw.randint(0, 40))
        rows.append((400 + i, text))
    return rows + [(600, "b" + "a" * 399), (601, "ab" * 600), (602, "q" * 400)]


def test_repeated_strings_equal_brute_force(spark):
    rows = passage_rows()
    assert Counter(map(tuple, repeats.repeats_report(table(spark, rows)).collect())) == plain_repeats(rows)
    assert repeats.repeats_report(table(spark, rows).limit(0)).count() == 0


def test_large_kinds_of_samples_are_counted_string_by_string(spark, monkeypatch):
    """The same surroundings give the same repeated strings, sorted in memory or counted one by one."""
    draw = random.Random(6)
    core = bytes(draw.choices(b"abcd", k=330))
    rows = [(i, 7, 200, 5, bytes(draw.choices(b"xy", k=2)) + b"s" * 90, core + bytes(draw.choices(b"xy", k=60))) for i in range(40)]
    rows.sort(key=lambda r: r[5])
    names = ["doc_id", "text_hash", "sample", "kind", "before", "after"]
    batches = lambda: (pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows[i:i + 9]]) for i in range(0, 40, 9))
    spans = lambda: [r for b in repeats._repeated_around(batches()) for r in b.to_pylist()]
    sorted_spans = {(r["doc_id"], p) for r in spans() for p in range(r["start"], r["end"] - repeats.MATCH + 1)}
    monkeypatch.setattr(repeats, "KIND", 10)
    single = spans()
    times = Counter(r["string"] for r in single)
    counted = {(r["doc_id"], r["start"]) for r in single if times[r["string"]] > 1}
    assert all(r["string"] is not None for r in single)
    assert {d for d, _ in counted} == {d for d, _ in sorted_spans} and counted <= sorted_spans


def test_benchmark_items_are_found_in_documents(spark):
    draw = random.Random(8)
    items = [(i, prose(draw, draw.randint(14, 60), "abcdeé")) for i in range(30)] + [(90, "two words"), (91, None), (92, ""), (3, None)]
    items.append(items[4])
    words = items[5][1].split()
    words[len(words) // 2] = "changed"
    rows = odd_documents() + [(500, prose(draw, 50) + " " + items[2][1].upper() + ". " + prose(draw, 9)), (501, " ".join(words)),
                              (502, items[7][1][:len(items[7][1]) // 2]), (503, "has two words, yes"), (504, items[4][1] + " " + items[6][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.benchmark_leaks(table(spark, rows), benchmark).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    expected = {(500, 2), (503, 90), (504, 4), (504, 6)}
    if (alike := 1 - 10 / (len(words) + 1)) >= 0.8:
        expected.add((501, 5))
    assert pairs == expected and len(found) == len(pairs), alike
    clean = decontamination.remove_leaks(table(spark, rows), benchmark)
    assert clean.count() == len(rows) - len({d for d, _ in pairs})
    assert decontamination.benchmark_leaks(table(spark, rows), benchmark.limit(0)).count() == 0


def test_hamming_index_returns_all_within_the_radius():
    draw = np.random.default_rng(2)
    known = draw.integers(0, 1 << 63, 200, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in draw.choice(64, k % 24, replace=False)) for k in range(200)], np.uint64)
    queries = known ^ flips
    at, item, distance = decontamination.HammingIndex(known).search(queries)
    every = np.bitwise_count(queries[:, None] ^ known)
    assert {*zip(at.tolist(), item.tolist())} == {*map(tuple, np.argwhere(every <= decontamination.RADIUS).tolist())}
    assert (distance == every[at, item]).all()


def plain_leaks(documents, items):
    """Pairs of which some window of the item's length is similar enough, by comparing every window."""
    words = lambda text: re.findall(r"\w+", (text or "").lower())
    runs = lambda found: [tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))] if found else []
    pairs = Counter()
    for doc_id, text in documents:
        for item_id, item in set(items):
            have, want = runs(words(text)), Counter(runs(words(item)))
            size = sum(want.values())
            windows = (Counter(have[i:i + size]) for i in range(max(1, len(have) - size + 1)))
            if want and any((w & want).total() >= 0.8 * (w | want).total() for w in windows if w):
                pairs[doc_id, item_id] += 1
    return pairs


def test_leaks_equal_comparing_every_window_in_one_block_or_many(spark, monkeypatch):
    draw = random.Random(12)
    items = [(i, prose(draw, draw.randint(8, 60), "abcdefgh")) for i in range(12)] + [(20, None), (21, "")]
    around = lambda text: f"{prose(draw, 50)} {text} {prose(draw, 50)}"
    edited = items[3][1].split()
    edited[len(edited) // 2] = "changed"
    rows = [(i, around(items[i][1])) for i in range(6)] + [(30, around(" ".join(edited))), (31, around(items[1][1] + " " + items[2][1])),
                                                         (32, None), (33, ""), (34, prose(draw, 20_000)), (0, "again")]
    want = plain_leaks(rows, items)
    assert len(want) >= 8
    docs, benchmark = table(spark, rows), spark.createDataFrame(items + items[:2], "item_id bigint, text string")
    for size in (decontamination.PASS_BYTES, 600):
        monkeypatch.setattr(decontamination, "PASS_BYTES", size)
        found = decontamination.benchmark_leaks(docs, benchmark).collect()
        assert Counter((r["doc_id"], r["item_id"]) for r in found) == want
        clean = Counter((r["doc_id"], r["text"]) for r in decontamination.remove_leaks(docs, benchmark).collect())
        assert clean == Counter(r for r in rows if not any(d == r[0] for d, _ in want) or r[1] == "again")
        assert decontamination.benchmark_leaks(docs.limit(0), benchmark).isEmpty() and decontamination.benchmark_leaks(docs, benchmark.limit(0)).isEmpty()


def test_buckets_that_no_mask_divides_are_an_error(spark, monkeypatch):
    # Every bucket comes back as too large.
    monkeypatch.setattr(simhash, "_bucket_links", lambda batches: (
        pa.RecordBatch.from_arrays([b.column(2), b.column(2), b.column(1)], names=["a", "b", "mask"]) for b in batches))
    with pytest.raises(RuntimeError, match="fingerprints still agree"):
        simhash.near_links(spark.createDataFrame([(1,), (2,)], "print bigint"))
