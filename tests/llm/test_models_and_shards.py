"""Sharding laws, the language model's counts and gain, and the pipeline as a whole."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

import corpus_pipeline
from marketlens.llm import language_model, sharding
from tests.llm.rows import odd_documents, prose, table


def test_shards_move_only_into_a_new_one(spark):
    rows = odd_documents() + [(i, "t") for i in range(1000, 4000)]
    got = sharding.shard_documents(table(spark, rows), 24).collect()
    grown = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(table(spark, rows), 25).collect()}
    assert all(r["grown_shard"] in (r["shard"], 24) and grown[r["doc_id"]] == r["grown_shard"] for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 80 < min(map(len, slots.values())) and max(map(len, slots.values())) < 180
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert sharding.shard_documents(table(spark, rows).limit(0), 24).count() == 0


def test_word_counts_and_base_scores(spark):
    rows = odd_documents()
    tokens = lambda text: (text or "").encode().lower().split() + [b"\n"]
    part = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 7
    counts = Counter(w for i, t in rows if part(i) != 2 for w in tokens(t))
    total = sum(counts.values())
    unit = math.log10(total + len(counts) + 1)
    want = Counter((i, part(i) == 2, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total,
                    round(sum(math.log10(counts[w] + 1) - unit for w in tokens(t)), 3)) for i, t in rows)
    got = language_model.score_documents(table(spark, rows)).collect()
    assert Counter((*r[:5], round(r["base_score"], 3)) for r in got) == want
    assert all(-math.inf < r["score"] < 0 for r in got)
    assert language_model.score_documents(table(spark, rows).limit(0)).count() == 0


def test_word_ids_hold_a_hash_and_the_class_of_the_ending():
    """Made-up texts of letters, punctuation, blanks and characters of several bytes."""
    draw = random.Random(6)
    texts = ["".join(draw.choices("aAbZé漢 \t\n\r\x0b\x0c.,;:!?\"')(\x00\xa0\x1c", k=draw.randint(0, 25))) for _ in range(3000)]
    for text in [None, *texts]:
        words = (text or "").encode().lower().split() + [b"\n"]
        endings = [zlib.crc32(w.rstrip(b".,;:!?\"')")[-2:]) % 32 for w in words]
        assert [i % (1 << 64) for i in language_model.word_ids(text).tolist()] == [
            xxhash.xxh3_64_intdigest(w) // 32 * 32 + e for w, e in zip(words, endings)]


def test_gradients_are_summed_by_row_in_every_batch():
    random_numbers = np.random.default_rng(3)
    for distinct in (1, 3, 90, 5000):
        rows, bounds = random_numbers.integers(0, distinct, 2500), np.array([0, 1000, 2000, 2500])
        found = list(language_model._row_uses(rows, bounds))
        assert len(found) == 3
        for begin, end, (own, places) in zip(bounds, bounds[1:], found):
            values = np.zeros((end - begin + 1, 4))
            values[:-1] = random_numbers.random((end - begin, 4))
            want = np.zeros((distinct, 4))
            np.add.at(want, rows[begin:end], values[:-1])
            assert sorted(own) == np.unique(rows[begin:end]).tolist()
            np.testing.assert_allclose(language_model._sums(values, places), want[own])


def test_training_learns_what_follows_what(spark, monkeypatch):
    """Made-up chains of words: the next word depends on the one before."""
    draw, rows = random.Random(2), []
    for i in range(700):
        at, words = draw.randrange(50), []
        for _ in range(120):
            words.append(f"w{at}")
            at = (at * 7 + draw.choice((1, 2))) % 50
        rows.append((i, " ".join(words)))
    held = lambda: language_model.score_documents(table(spark, rows)).where("held_out").selectExpr("sum(score) / sum(n_tokens)").first()[0]
    trained = held()
    monkeypatch.setattr(language_model, "ROUNDS", 0)
    assert trained > held() + 0.5


def test_training_tells_words_apart_beyond_the_most_frequent(spark, monkeypatch):
    """Made-up pairs of words, all equally frequent: the first of a pair settles the second."""
    draw, rows = random.Random(4), []
    pairs = 2 * language_model.HEAD
    for i in range(1400):
        firsts = [draw.randrange(pairs) for _ in range(100)]
        rows.append((i, " ".join(f"a{n}xx b{n}xx" for n in firsts)))
    held = lambda: language_model.score_documents(table(spark, rows)).where("held_out").selectExpr("sum(score) / sum(n_tokens)").first()[0]
    trained = held()
    monkeypatch.setattr(language_model, "ROUNDS", 0)
    # One class of endings holds all rarer words, so only steps within it can tell them apart.
    assert trained > held() + 0.6


def test_probabilities_after_a_word_sum_to_one(spark):
    """All training words and the unknown words of every class of endings, after one made-up word."""
    draw = random.Random(6)
    rows = [(i, " ".join(f"{draw.randrange(4000)}x{draw.randrange(4000) % 97}" if draw.random() < 0.3 else f"w{draw.randrange(2000)}"
                         for _ in range(200))) for i in range(300)]
    documents = table(spark, rows)
    vocabulary = language_model.gather_vocabulary(language_model.count_words(documents).cache())
    weights = language_model.train_round(documents, vocabulary, language_model.Weights.from_counts(vocabulary))
    before = language_model.word_ids("w7")[:1]
    unknown = np.arange(language_model.ENDINGS) + (1 << 40)
    assert len(vocabulary.words) == vocabulary.distinct and not np.isin(unknown, vocabulary.words).any()
    logs = lambda texts: np.array([row[3] for row in language_model._score(texts, vocabulary, weights)])
    after = lambda words: 10 ** (logs([np.append(before, w) for w in words]) - logs([before]))
    total = after(vocabulary.words).sum() + (after(unknown) * vocabulary.unknown_share).sum()
    assert abs(total - 1) < 0.005


def test_pipeline_keeps_clean_documents_and_applies_every_stage(spark, tmp_path):
    draw = random.Random(9)
    clean = [(i, prose(draw, 150, "abcdefghijklm")) for i in range(20)]
    item = prose(draw, 40, "nopqrstuv")
    # A made-up credential.
    rows = clean + [(30, clean[3][1]), (31, "too short"), (32, clean[1][1][:200] + " " + item + " " + prose(draw, 90)), (33, None),
                    (34, prose(draw, 100, "ghijklmno") + " token = 0123456789abcdef0123")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [*range(20), 34]
    assert all(got[i]["text"] == t and got[i]["ids"] for i, t in clean)
    assert got[34]["text"].endswith(" [secret]")
