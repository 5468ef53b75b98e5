"""Benchmark items inside documents.

Every item is compared with the windows of a document that hold as many words
as it does. SimHash fingerprints of those windows are looked up in an index of
fingerprint blocks that returns every item within RADIUS differing bits, and
the exact similarity of five-word shingles, counted with repeats, decides.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import ngram_hashes, stored, text_records

SHINGLE = 5
MIN_SIMILARITY = 0.8
# At similarity 0.8 about 10 of 64 bits differ, with a deviation of about 3.
RADIUS = 20
# Of seven blocks, one differs in at most 20 // 7 = 2 bits.
BLOCKS = np.array_split(np.arange(64), 7)
BLOCK_RADIUS = RADIUS // len(BLOCKS)
# Bytes of benchmark text that one pass over the documents carries to every task.
PASS_BYTES = 8 << 20

WORDS = re.compile(r"[^\W_]+")
FIELDS = {"item": "int", "start": "int", "end": "int", "distance": "int", "similarity": "double"}


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the lower-case words of letters and digits."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, WORDS.findall(text.lower())), np.uint64)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all five-word shingles; fewer words are one shingle, and none have none."""
    return ngram_hashes(words, min(SHINGLE, max(1, len(words))))


def window_fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` shingles: a bit is 1 if set in over half of them."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, dtype=np.int32, out=sums[1:])
    ones = 2 * (sums[size:] - sums[:-size]) > size
    return np.packbits(ones, axis=1, bitorder="little").view(np.uint64).ravel()


def similarity(a: Counter, b: Counter) -> float:
    """Shared over all shingles, counting repeats."""
    shared = sum((a & b).values())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


class HammingIndex:
    """Finds all fingerprints within RADIUS bits of given ones, by blocks that nearly agree."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        self.blocks = []
        for bits in BLOCKS:
            first, width = np.uint64(bits[0]), len(bits)
            near = np.array([sum(1 << b for b in flip) for k in range(BLOCK_RADIUS + 1)
                             for flip in combinations(range(width), k)], np.uint64)
            mask = np.uint64((1 << width) - 1)
            values = (fingerprints >> first) & mask
            order = np.argsort(values, kind="stable")
            bounds = np.searchsorted(values[order], np.arange((1 << width) + 1, dtype=np.uint64))
            self.blocks.append((first, mask, near, order, bounds))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query places, fingerprint places and distances of all pairs within the radius."""
        pairs = []
        for first, mask, near, order, bounds in self.blocks:
            values = (((queries >> first) & mask)[:, None] ^ near).ravel().astype(np.int64)
            starts, counts = bounds[values], bounds[values + 1] - bounds[values]
            query = np.repeat(np.repeat(np.arange(len(queries)), len(near)), counts)
            inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            pairs.append(query * len(self.fingerprints) + order[np.repeat(starts, counts) + inside])
        query, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.fingerprints))
        distance = np.bitwise_count(queries[query] ^ self.fingerprints[item]).astype(np.int64)
        close = distance <= RADIUS
        return query[close], item[close], distance[close]


class BenchmarkIndex:
    """A block of benchmark texts, ready to be found in documents."""

    def __init__(self, texts: list[str]):
        self.texts = texts

    def __reduce__(self):
        return BenchmarkIndex, (self.texts,)

    @cached_property
    def _items(self) -> dict[int, tuple[list[int], list[Counter], HammingIndex]]:
        """By number of words: item numbers, their shingles, and their fingerprints' index."""
        groups = defaultdict(list)
        for number, text in enumerate(self.texts):
            if len(words := word_hashes(text)):
                groups[len(words)].append((number, shingles(words)))
        return {size: ([n for n, _ in items], [Counter(s.tolist()) for _, s in items],
                       HammingIndex(np.concatenate([window_fingerprints(s, len(s)) for _, s in items])))
                for size, items in groups.items()}

    @cached_property
    def _known(self) -> tuple[dict[int, np.ndarray], dict[int, set[int]]]:
        """All items' shingles by shingle length, sorted, and the item sizes that hold each."""
        sizes = defaultdict(set)
        by_length = defaultdict(set)
        for size, (_, counters, _) in self._items.items():
            for counter in counters:
                by_length[min(size, SHINGLE)].update(counter)
                for shingle in counter:
                    sizes[shingle].add(size)
        return {n: np.array(sorted(s), np.uint64) for n, s in by_length.items()}, sizes

    def find(self, text: str) -> list[tuple]:
        """FIELDS of the best window of each item that ``text`` holds, in words from ``start`` to ``end``.

        Only windows that share a shingle with an item of their size can reach
        the similarity, so all others are passed over.
        """
        words = word_hashes(text)
        best: dict[int, tuple] = {}
        by_length, holders = self._known
        for length, known in by_length.items():
            hashes = ngram_hashes(words, length)
            if not len(hashes):
                continue
            places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hits = np.flatnonzero(known[places] == hashes)
            near = defaultdict(list)
            for hit in hits.tolist():
                for size in holders[int(hashes[hit])]:
                    near[size].append(hit)
            for size, found in near.items():
                self._compare(hashes, size, size - length + 1, np.array(found), best)
        return sorted(best.values())

    def _compare(self, hashes: np.ndarray, size: int, width: int, hits: np.ndarray, best: dict[int, tuple]) -> None:
        """Put the best windows of ``width`` shingles around ``hits`` into ``best``."""
        numbers, counters, index = self._items[size]
        last = len(hashes) - width
        if last < 0:
            # A text shorter than the item is one window.
            width, last = len(hashes), 0
        breaks = np.flatnonzero(np.diff(hits) > width) + 1
        for group in np.split(hits, breaks):
            first = max(0, int(group[0]) - width + 1)
            region = hashes[first:min(last, int(group[-1])) + width]
            for at, item, distance in zip(*(x.tolist() for x in index.search(window_fingerprints(region, width)))):
                alike = similarity(Counter(region[at:at + width].tolist()), counters[item])
                number, start = numbers[item], first + at
                if alike >= MIN_SIMILARITY and (number not in best or (-alike, start) < (-best[number][4], best[number][1])):
                    best[number] = (number, start, start + width + size - (size - min(size, SHINGLE) + 1), distance, alike)


def benchmark_passes(benchmark: DataFrame) -> Iterator[tuple[list, BenchmarkIndex, bool]]:
    """The distinct benchmark rows in blocks of about PASS_BYTES of text, each with its ids, and whether it is the only one."""
    rows = benchmark.where("text is not null").select("item_id", "text").distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + 2 * total // PASS_BYTES if total > PASS_BYTES else 1
    for i in range(passes):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i) if passes > 1 else rows
        if found := sorted(block.collect(), key=lambda r: (r["item_id"] is None, r["item_id"], r["text"])):
            yield [r["item_id"] for r in found], BenchmarkIndex([r["text"] for r in found]), passes == 1


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it, with the best window.

    ``start`` and ``end`` count words of letters and digits. Null and empty
    texts hold nothing and are held by nothing; an item with fewer than five
    words is compared as one shingle. Repeated documents give repeated rows,
    repeated benchmark rows count once. If either table is empty, so is the
    result; further columns are ignored. Of a large benchmark one block at a
    time is held, and its matches are stored before the next is read.
    """
    spark = documents.sparkSession
    found = []
    for ids, index, only in benchmark_passes(benchmark):
        names = F.from_json(F.lit(json.dumps(ids)), "array<bigint>")
        hits = documents.select("doc_id", F.inline(text_records(index.find, FIELDS)("text")))
        hits = hits.select("doc_id", F.get(names, F.col("item")).alias("item_id"), "start", "end", "distance", "similarity")
        found.append(hits if only else stored(hits))
    empty = spark.createDataFrame([], "doc_id bigint, item_id bigint, start int, end int, distance int, similarity double")
    return reduce(DataFrame.unionByName, found) if found else empty


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for _, index, only in benchmark_passes(benchmark):
        clean = documents.where(F.size(text_records(index.find, FIELDS)("text")) == 0)
        documents = clean if only else stored(clean)
    return documents
