"""Exact removal of long byte strings that occur more than once in a corpus.

The method is induced sorting of suffixes, arranged for many machines:

1. Every string of MATCH bytes has one sample position, found from its content
   alone, so equal strings have equal samples. Where all that surrounds a
   sample occurs twice as a whole, the strings around it are settled at once.
2. The other samples' suffixes are sorted by Spark's external sort.
3. The order and the common prefixes of the suffixes before each sample are
   induced from those, one preceding byte at a time. A string is repeated if
   its suffix shares MATCH bytes with a neighbour.

Strings are judged on the input, and matches never cross texts. Offsets are
UTF-8 bytes, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import MIX
from marketlens.session import ensure_checkpoint_dir

MATCH = 400
# Bytes that decide whether a place is a sample; equal samples share at least these.
GRAM = 100
REACH = MATCH - GRAM + 1
# Strings looked at in one go within a long text.
CHUNK = 1 << 20
PLACE_BITS = np.uint64(21)
# Samples of one kind that a task sorts in memory; the strings of larger kinds
# are hashed and counted one by one instead.
KIND = 40_000

BASE = 0x2545F4914F6CDD1D
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
ID = "doc_id bigint, text_hash bigint"
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(count: int) -> list[np.ndarray]:
    """BASE and its inverse modulo 2^64 to the powers below ``count``."""
    if len(_powers[0]) < count:
        size = 1 << (count - 1).bit_length()
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


class RollingHash:
    """Hashes of any stretches of a byte string."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.down[start]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX
        return mixed ^ (mixed >> np.uint64(29))


def samples(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(first, last, sample, kind, whole) of the strings that share each sample.

    ``first`` and ``last`` are the starts of the outermost strings, ``kind``
    hashes the GRAM bytes at the sample, and ``whole`` all bytes of the strings.
    """
    for begin in range(0, len(data) - MATCH + 1, CHUNK):
        part = data[begin:begin + CHUNK + MATCH - 1]
        strings = len(part) - MATCH + 1
        grams = strings + REACH - 1
        rolling = RollingHash(part)
        hashes = rolling.of(slice(0, grams), slice(GRAM, GRAM + grams))
        # The leftmost smallest hash among each string's grams, by running minima over blocks.
        ranked = np.full(-(-grams // REACH) * REACH, ~np.uint64(0))
        ranked[:grams] = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(grams, dtype=np.uint64)
        blocks = ranked.reshape(-1, REACH)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(back[:strings], ahead[REACH - 1:REACH - 1 + strings])
        place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.append(first[1:], strings) - 1
        place = place[first]
        whole = rolling.of(first, last + MATCH) + (place - first).astype(np.uint64) * MIX + (last - first).astype(np.uint64)
        yield first + begin, last + begin, place + begin, hashes[place].view(np.int64), whole.view(np.int64)


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_hash", "first", "last", "sample", "kind", "whole"]
    for batch in batches:
        found, owners = [], []
        for row, text in enumerate(batch.column(2)):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            for part in samples(data):
                found.append(part)
                owners.append(np.full(len(part[0]), row))
        if found:
            owner = pa.array(np.concatenate(owners))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), *(
                pa.array(np.concatenate(c)) for c in zip(*found))], names=names)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before (backwards) and after each wanted sample, as far as its strings reach."""
    names = ["doc_id", "text_hash", "sample", "kind", "before", "after"]
    for batch in batches:
        owners, rows = [], []
        for row, (text, wanted) in enumerate(zip(batch.column(2), batch.column(3))):
            data = text.as_py().encode()
            for s in wanted.as_py():
                owners.append(row)
                rows.append((s["sample"], s["kind"], data[s["first"]:s["sample"]][::-1], data[s["sample"]:s["last"] + MATCH]))
        if rows:
            sample, kind, before, after = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(owners)), batch.column(1).take(pa.array(owners)), pa.array(sample, pa.int64()),
                pa.array(kind, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary())], names=names)


def _matrix(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows padded with zeros, and their lengths."""
    lengths = strings.to_pylist()
    width = max(1, max(map(len, lengths)))
    rows = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in lengths), np.uint8).reshape(-1, width)
    return rows, np.fromiter(map(len, lengths), np.int64, len(lengths))


def induce(kinds: np.ndarray, before: pa.Array, after: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How far before its sample the nearest and the furthest repeated string of each row starts; -1 if none is.

    Rows come sorted by kind and by the bytes after the sample. ``shared`` holds
    the bytes that a suffix shares with the one above it.
    """
    left, left_sizes = _matrix(before)
    right, right_sizes = _matrix(after)
    count = len(kinds)
    nearest, furthest = np.full(count, -1), np.full(count, -1)
    group = np.concatenate([[0], np.cumsum(kinds[1:] != kinds[:-1])])
    shared = np.zeros(count, np.int64)
    for at in range(1, count, 4096):  # in steps, for the memory of the comparison
        rows = np.arange(at, min(count, at + 4096))
        differ = right[rows] != right[rows - 1]
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), right.shape[1])
        shared[rows] = np.where(group[rows] == group[rows - 1], np.minimum(same, np.minimum(right_sizes[rows], right_sizes[rows - 1])), 0)
    order = np.arange(count)
    for step in range(left.shape[1] + 1):
        if step:
            # Suffixes go on while their sample has strings this far before it
            # and the bytes still to come could complete a match.
            best = np.maximum(shared, np.append(shared[1:], 0))
            going = np.flatnonzero((left_sizes[order] >= step) & (best + left_sizes[order] - step + 1 >= MATCH))
            if len(going) < 2:
                break
            value = group[order[going]] * 256 + left[order[going], step - 1]
            ranks = np.argsort(value, kind="stable")
            going, value = going[ranks], value[ranks]
            joined = np.flatnonzero(value[1:] == value[:-1])
            bounds = np.column_stack([going[joined] + 1, going[joined + 1] + 1]).ravel()
            least = np.minimum.reduceat(np.append(shared, 0), bounds)[::2] if len(bounds) else shared[:0]
            order, shared = order[going], np.zeros(len(going), np.int64)
            shared[joined + 1] = least + 1
        hits = np.flatnonzero(shared >= MATCH)
        hits = order[np.union1d(hits, hits - 1)]
        nearest[hits] = np.where(nearest[hits] < 0, step, nearest[hits])
        furthest[hits] = step
    return nearest, furthest


SPAN_NAMES = ["doc_id", "text_hash", "start", "end", "string"]


def _repeated_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings, from surroundings that come sorted by kind and following bytes.

    Every string of a kind with over KIND rows is returned with its hash in
    ``string``, to be counted elsewhere.
    """
    def solved(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        column = lambda name: rows.column(name).chunk(0) if rows.column(name).num_chunks == 1 else pa.concat_arrays(rows.column(name).chunks)
        near, far = induce(rows["kind"].to_numpy(), column("before"), column("after"))
        hit = np.flatnonzero(far >= 0)
        sample = rows["sample"].to_numpy()[hit]
        return pa.RecordBatch.from_arrays([
            column("doc_id").take(pa.array(hit)), column("text_hash").take(pa.array(hit)), pa.array(sample - far[hit]),
            pa.array(sample - near[hit] + MATCH), pa.nulls(len(hit), pa.int64())], names=SPAN_NAMES)

    def single(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for row in rows.to_pylist():
            data = np.frombuffer(row["before"][::-1] + row["after"], np.uint8)
            count = len(data) - MATCH + 1
            start = row["sample"] - len(row["before"]) + np.arange(count)
            strings = RollingHash(data).of(slice(0, count), slice(MATCH, MATCH + count)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array([row["doc_id"]] * count, pa.int64()), pa.array([row["text_hash"]] * count, pa.int64()),
                pa.array(start), pa.array(start + MATCH), pa.array(strings)], names=SPAN_NAMES)

    held, large = None, None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if large is not None:
            more = int((rows["kind"].to_numpy() == large).sum())
            yield from single(rows.slice(0, more))
            rows = rows.slice(more)
            if not rows.num_rows:
                continue
            large = None
        held = rows if held is None else pa.concat_tables([held, rows])
        kinds = held["kind"].to_numpy()
        cut = int(np.flatnonzero(kinds == kinds[-1])[0])
        if cut and held.num_rows >= KIND // 4:
            yield solved(held.slice(0, cut))
            held = held.slice(cut)
        if not cut and held.num_rows > KIND:
            yield from single(held)
            held, large = None, kinds[-1]
    if held is not None and held.num_rows:
        yield solved(held)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, end) of stretches whose every MATCH-byte string starts elsewhere too.

    Stretches of one text may overlap. Rows equal in id and text are told apart
    by nothing, but then all their long strings are repeated anyway.
    """
    ensure_checkpoint_dir(documents.sparkSession, None)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(F.octet_length("text") >= MATCH)
    found = texts.mapInArrow(_sample_rows, f"{ID}, first bigint, last bigint, sample bigint, kind bigint, whole bigint")
    kind = Window.partitionBy("kind")
    ordered = kind.orderBy("whole", "doc_id")
    marked = found.select(
        "*", F.lag("whole").over(ordered).eqNullSafe(F.col("whole")).alias("seen"),
        F.lead("whole").over(ordered).eqNullSafe(F.col("whole")).alias("follows"),
        (F.min("whole").over(kind) < F.max("whole").over(kind)).alias("several"),
    ).where("seen or follows or several").drop("whole").checkpoint()
    settled = marked.where("seen or follows").select("doc_id", "text_hash", F.col("first").alias("start"), (F.col("last") + MATCH).alias("end"))

    wanted = (marked.where("several and not seen").groupBy("doc_id", "text_hash")
              .agg(F.collect_list(F.struct("first", "last", "sample", "kind")).alias("wanted")))
    around = (same_text(texts, wanted).select(texts["doc_id"], texts["text_hash"], "text", "wanted")
              .mapInArrow(_surroundings, f"{ID}, sample bigint, kind bigint, before binary, after binary"))
    induced = (around.repartition("kind").sortWithinPartitions("kind", "after")
               .mapInArrow(_repeated_around, f"{ID}, start bigint, end bigint, string bigint").checkpoint())
    single = induced.where("string is not null")
    twice = single.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    spans = settled.unionByName(induced.where("string is null").drop("string"))
    return spans.unionByName(single.join(twice, "string", "left_semi").drop("string"))


def same_text(texts: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the id, which may be null, and the text's hash."""
    return texts.join(other, texts["doc_id"].eqNullSafe(other["doc_id"]) & (texts["text_hash"] == other["text_hash"]), how)


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, found in zip(texts, spans):
        data, at, parts = (text.as_py() or "").encode(), 0, []
        runs = merge([(s["start"], s["end"]) for s in found.as_py() or ()])
        for start, end in runs:
            parts.append(data[at:start])
            at = end
        kept.append(b"".join(parts) + data[at:])
        removed.append([{"start": a, "end": b} for a, b in runs])
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, span)], names=["kept", "removed"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, removed) per document: the bytes that stay and the maximal runs taken out.

    Every copy of a repeated string goes, the first included. A null text
    counts as empty; texts under MATCH bytes stay whole.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    spans = repeated_spans(documents).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cut = F.arrow_udf(_cut, "struct<kept: binary, removed: array<struct<start: bigint, end: bigint>>>")
    return (same_text(texts, spans, "left")
            .select(texts["doc_id"], F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), cut("text", "spans").alias("cut"))
            .select("doc_id", "n_bytes", "cut.*"))


def repeats_report(documents: DataFrame) -> DataFrame:
    """How much of each document is repeated, with a digest of what stays."""
    return remove_repeats(documents).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
