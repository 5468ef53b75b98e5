"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Distinct fingerprints are compared only where they agree under one of a family
of bit masks. The family is built so that any two fingerprints within the
radius agree under at least one mask, so no link is lost.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import text_record
from marketlens.llm.graph import connected_components
from marketlens.session import ensure_checkpoint_dir

SHINGLE = 4
RADIUS = 4
HASH_SEED = 42
# Shingles counted at a time, so that a very long text needs no more memory.
CHUNK = 1 << 15
# Fingerprints of one bucket that a task compares itself; larger buckets are
# divided under a further family of masks first.
BUCKET = 50_000
LEVELS = 3


def fingerprint(text: str) -> tuple[int]:
    """Bits set in over half of the hashes of the text's four-word shingles, as a signed number."""
    words = text.encode().lower().split()
    if not words:
        return (0,)
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends)][:max(1, len(words) - SHINGLE + 1)]
    ends = ends[min(len(words), SHINGLE) - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + CHUNK], ends[at:at + CHUNK])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return (int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0]),)


def covering_masks(level: int, radius: int = RADIUS) -> list[int]:
    """2^(radius+1) - 1 masks, one of which avoids any given ``radius`` bits.

    Every bit gets a vector of radius + 1 binary digits, and mask v keeps the
    bits whose vector has an odd product with v. The vectors of ``radius`` bits
    span too little to meet every v, so some mask leaves all of them out.
    """
    draw = random.Random(level)
    # Every vector serves equally many bits, as far as 64 allows.
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    draw.shuffle(vectors)
    return [sum(((vectors[bit] & v).bit_count() & 1) << bit for bit in range(64)) for v in range(1, 2 ** (radius + 1))]


def _spanning_links(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within the radius that connect what all such links among ``members`` connect."""
    left, right, rest = [], [], members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            near = np.bitwise_count(rest ^ here) <= RADIUS
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), here))
                right.append(found)
                reached.extend(found)
                rest = rest[~near]
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within buckets of rows (bucket, mask, print) that come sorted by bucket.

    Rows of a bucket larger than BUCKET are returned with their mask instead,
    to be divided further.
    """
    def out(a, b, mask):
        return pa.RecordBatch.from_arrays([pa.array(np.asarray(x, np.uint64).view(np.int64)) for x in (a, b, mask)], names=["a", "b", "mask"])

    def solve(bucket, prints):
        starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        sizes = np.diff(np.append(starts, len(bucket)))
        left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        pairs = starts[sizes == 2]
        near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= RADIUS]
        left.append(prints[near])
        right.append(prints[near + 1])
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            for side, found in zip((left, right), _spanning_links(prints[start:start + size])):
                side.append(found)
        a, b = np.concatenate(left), np.concatenate(right)
        return out(a, b, np.zeros(len(a), np.uint64))

    held = None
    large = None
    for batch in batches:
        rows = [batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in range(3)]
        if large is not None:
            more = int(np.searchsorted(rows[0].view(np.int64), large, side="right"))
            if more:
                yield out(rows[2][:more], rows[2][:more], rows[1][:more])
            if more == len(rows[0]):
                continue
            rows, large = [r[more:] for r in rows], None
        if held is not None:
            rows = [np.concatenate(both) for both in zip(held, rows)]
        last = int(np.searchsorted(rows[0].view(np.int64), rows[0].view(np.int64)[-1]))
        if last:
            yield solve(rows[0][:last], rows[2][:last])
        held = [r[last:] for r in rows]
        if len(held[0]) > BUCKET:
            yield out(held[2], held[2], held[1])
            held, large = None, rows[0].view(np.int64)[-1]
    if held is not None:
        yield solve(held[0], held[2])


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect the distinct numbers ``print`` as all pairs within RADIUS bits would.

    At the last level so few bits are left free that a bucket is small by
    itself; should one not be, an error says so.
    """
    waiting, links = prints.select("print", F.lit(0).cast("bigint").alias("mask")), None
    for level in range(LEVELS):
        masks = F.array(*(F.lit(m - (m >> 63 << 64)) for m in covering_masks(level)))
        spread = (waiting.select("print", "mask", F.explode(masks).alias("further"))
                  .select("print", F.col("mask").bitwiseOR(F.col("further")).alias("mask"))
                  .select(F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))).alias("bucket"), "mask", "print"))
        found = (spread.repartition("bucket").sortWithinPartitions("bucket")
                 .mapInArrow(_bucket_links, "a bigint, b bigint, mask bigint").checkpoint())
        here = found.where("mask = 0").select("a", "b")
        links = here if links is None else links.unionByName(here)
        waiting = found.where("mask <> 0").select(F.col("a").alias("print"), "mask").distinct()
        if waiting.isEmpty():
            return links.distinct()
    raise RuntimeError(f"over {BUCKET} fingerprints still agree in all bits that {LEVELS} levels of masks keep")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, print, first_id, first_hash) per document, where first_* name its group's first document.

    Documents are linked if their fingerprints differ in at most RADIUS bits,
    and groups hold all that links reach. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. The first document has the
    smallest id, null ids last, and then the smallest hash of its text.
    """
    ensure_checkpoint_dir(documents.sparkSession, None)
    prints = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                              text_record(fingerprint, {"print": "bigint"})("text")["print"].alias("print")).checkpoint()
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash"))
    distinct = prints.groupBy("print").agg(first.alias("first"))
    components = connected_components(near_links(distinct))
    grouped = (distinct.join(components, distinct["print"] == components["node"], "left")
               .select("print", "first", F.coalesce("component", "print").alias("component")))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    named = grouped.select("print", "component").join(firsts, "component").select(
        "print", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    return prints.join(named, "print")


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest doc_id of its group."""
    return near_duplicates(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first_id").alias("component_id"))


def keep_first(documents: DataFrame) -> DataFrame:
    """One document of each group, with all its columns."""
    key = lambda number, text_hash: {"_number": F.coalesce(number, F.lit(0)), "_unnamed": F.isnull(number), "_text": text_hash}
    firsts = near_duplicates(documents).select("first_id", "first_hash").distinct().withColumns(key(F.col("first_id"), F.col("first_hash")))
    keyed = documents.withColumns(key(F.col("doc_id"), F.xxhash64("text")))
    # Copies under one id are dropped by the columns of the join, so texts are shuffled once.
    names = ["_number", "_unnamed", "_text"]
    return keyed.join(firsts.select(names), names, "left_semi").dropDuplicates(names).select(documents.columns)
