"""Stable assignment of rows to shards by jump consistent hashing.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered in so many parts, which run in parallel.
PARTS = 1024


def jump_path(key: Column, shards: int) -> Column:
    """The shards a key passes through while the ring grows from 1 to ``shards``, ascending.

    The jump after shard ``b`` lands on ``floor((b + 1) / u)``, where ``u`` in
    (0, 1] is drawn from a hash of the key and ``b``. A key's path below ``n``
    is the same for every number of shards, so its last element below ``n`` is
    its shard among ``n``, and a new shard only takes rows into itself.
    """
    def step(path: Column, _: Column) -> Column:
        last = F.element_at(path, -1)
        draw = (F.shiftrightunsigned(F.xxhash64(key, last), 33) + 1) / F.lit(2.0 ** 31)
        jump = F.floor((last + 1) / draw)
        return F.when(last < shards, F.concat(path, F.array(jump))).otherwise(path)

    start = F.array(F.lit(0).cast("bigint"))
    return F.filter(F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step), lambda b: b < shards)


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` among ``shards`` and ``grown_shard`` among one more.

    Null keys count as one key. Existing columns of those names are replaced.
    """
    path = jump_path(F.col(key), shards + 1)
    return (rows.withColumn("grown_shard", F.array_max(path).cast("int"))
            .withColumn("shard", F.array_max(F.filter(path, lambda b: b < shards)).cast("int")))


def number_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``slot``, a gapless number from 0 within each ``shard``.

    Each shard is numbered in PARTS parts dealt out by a hash of the ``order``
    columns; the parts' offsets come from a table of shards x PARTS counts,
    which is why it can be broadcast.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parted.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
               .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("shard", "_part").orderBy(*order)
    numbered = parted.withColumn("_place", F.row_number().over(within))
    return (numbered.join(F.broadcast(offsets), ["shard", "_part"])
            .withColumn("slot", F.col("_offset") + F.col("_place") - 1)
            .drop("_part", "_place", "_offset"))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Where each document goes, and how large it is there.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text counts as
    empty. Repeated rows share a shard and get a slot each. An empty table
    gives an empty result, and further columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = number_slots(assign_shards(sized, "doc_id", shards), ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
