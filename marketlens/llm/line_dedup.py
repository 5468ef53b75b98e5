"""Removal of lines that an earlier document of the corpus holds already.

Only hashes of lines are shuffled: dealt out by ranges of the hash and sorted
by document and position, so that the first occurrence of a line comes ahead of
its copies. What comes back to a document is a bitmap of the lines to keep.
Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import digest, stored

BLANK = " \t\n\x0b\x0c\r"
# Shorter lines are never removed: code points, blanks at both ends left out.
SHORTEST = 10
# Lines this frequent are settled without a shuffle. Every other line makes up less than a
# thousandth of all, so a range of hashes never has to be larger than that.
FREQUENT = 1000
WORD = 64


def line_key(line: Column) -> Column:
    """What equal lines share: the line without outer blanks, with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANK))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Lower-casing is far quicker than translating, and the same for plain ASCII.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, upper, upper.lower()))


def _lines(documents: DataFrame) -> DataFrame:
    """Every line that may be a copy: its document, position and 96-bit hash."""
    text = F.coalesce("text", F.lit(""))
    lines = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("position", "line"))
    keyed = lines.select("doc_id", "text_hash", "position", line_key(F.col("line")).alias("key"))
    return keyed.where(F.char_length("key") >= SHORTEST).select(
        "doc_id", "text_hash", "position", F.xxhash64("key").alias("line_hash"), F.hash("key").alias("check"))


def _frequent(lines: DataFrame) -> list[int]:
    """Hashes of up to FREQUENT lines, with every one among them that makes up more than a thousandth of all.

    The sketches of all tasks are merged in two steps, so that no task reads very many of them.
    """
    parts = lines.groupBy(F.pmod(F.spark_partition_id(), F.lit(256)).alias("part")).agg(
        F.expr("approx_top_k_accumulate(line_hash, 8192)").alias("sketch"))
    found = parts.groupBy(F.lit("all")).agg(F.expr("approx_top_k_combine(sketch, 8192)").alias("sketch")).select(
        F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})").alias("top")).first()
    return [item["item"] for item in found["top"] if item["count"] > 1] if found else []


def keep_bitmaps(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, keep) for every document that loses lines.

    ``keep`` maps the number of a word of 64 lines to its bits, one for each
    line that stays; words that stay whole are left out. A line stays in the
    document with the smallest id that holds it (a null id is the smallest),
    however often it occurs there.
    """
    lines = stored(_lines(documents))  # Read several times below, while the texts are cut into lines once.
    frequent = _frequent(lines)
    is_frequent = F.col("line_hash").isin(frequent) if frequent else F.lit(False)
    key = ["line_hash", "check"]

    ranged = lines.where(~is_frequent).repartitionByRange(*key)
    first = F.first("doc_id").over(Window.partitionBy(*key).orderBy("doc_id", "position"))
    copies = ranged.withColumn("first", first)

    # Minima are combined before the shuffle, so a line found everywhere is one row per task.
    common = lines.where(is_frequent)
    owners = common.groupBy(*key).agg(F.min(F.struct("doc_id"))["doc_id"].alias("first"))
    copies = copies.unionByName(common.join(F.broadcast(owners), key))

    dropped = copies.where(~F.col("doc_id").eqNullSafe(F.col("first")))
    bit = F.expr(f"shiftleft(1L, position % {WORD})")
    words = dropped.groupBy("doc_id", "text_hash", F.floor(F.col("position") / WORD).cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """The elements of ``lines`` whose bit is set in ``keep``."""
    word = lambda i: F.coalesce(F.try_element_at(keep, F.floor(i / WORD).cast("int")), F.lit(-1).cast("bigint"))
    return F.filter(lines, lambda _, i: F.getbit(word(i), i % WORD) == 1)


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with only the lines that stay in ``text``, and ``n_lines`` and ``n_dropped``.

    A null text counts as one empty line and becomes empty. Rows of one id are
    one document, so they keep the lines they share; repeated rows stay
    repeated. An empty table gives an empty result. Columns named ``n_lines``
    or ``n_dropped`` are replaced; all others stay.
    """
    text = F.coalesce("text", F.lit(""))
    keep = keep_bitmaps(documents).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("keep").alias("_keep"))
    joined = documents.withColumn("text", text).join(
        keep, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash")), "left")
    lines = F.split("text", "\n")
    kept = joined.withColumn("n_lines", F.size(lines).cast("bigint")).withColumn(
        "_kept", F.when(F.col("_keep").isNotNull(), kept_lines(lines, F.col("_keep"))))
    return (kept.withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size("_kept"), F.lit(0)).cast("bigint"))
            .withColumn("text", F.coalesce(F.array_join("_kept", "\n"), F.col("text")))
            .drop("_doc_id", "_text_hash", "_keep", "_kept"))


def line_report(documents: DataFrame) -> DataFrame:
    """Per document: its lines, how many go, and a digest of the text that stays."""
    return drop_repeated_lines(documents.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))
