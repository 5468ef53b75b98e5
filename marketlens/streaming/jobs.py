"""Structured Streaming jobs that keep marketplace aggregates current.

Each job reads a table folder as a file stream with its declared schema,
aggregates in Spark's state store (update mode) and hands every
micro-batch's changed rows to an ``UpsertLog``. Progress lives in the
checkpoint folder, so a restarted job resumes from the last committed
batch: Spark replays an uncommitted batch with the same id and data, and
the log overwrites that batch's folder, so no row is lost or counted twice.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.columns import is_valid_status, line_revenue, money
from marketlens.sources.snapshots import exists, list_names
from marketlens.sources.tables import SCHEMAS


def stream_source(spark: SparkSession, path: str) -> str:
    """A folder streams every file in it; a single file is wrapped in a one-file glob."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hp).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source(spark, path))


class UpsertLog:
    """A table kept as one Parquet folder per micro-batch of changed rows.

    Writing a batch overwrites only that batch's folder, so a replayed
    batch replaces its earlier attempt. Reading keeps, per key, the row of
    the latest batch (an aggregate, so a hot key is merged map-side).

    Every ``merge_every`` batches the whole table is written once more under
    ``_merged``. Reading starts from the newest such copy, so it never takes
    more than one copy and ``merge_every`` batches. Nothing is deleted: folders
    of batches up to the newest copy, and older copies, are no longer read and
    may be removed by whoever owns the storage.
    """

    def __init__(self, path: str, keys: list[str], merge_every: int = 50):
        self.path = path
        self.keys = keys
        self.merge_every = merge_every

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._folder(self.path, batch_id))
        if (batch_id + 1) % self.merge_every == 0:
            # A replayed batch starts from the copy before its own.
            merged = self._latest(df.sparkSession, df.schema, batch_id)
            merged.write.mode("overwrite").parquet(self._folder(self._copies, batch_id))

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return self._latest(spark, schema)

    @property
    def _copies(self) -> str:
        return os.path.join(self.path, "_merged")

    @staticmethod
    def _folder(root: str, batch_id: int) -> str:
        return os.path.join(root, f"batch_id={batch_id}")

    @staticmethod
    def _batches(spark: SparkSession, root: str) -> list[int]:
        return sorted(int(name.partition("=")[2]) for name in list_names(spark, root) if name.startswith("batch_id="))

    def _latest(self, spark: SparkSession, schema: T.StructType, before: int | None = None) -> DataFrame:
        """The newest row of each key, from a finished copy of a batch under ``before`` and the batches after it."""
        copies = [b for b in self._batches(spark, self._copies) if before is None or b < before]
        start = next((b for b in reversed(copies) if exists(spark, os.path.join(self._folder(self._copies, b), "_SUCCESS"))), -1)
        later = [self._folder(self.path, b) for b in self._batches(spark, self.path) if b > start]
        parts = [spark.read.schema(schema).option("basePath", root).parquet(*folders) for root, folders in (
            (self._copies, [self._folder(self._copies, start)] if start >= 0 else []), (self.path, later)) if folders]
        if not parts:
            return spark.createDataFrame([], schema)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = reduce(DataFrame.unionByName, parts).groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*schema.fieldNames())


def _start(agg: DataFrame, log: UpsertLog, checkpoint: str, name: str) -> StreamingQuery:
    return (
        agg.writeStream.outputMode("update")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.write_batch)
        .start()
    )


def daily_sales_stream(spark: SparkSession, source: str, log: UpsertLog, checkpoint: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Valid revenue and orders per calendar day, whenever the orders arrive.

    The state is one row per day, so it needs no watermark, which would drop
    late orders.
    """
    orders = read_stream(spark, source, "purchases", files_per_batch).where(is_valid_status("status"))
    agg = (
        orders.groupBy(F.to_date("created_at").alias("order_date"))
        .agg(F.sum(money("total_amount")).alias("_rev"), F.count(F.lit(1)).alias("order_count"))
        .select(
            "order_date",
            F.col("_rev").cast("double").alias("revenue"),
            "order_count",
        )
    )
    return _start(agg, log, checkpoint, "daily_sales")


def vendor_sales_stream(spark: SparkSession, source: str, log: UpsertLog, checkpoint: str,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Running line count, units and line revenue per line vendor_id; every source row counts."""
    lines = read_stream(spark, source, "order_lines", files_per_batch)
    agg = lines.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_revenue()).cast("double").alias("revenue"),
    )
    return _start(agg, log, checkpoint, "vendor_sales")


def stock_receipts_stream(spark: SparkSession, source: str, log: UpsertLog, checkpoint: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Units received per product, each receipt id counted once across the whole stream.

    The state store keeps every id seen, on local disk with its changes in the
    checkpoint, so neither a late receipt nor a late repeat is miscounted.
    """
    receipts = read_stream(spark, source, "stock_receipts", files_per_batch)
    agg = (
        receipts.dropDuplicates(["receipt_id"])
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.sum("quantity").alias("units_received"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return _start(agg, log, checkpoint, "stock_receipts")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Process everything available now, then stop (progress stays in the checkpoint)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


DAILY_SALES_SCHEMA = _struct(("order_date", T.DateType()), ("revenue", T.DoubleType()), ("order_count", T.LongType()))
VENDOR_SALES_SCHEMA = _struct(
    ("vendor_id", T.LongType()), ("line_count", T.LongType()), ("units", T.LongType()), ("revenue", T.DoubleType())
)
STOCK_RECEIPTS_SCHEMA = _struct(
    ("product_id", T.LongType()), ("receipts", T.LongType()), ("units_received", T.LongType()),
    ("last_received_at", T.TimestampNTZType()),
)
