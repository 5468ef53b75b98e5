"""Streams give the batch answer after stopping and resuming from their checkpoint."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import sales
from marketlens.sources.tables import load_marketplace
from marketlens.streaming import jobs as streams
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _split(spark, table_df, order_col, parts, folder):
    """Write the table as ``parts`` files in arrival order, returning their paths in order."""
    ranked = table_df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(files, upto, source):
    for p in files[:upto]:
        name = os.path.basename(p)
        target = os.path.join(source, f"{name}.parquet")
        if not os.path.exists(target):
            data = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            os.link(os.path.join(p, data), target)


def _run(spark, starter, files, schema, keys):
    work = tempfile.mkdtemp(prefix="stream-", dir=os.path.dirname(files[0]))
    source = os.path.join(work, "source")
    os.makedirs(source)
    log = streams.UpsertLog(os.path.join(work, "table"), keys)
    ck = os.path.join(work, "checkpoint")
    half = len(files) // 2
    _stage(files, half, source)
    streams.run_until_caught_up(starter(spark, source, log, ck, files_per_batch=1))
    _stage(files, len(files), source)
    streams.run_until_caught_up(starter(spark, source, log, ck, files_per_batch=1))
    return log.read(spark, schema)


def test_daily_sales_survives_restart(spark, tmp_path):
    m = load_marketplace(spark, data_dir("sf0.001"))
    files = _split(spark, m.purchases, "order_id", 6, str(tmp_path))
    got = _run(spark, streams.daily_sales_stream, files, streams.DAILY_SALES_SCHEMA, ["order_date"])
    assert_same_rows(got.collect(), sales.daily_sales(m).collect())


def test_stock_receipts_counts_each_receipt_once(spark, tmp_path):
    m = load_marketplace(spark, data_dir("odd"))
    files = _split(spark, m.stock_receipts, "receipt_id", 5, str(tmp_path))
    got = _run(spark, streams.stock_receipts_stream, files, streams.STOCK_RECEIPTS_SCHEMA, ["product_id"])
    expected = m.stock_receipts.dropDuplicates(["receipt_id"]).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("quantity").alias("units_received"),
        F.max("received_at").alias("last_received_at"),
    )
    assert_same_rows(got.collect(), expected.collect())


def test_vendor_sales_counts_repeated_lines(spark, tmp_path):
    m = load_marketplace(spark, data_dir("odd"))
    files = _split(spark, m.order_lines, "order_id", 4, str(tmp_path))
    got = _run(spark, streams.vendor_sales_stream, files, streams.VENDOR_SALES_SCHEMA, ["vendor_id"])
    expected = m.order_lines.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"),
        F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("price_per_unit").cast("decimal(18,2)")).cast("double").alias("revenue"),
    )
    assert_same_rows(got.collect(), expected.collect())


def test_rows_far_out_of_time_order_all_count(spark, tmp_path):
    """Files dealt out by amount hold rows of all days."""
    m = load_marketplace(spark, data_dir("odd"))
    files = _split(spark, m.purchases, "total_amount", 6, str(tmp_path))
    got = _run(spark, streams.daily_sales_stream, files, streams.DAILY_SALES_SCHEMA, ["order_date"])
    assert_same_rows(got.collect(), sales.daily_sales(m).select(*streams.DAILY_SALES_SCHEMA.fieldNames()).collect())


def test_reading_starts_from_the_newest_merged_copy(spark, tmp_path):
    """Replayed batches change nothing, and an unfinished copy is passed over."""
    schema = "vendor_id bigint, units bigint"
    log = streams.UpsertLog(str(tmp_path / "table"), ["vendor_id"], merge_every=3)
    struct = spark.createDataFrame([], schema).schema
    assert log.read(spark, struct).count() == 0
    want = {}
    for batch in range(8):
        rows = [(batch % 4, batch * 10), (None, batch), (100 + batch, 1)]
        want |= dict(rows)
        for _ in range(2 if batch in (2, 5, 6) else 1):
            log.write_batch(spark.createDataFrame(rows, schema), batch)
        assert dict(map(tuple, log.read(spark, struct).collect())) == want
    folders = {os.path.relpath(os.path.dirname(f.removeprefix("file://")), log.path) for f in log.read(spark, struct).inputFiles()}
    assert folders == {"_merged/batch_id=5", "batch_id=6", "batch_id=7"}
    os.remove(os.path.join(log.path, "_merged", "batch_id=5", "_SUCCESS"))
    assert dict(map(tuple, log.read(spark, struct).collect())) == want
