"""Merged orders and daily sums against summing up everything again."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators import sales
from marketlens.plans import jobs
from marketlens.sources.tables import SCHEMAS, load_marketplace
from tests.conftest import data_dir

DAY = dt.datetime(2026, 6, 20, 12)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_feed_corrects_only_its_own_dates(spark, tmp_path):
    source, first, again = data_dir("sf0.001"), str(tmp_path / "first"), str(tmp_path / "again")
    before = load_marketplace(spark, source)
    some = before.purchases.where("status = 'Delivered'").orderBy("order_id").limit(3).collect()
    moved, cancelled, kept = (r.asDict() for r in some)
    # Made-up changes: a new date, a cancellation with an older version beside it, an unchanged row, and new orders.
    rows = [moved | {"created_at": DAY}, cancelled | {"status": "Cancelled"}, cancelled | {"status": "Shipped"}, kept,
            kept | {"order_id": 10 ** 9, "total_amount": 12.34, "created_at": DAY + dt.timedelta(days=900)},
            kept | {"order_id": 10 ** 9 + 1, "status": "Cancelled", "created_at": DAY + dt.timedelta(days=901)}]
    feed = spark.createDataFrame([tuple(r[c] for c in SCHEMAS["purchases"].fieldNames()) for r in rows + rows[::-1]], SCHEMAS["purchases"])

    report = jobs.merge_order_feed(spark, source, feed, first)
    after = load_marketplace(spark, first)
    assert after.purchases.count() == before.purchases.count() + 2
    assert after.purchases.where(F.col("order_id") == cancelled["order_id"]).first().status == "Cancelled"
    stored = spark.read.parquet(f"{first}/daily_sales.parquet")
    assert _same(stored, sales.daily_sales(after))
    by_date = {r.order_date: r for r in report.collect()}
    assert set(by_date) == {r["created_at"].date() for r in rows}
    new, void = (by_date[(DAY + dt.timedelta(days=d)).date()] for d in (900, 901))
    assert tuple(new)[1:] == (0, 0, 12.34, 1) and tuple(void)[1:] == (0, 0, 0, 0)

    # The same feed once more changes nothing.
    report = jobs.merge_order_feed(spark, first, feed.orderBy("total_amount"), again)
    assert report.where("revenue_before <> revenue_after OR orders_before <> orders_after").isEmpty()
    assert _same(load_marketplace(spark, again).purchases, after.purchases)
    assert _same(spark.read.parquet(f"{again}/daily_sales.parquet"), stored)


def test_an_empty_feed_changes_nothing(spark, tmp_path):
    source, target = data_dir("sf0.001"), str(tmp_path / "same")
    m = load_marketplace(spark, source)
    assert jobs.merge_order_feed(spark, source, m.purchases.limit(0), target).isEmpty()
    assert _same(load_marketplace(spark, target).purchases, m.purchases)
    assert _same(spark.read.parquet(f"{target}/daily_sales.parquet"), sales.daily_sales(m))
