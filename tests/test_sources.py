"""Loading checks schemas; snapshots never touch the folder they read."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import reports
from marketlens.plans import jobs
from marketlens.sources import snapshots
from marketlens.sources.tables import STARTED, SchemaError, load_marketplace, load_summary, table_path
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _copy(spark, src, dst, names, drop=None):
    for n in names:
        df = spark.read.parquet(table_path(src, n))
        if drop and n in drop:
            df = df.drop(drop[n])
        df.write.parquet(table_path(dst, n))


def test_missing_required_table_fails(spark, tmp_path):
    dst = str(tmp_path / "snap")
    _copy(spark, data_dir("sf0.001"), dst, ["sellers", "products", "purchases"])
    with pytest.raises(SchemaError, match="order_lines"):
        load_marketplace(spark, dst, check=True)


def test_optional_tables_load_empty_and_status_defaults(spark, tmp_path):
    dst = str(tmp_path / "snap")
    _copy(spark, data_dir("sf0.001"), dst, ["sellers", "products", "purchases", "order_lines"], drop={"products": "status"})
    m = load_marketplace(spark, dst, check=True)
    counts = {r.table_name: r.row_count for r in load_summary(m).collect()}
    assert counts["reviews"] == 0 and counts["buyers"] == 0 and counts["users"] == 0
    assert m.products.where(F.col("status") != "Active").count() == 0


def test_missing_column_names_table_and_column(spark, tmp_path):
    dst = str(tmp_path / "snap")
    _copy(spark, data_dir("sf0.001"), dst, ["sellers", "products", "purchases", "order_lines"], drop={"purchases": "created_at"})
    with pytest.raises(SchemaError, match="purchases: missing column created_at"):
        load_marketplace(spark, dst).purchases


def test_layered_snapshot_reads_changes_over_base(spark, tmp_path):
    src = data_dir("sf0.001")
    m = load_marketplace(spark, src)
    target = str(tmp_path / "layer")
    snapshots.write_changes(spark, m, {"products": m.products.where("product_id > 10")}, target)
    assert snapshots.is_complete(spark, target)
    assert sorted(f for f in os.listdir(target) if not f.startswith(".")) == ["_BASE", "_SNAPSHOT_COMPLETE", "_SNAPSHOT_STARTED", "products.parquet"]
    again = load_marketplace(spark, target)
    assert again.products.count() == m.products.where("product_id > 10").count()
    assert again.purchases.count() == m.purchases.count()


def test_snapshot_refuses_its_source_folder(spark):
    m = load_marketplace(spark, data_dir("sf0.001"))
    with pytest.raises(ValueError):
        snapshots.save_snapshot(spark, m, data_dir("sf0.001"))


def test_an_interrupted_snapshot_is_refused(spark, tmp_path):
    m = load_marketplace(spark, data_dir("sf0.001"))
    target = tmp_path / "snapshot"
    snapshots.save_snapshot(spark, m, str(target), ("sellers", "products"))
    assert load_marketplace(spark, str(target)).sellers.count() == m.sellers.count()
    unfinished = tmp_path / "unfinished"
    (unfinished).mkdir()
    (unfinished / STARTED).touch()
    m.sellers.write.parquet(str(unfinished / "sellers.parquet"))
    with pytest.raises(SchemaError, match="not written to its end"):
        load_marketplace(spark, str(unfinished)).sellers.count()


def test_vendor_profile_fills_absent_columns(spark, tmp_path):
    sellers = load_marketplace(spark, data_dir("sf0.001")).sellers
    sellers.drop("city", "commission_percentage").write.parquet(str(tmp_path / "sellers.parquet"))
    row = jobs.vendor_profile(spark, str(tmp_path), vendor_id=1).first()
    assert (row["city"], row["commission_percentage"]) == ("Unknown", 10.0)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_reports_read_only_their_months_of_a_monthly_snapshot(spark, tmp_path, dataset):
    source, target = data_dir(dataset), str(tmp_path / "monthly")
    jobs.save_snapshot(spark, source, target, monthly=True)
    whole, monthly = load_marketplace(spark, source), load_marketplace(spark, target)
    for name in ("purchases", "order_lines"):
        assert monthly.table(name).columns == whole.table(name).columns
        assert monthly.table(name).exceptAll(whole.table(name)).isEmpty() and monthly.table(name).count() == whole.table(name).count()
    period = ("2026-04-10", "2026-05-09")
    got = reports.product_performance(monthly, *period)
    assert_same_rows(got.collect(), reports.product_performance(whole, *period).collect())
    read = monthly.of_months("purchases", dt.date(2026, 4, 10), dt.date(2026, 5, 9))
    assert {r[0] for r in read.select(F.date_format("created_at", "yyyy-MM")).distinct().collect()} == {"2026-04", "2026-05"}
    assert len(os.listdir(f"{target}/purchases.parquet")) > 12
    assert "PartitionFilters: [(isnull(order_month" in got._jdf.queryExecution().executedPlan().toString()

    # Lines stay with their order when an edit moves it to another month.
    moved = monthly.purchases.where("created_at < '2025-12-01'").limit(1).withColumn("created_at", F.lit("2026-04-20").cast("timestamp_ntz"))
    jobs.merge_order_feed(spark, target, moved, str(tmp_path / "moved"))
    edited = load_marketplace(spark, str(tmp_path / "moved"))
    own = lambda m, lines: lines.join(moved.select("order_id"), "order_id", "left_semi").count()
    assert own(edited, reports.period_lines(edited, *period)) == own(whole, whole.order_lines)
