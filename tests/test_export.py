"""Report packages: role checks, vendor scoping and the written tables."""

import datetime as dt

import pytest

from marketlens.plans import export, jobs
from marketlens.sources.tables import load_marketplace
from tests.conftest import data_dir

START, END = dt.date(2026, 4, 1), dt.date(2026, 6, 30)


def test_vendor_may_not_request_customer_report(spark, tmp_path):
    m = load_marketplace(spark, data_dir("sf0.001"))
    with pytest.raises(PermissionError):
        export.export_report(spark, m, "customer", "vendor", START, END, vendor_id=1, target=str(tmp_path / "r"))
    with pytest.raises(ValueError):
        export.export_report(spark, m, "sales", "vendor", START, END, target=str(tmp_path / "r2"))


def test_vendor_sales_package_is_scoped_and_labelled(spark, tmp_path):
    m = load_marketplace(spark, data_dir("sf0.001"))
    target = str(tmp_path / "sales")
    counts = {r.table_name: r.row_count for r in
              export.export_report(spark, m, "sales", "vendor", START, END, vendor_id=1, target=target).collect()}
    assert set(counts) == {"kpis", "products", "categories", "daily", "payments"}
    products = spark.read.parquet(f"{target}/products")
    assert {r.entity for r in products.select("entity").distinct().collect()} == {"1"}
    own = {r.product_id for r in m.products.where("vendor_id = 1").select("product_id").collect()}
    assert {r.product_id for r in products.select("product_id").collect()} <= own
    kpis = spark.read.parquet(f"{target}/kpis").first()
    assert kpis.title == "Sales Report" and kpis.period == "2026-04-01 to 2026-06-30"


def test_repeated_exports_each_get_their_own_folder(spark):
    for _ in range(10):
        assert jobs.export_report(spark, data_dir("sf0.001"), kind="vendor").count() == 1
