"""Drifting column names map onto the standard columns."""

import datetime as dt

import pytest

from marketlens.operators import reports
from marketlens.plans import jobs
from marketlens.sources import normalize
from marketlens.sources.tables import SchemaError, load_marketplace
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_product_aliases_and_defaults(spark):
    df = spark.createDataFrame(
        [(1, 7, "Toys", " yo-yo", "d", 2.5, 3), (2, 7, None, "Kite", None, 9.99, 0)],
        "product_id bigint, vendor_id int, type string, title string, description string, price double, qty bigint",
    )
    rows = normalize.normalize_products(df).orderBy("product_id").collect()
    assert rows[0].name == " yo-yo" and rows[0].category == "Toys" and rows[0].current_stock == 3
    assert all(r.low_stock_threshold == 25 and r.status == "Active" for r in rows)


def test_all_null_threshold_falls_back(spark):
    df = spark.createDataFrame(
        [(1, 1, "A", "n", "d", 1.0, 5, None, None)],
        "product_id bigint, vendor_id bigint, category string, name string, description string, price double, "
        "current_stock bigint, reorder_threshold bigint, status string",
    )
    r = normalize.normalize_products(df).first()
    assert r.low_stock_threshold == 25 and r.status is None


def test_line_price_from_catalogue_when_lines_have_none(spark):
    lines = spark.createDataFrame([(1, 10, 3, 2), (1, 11, 3, 1)], "order_id bigint, product_id bigint, vendor_id bigint, quantity bigint")
    products = spark.createDataFrame([(10, 4.5)], "product_id bigint, price double")
    got = {r.product_id: r.price_per_unit for r in normalize.resolve_item_price(lines, products).collect()}
    assert got == {10: 4.5, 11: None}


def test_order_time_alias(spark):
    df = spark.createDataFrame(
        [(1, 2, 9.5, "Shipped", dt.datetime(2026, 1, 2, 3, 4, 5))],
        "order_id bigint, customer_id bigint, total_amount double, status string, order_time timestamp_ntz",
    )
    r = normalize.normalize_orders(df).first()
    assert r.created_at == dt.datetime(2026, 1, 2, 3, 4, 5) and r.payment_method is None


def _export(spark):
    """A made-up export with other names than the standard ones and no line price."""
    products = spark.createDataFrame(
        [(1, 7, "Toys", "Kite", 2.5, 30), (2, 7, None, "Yo-yo", 4.0, 3)],
        "product_id bigint, vendor_id bigint, type string, title string, price double, qty bigint")
    lines = spark.createDataFrame([(1, 1, 7, 2), (1, 1, 7, 2), (2, 1, 7, 5)],
                                  "order_id bigint, product_id bigint, vendor_id bigint, quantity bigint")
    orders = spark.createDataFrame(
        [(1, 5, 9.5, "Cancelled", dt.datetime(2026, 4, 1)), (2, 5, 9.5, None, dt.datetime(2026, 7, 1))],
        "order_id bigint, customer_id bigint, total_amount double, status string, order_time timestamp_ntz")
    return products, lines, orders


def test_reports_on_an_export_with_other_names(spark, tmp_path):
    got = jobs.reports_on_drifted_tables(spark, *_export(spark), target=str(tmp_path), allow_drifted_names=True)
    rows = {r.product_id: r for r in got.collect()}
    assert (rows[1].units, rows[1].revenue, rows[1].low_stock) == (4, 10.0, False)
    assert (rows[2].units, rows[2].revenue, rows[2].low_stock) == (0, 0.0, True)
    assert spark.read.parquet(str(tmp_path / "sales" / "products")).count() == 1
    assert spark.read.parquet(str(tmp_path / "inventory" / "ledger")).count() == 2


def test_other_names_need_permission_and_a_price(spark):
    products, lines, orders = _export(spark)
    with pytest.raises(SchemaError):
        jobs.reports_on_drifted_tables(spark, products, lines, orders)
    with pytest.raises(ValueError, match="price"):
        jobs.reports_on_drifted_tables(spark, products.drop("price"), lines, orders, allow_drifted_names=True)


def test_reports_on_one_period_join_orders_and_lines_where_they_lie(spark):
    """Every report joins lines with orders; sending both again for each one took most of the disk."""
    start, end = dt.date(2026, 4, 1), dt.date(2026, 6, 30)
    m = load_marketplace(spark, data_dir("sf0.001"))
    kept = reports.within_period(m, start, end)
    for report in (reports.product_performance, reports.daily_flow, reports.payment_split, reports.stock_ledger):
        got = report(kept, start, end)
        assert_same_rows(got.collect(), report(m, start, end).collect())
        plan = got._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        assert "hashpartitioning(order_id" not in plan
