"""Cross-query laws that must hold on any data."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import catalog, churn, reports, sales, scope
from marketlens.sources.tables import load_marketplace
from tests.conftest import data_dir

START, END = "2026-04-01", "2026-06-30"


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def m(spark, request):
    return load_marketplace(spark, data_dir(request.param))


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0.0


def test_gmv_agrees_across_grains(m):
    gmv = sales.sales_kpis(m).first().gmv
    assert abs(_sum(sales.daily_sales(m), "revenue") - gmv) < 1e-6
    assert abs(_sum(sales.monthly_gmv(m), "revenue") - gmv) < 1e-6
    last = sales.cumulative_gmv(m).orderBy(F.col("order_date").desc()).first()
    assert abs(last.cumulative_revenue - gmv) < 1e-6


def test_profile_counts_and_tiers_add_up(m):
    p = churn.churn_profile(m)
    assert _sum(churn.risk_distribution(p), "customers") == m.buyers.count()
    valid_value = (
        scope.valid_orders(m).join(m.buyers.select("customer_id"), "customer_id", "left_semi")
        .agg(F.sum(F.col("total_amount").cast("decimal(18,2)")).cast("double")).first()[0] or 0.0
    )
    assert abs(_sum(churn.tier_revenue(p), "total_clv") - valid_value) < 1e-6
    matrix = churn.tier_risk_matrix(p).agg(F.sum(F.col("low") + F.col("medium") + F.col("high"))).first()[0]
    assert matrix == m.buyers.count()


def test_vendor_reports_add_up_to_admin_revenue(m):
    admin = reports.sales_report_kpis(m, START, END).first().revenue
    per_vendor = _sum(reports.vendor_sales_reports(m, START, END), "revenue")
    deleted = (
        reports.period_lines(m, START, END).join(m.products.select("product_id"), "product_id", "left_anti")
        .agg(F.sum(F.col("quantity") * F.col("price_per_unit").cast("decimal(18,2)")).cast("double")).first()[0] or 0.0
    )
    assert abs(per_vendor + deleted - admin) < 1e-6
    assert abs(_sum(reports.daily_flow(m, START, END), "revenue") - admin) < 1e-6


def test_stock_ledger_balances(m):
    bad = reports.stock_ledger(m, START, END).where(
        F.col("opening") + F.col("units_in") - F.col("units_out") != F.col("closing")
    )
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, m):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got.append((sorted(catalog.monthly_units(m).collect()), sales.sales_kpis(m).first()))
        assert got[0] == got[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
