"""Runnable jobs: each takes a session and a snapshot folder and returns a DataFrame.

A job loads the snapshot lazily, applies one operator with the defaults the
app screens use, and returns the result without collecting it. Parameters
that the screens take from the user (report period, vendor, as-of date)
are keyword arguments with the defaults documented on each job.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import (
    audit, catalog, churn, customers, edits, forecast, order_feed, portals, recommend, reports, retention, sales, scope, vendors,
)
from marketlens.sources import normalize, snapshots
from marketlens.streaming import jobs as streams
from marketlens.plans import dashboard, export
from marketlens.sources.tables import Marketplace, load_marketplace, load_summary, read_as_stored, read_table, resolve_table

# Default report period and as-of dates used when a caller gives none.
REPORT_START = dt.date(2026, 4, 1)
REPORT_END = dt.date(2026, 6, 30)
REPORT_AS_OF = dt.datetime(2026, 7, 6)
SCORES_AS_OF = dt.datetime(2026, 7, 16)
DRIFT_FROM = dt.datetime(2026, 4, 16)
CHURN_AS_OF = dt.datetime(2026, 5, 1)
DEFAULT_VENDOR = 1


def _m(spark: SparkSession, path: str) -> Marketplace:
    return load_marketplace(spark, path)


def _with_feed(spark: SparkSession, path: str, feed: str) -> Marketplace:
    """The marketplace with a request feed that must be there: without it an edit would change nothing."""
    return _m(spark, path).replace(**{feed: read_table(spark, path, feed)})


# Loading and scoping


def load_marketplace_summary(spark: SparkSession, path: str) -> DataFrame:
    """Load and check every table; one row per table with its row count."""
    return load_summary(load_marketplace(spark, path, check=True))


def normalize_products(spark: SparkSession, path: str) -> DataFrame:
    return normalize.normalize_products(read_as_stored(spark, path, "products"))


def resolve_item_price(spark: SparkSession, path: str) -> DataFrame:
    lines, products = read_as_stored(spark, path, "order_lines"), read_as_stored(spark, path, "products")
    return normalize.resolve_item_price(lines, products)


def valid_orders(spark: SparkSession, path: str) -> DataFrame:
    return scope.valid_orders(_m(spark, path))


def valid_items(spark: SparkSession, path: str) -> DataFrame:
    return scope.valid_items(_m(spark, path))


def vendor_scope(spark: SparkSession, path: str, vendor_id: int = DEFAULT_VENDOR) -> DataFrame:
    return scope.scoped_orders(_m(spark, path), vendor_id).select(
        "order_id", "customer_id", "status", "created_at", "line_count", "total_amount"
    )


def vendor_profile(spark: SparkSession, path: str, vendor_id: int | None = DEFAULT_VENDOR,
                   user_id: int | None = None) -> DataFrame:
    """One vendor's profile; tables without a city or a commission get the shop's defaults."""
    defaults = {"city": scope.DEFAULT_CITY, "commission_percentage": scope.DEFAULT_COMMISSION}
    sellers = read_table(spark, path, "sellers", defaults=defaults)
    return scope.vendor_profile(_m(spark, path).replace(sellers=sellers), vendor_id, user_id)


def account_access(spark: SparkSession, path: str) -> DataFrame:
    return scope.account_access(_m(spark, path))


# Sales


def sales_kpis(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_kpis(_m(spark, path))


def entity_counts(spark: SparkSession, path: str) -> DataFrame:
    return sales.entity_counts(_m(spark, path))


def daily_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.daily_sales(_m(spark, path))


def cumulative_gmv(spark: SparkSession, path: str) -> DataFrame:
    return sales.cumulative_gmv(_m(spark, path))


def monthly_gmv(spark: SparkSession, path: str) -> DataFrame:
    return sales.monthly_gmv(_m(spark, path))


def monthly_gross(spark: SparkSession, path: str) -> DataFrame:
    return sales.monthly_gross(_m(spark, path))


def category_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.category_sales(_m(spark, path))


def category_monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.category_monthly_sales(_m(spark, path))


def order_totals(spark: SparkSession, path: str) -> DataFrame:
    return sales.order_totals(_m(spark, path).order_lines)


# Vendors


def top_vendors(spark: SparkSession, path: str, k: int = 5, weight_by_quantity: bool = False) -> DataFrame:
    return vendors.top_vendors(_m(spark, path), k, weight_by_quantity)


def pending_vendors(spark: SparkSession, path: str) -> DataFrame:
    return vendors.pending_vendors(_m(spark, path))


def vendor_directory(spark: SparkSession, path: str) -> DataFrame:
    return vendors.vendor_directory(_m(spark, path))


def vendor_ratings(spark: SparkSession, path: str) -> DataFrame:
    return vendors.vendor_ratings(_m(spark, path))


def vendor_fulfillment(spark: SparkSession, path: str) -> DataFrame:
    return vendors.vendor_fulfillment(_m(spark, path))


def vendor_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    return vendors.vendor_leaderboard(_m(spark, path))


def vendor_indicators(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    return vendors.vendor_indicators(_m(spark, path), k)


# Catalogue and inventory


def search_products(spark: SparkSession, path: str, query: str | None = " Charger",
                    vendor: str | None = None, category: str | None = "Electronics") -> DataFrame:
    return catalog.search_products(_m(spark, path), query, vendor, category)


def catalog_facets(spark: SparkSession, path: str) -> DataFrame:
    return catalog.catalog_facets(_m(spark, path))


def category_product_counts(spark: SparkSession, path: str) -> DataFrame:
    return catalog.category_product_counts(_m(spark, path))


def top_products(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    return catalog.top_products(_m(spark, path), k)


def inventory_kpis(spark: SparkSession, path: str) -> DataFrame:
    return catalog.inventory_kpis(_m(spark, path))


def low_stock(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    return catalog.low_stock(_m(spark, path), limit)


def stock_by_category(spark: SparkSession, path: str) -> DataFrame:
    return catalog.stock_by_category(_m(spark, path))


def monthly_units(spark: SparkSession, path: str) -> DataFrame:
    return catalog.monthly_units(_m(spark, path))




# Customers and segmentation


def rfm(spark: SparkSession, path: str) -> DataFrame:
    return customers.rfm(_m(spark, path))


def lifecycle_kpis(spark: SparkSession, path: str) -> DataFrame:
    return customers.lifecycle_kpis(_m(spark, path))


def lifecycle_breakdown(spark: SparkSession, path: str) -> DataFrame:
    return customers.lifecycle_breakdown(customers.lifecycle_kpis(_m(spark, path)))


def standardize_rfm(spark: SparkSession, path: str) -> DataFrame:
    return customers.standardize_rfm(_m(spark, path))


def kmeans_segments(spark: SparkSession, path: str) -> DataFrame:
    return customers.kmeans_segments(customers.rfm(_m(spark, path)))


def customer_scores(spark: SparkSession, path: str, as_of: dt.datetime = SCORES_AS_OF) -> DataFrame:
    return customers.customer_scores(_m(spark, path), as_of)


def segment_summary(spark: SparkSession, path: str) -> DataFrame:
    """Customers and mean spend per rule-based segment of the churn profile."""
    return customers.segment_summary(churn.churn_profile(_m(spark, path)))


def customer_directory(spark: SparkSession, path: str, segment: str | None = None) -> DataFrame:
    m = _m(spark, path)
    return customers.customer_directory(m, churn.churn_profile(m), segment)


# Churn and lifetime value


def churn_profile(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_profile(_m(spark, path))


def churn_kpis(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_kpis(churn.churn_profile(_m(spark, path)))


def risk_distribution(spark: SparkSession, path: str) -> DataFrame:
    return churn.risk_distribution(churn.churn_profile_base(_m(spark, path)))


def churn_by_segment(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_by_segment(churn.churn_profile(_m(spark, path)))


def top_customers(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    return churn.top_customers(churn.churn_profile_base(_m(spark, path)), k)


def clv_histogram(spark: SparkSession, path: str, bins: int = 30) -> DataFrame:
    return churn.clv_histogram(churn.churn_profile_base(_m(spark, path)), bins)


def monthly_churn_triggers(spark: SparkSession, path: str) -> DataFrame:
    return churn.monthly_churn_triggers(_m(spark, path))


def tier_risk_matrix(spark: SparkSession, path: str) -> DataFrame:
    return churn.tier_risk_matrix(churn.churn_profile(_m(spark, path)))


def tier_revenue(spark: SparkSession, path: str) -> DataFrame:
    return churn.tier_revenue(churn.churn_profile(_m(spark, path)))


def category_clv(spark: SparkSession, path: str, basis: str = "order_total") -> DataFrame:
    return churn.category_clv(_m(spark, path), basis)


def clv_vs_frequency(spark: SparkSession, path: str) -> DataFrame:
    return churn.clv_vs_frequency(churn.churn_profile_base(_m(spark, path)))


def acquisition_vs_churn(spark: SparkSession, path: str) -> DataFrame:
    return churn.acquisition_vs_churn(churn.churn_profile_base(_m(spark, path)))


# Forecasting


def daily_trend(spark: SparkSession, path: str) -> DataFrame:
    return forecast.daily_trend(_m(spark, path))


def sales_forecast(spark: SparkSession, path: str, horizon: int = forecast.HORIZON) -> DataFrame:
    return forecast.sales_forecast(_m(spark, path), horizon)


def growth_projections(spark: SparkSession, path: str) -> DataFrame:
    return forecast.growth_projections(_m(spark, path))


def monthly_projection(spark: SparkSession, path: str) -> DataFrame:
    return forecast.monthly_projection(_m(spark, path))


def actual_vs_predicted(spark: SparkSession, path: str) -> DataFrame:
    return forecast.actual_vs_predicted(_m(spark, path))


def customer_base_projection(spark: SparkSession, path: str) -> DataFrame:
    return forecast.customer_base_projection(_m(spark, path))


def category_demand(spark: SparkSession, path: str) -> DataFrame:
    return forecast.category_demand(_m(spark, path))


def replenishment(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    return forecast.replenishment(_m(spark, path), limit=limit)


def vendor_projection(spark: SparkSession, path: str) -> DataFrame:
    return forecast.vendor_projection(_m(spark, path))


def seasonal_index(spark: SparkSession, path: str) -> DataFrame:
    return forecast.seasonal_index(_m(spark, path))


def forecast_accuracy(spark: SparkSession, path: str, holdout: int = forecast.HORIZON) -> DataFrame:
    return forecast.forecast_accuracy(_m(spark, path), holdout)


def demand_features(spark: SparkSession, path: str, vendor_id: int | None = None) -> DataFrame:
    return forecast.demand_features(_m(spark, path), vendor_id)


def forecast_demand(spark: SparkSession, path: str, vendor_id: int | None = None) -> DataFrame:
    return forecast.forecast_demand(_m(spark, path), vendor_id)


# Reports


def sales_report_kpis(spark: SparkSession, path: str, start=REPORT_START, end=REPORT_END,
                      role: str = "admin", vendor_id: int | None = None) -> DataFrame:
    return reports.sales_report_kpis(_m(spark, path), start, end, role, vendor_id)


def product_performance(spark: SparkSession, path: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.product_performance(_m(spark, path), start, end)


def category_breakdown(spark: SparkSession, path: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.category_breakdown(_m(spark, path), start, end)


def daily_flow(spark: SparkSession, path: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.daily_flow(_m(spark, path), start, end)


def payment_split(spark: SparkSession, path: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.payment_split(_m(spark, path), start, end)


def period_growth(spark: SparkSession, path: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.period_growth(_m(spark, path), start, end)


def inventory_valuation(spark: SparkSession, path: str) -> DataFrame:
    return reports.inventory_valuation(_m(spark, path))


def stock_ledger(spark: SparkSession, path: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.stock_ledger(_m(spark, path), start, end)


def restock_alerts(spark: SparkSession, path: str, limit: int = reports.ALERT_LIMIT) -> DataFrame:
    return reports.restock_alerts(_m(spark, path), limit)


def vendor_report(spark: SparkSession, path: str, business_name: str | None = None) -> DataFrame:
    return reports.vendor_report(_m(spark, path), business_name)


def customer_report_kpis(spark: SparkSession, path: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.customer_report_kpis(_m(spark, path), as_of)


def customer_ledger(spark: SparkSession, path: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.customer_ledger(_m(spark, path), as_of)


def vendor_sales_reports(spark: SparkSession, path: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.vendor_sales_reports(_m(spark, path), start, end)


# Recommendations


def recommend_products(spark: SparkSession, path: str) -> DataFrame:
    return recommend.recommend_products(_m(spark, path))


def similar_customers(spark: SparkSession, path: str) -> DataFrame:
    """The three nearest customers of every customer by purchase cosine."""
    return recommend.similar_customers(recommend.interactions(_m(spark, path)))


def winback_offers(spark: SparkSession, path: str) -> DataFrame:
    """Up to five products for every customer who has not ordered for 60 days."""
    return recommend.winback_offers(_m(spark, path))


def product_features(spark: SparkSession, path: str) -> DataFrame:
    return recommend.product_features(_m(spark, path))


def similar_products(spark: SparkSession, path: str) -> DataFrame:
    return recommend.similar_products(_m(spark, path))


def trending_products(spark: SparkSession, path: str, days: int | None = None) -> DataFrame:
    return recommend.trending_products(_m(spark, path), days=days)


def trending_products_30d(spark: SparkSession, path: str) -> DataFrame:
    return recommend.trending_products(_m(spark, path), days=30)


# Table edits and snapshots


def save_snapshot(spark: SparkSession, path: str, target: str | None = None, monthly: bool = False) -> DataFrame:
    """Copy the seven tables into a new snapshot folder, orders by month if wanted; returns the row counts."""
    m = _m(spark, path)
    return snapshots.save_snapshot(spark, m, target or snapshots.new_snapshot_dir(spark), monthly=monthly)


def register_vendors(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Apply the pending sign-up applications and write the grown users and sellers tables."""
    m = _with_feed(spark, path, "seller_applications")
    result = edits.register_vendors(m)
    result.write(m, target)
    return result.report


def apply_status_changes(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Apply the requested status changes and write the updated sellers and products tables."""
    m = _with_feed(spark, path, "status_changes")
    result = edits.apply_status_changes(m)
    result.write(m, target)
    return result.report


def delete_products(spark: SparkSession, path: str, ids: DataFrame, target: str | None = None) -> DataFrame:
    m = _m(spark, path)
    result = edits.delete_products(m, ids)
    result.write(m, target)
    return result.report


def delete_vendors(spark: SparkSession, path: str, emails: DataFrame, target: str | None = None) -> DataFrame:
    m = _m(spark, path)
    result = edits.delete_vendors(m, emails)
    result.write(m, target)
    return result.report


def clone_catalog(spark: SparkSession, path: str, vendor_id: int | None = None, n: int = 4,
                  target: str | None = None) -> DataFrame:
    """Seed a vendor (by default the newest active seller) with copies of n sampled products and their history."""
    m = _m(spark, path)
    if vendor_id is None:
        vendor_id = m.sellers.where("status = 'Active'").agg(F.max("vendor_id")).first()[0]
        if vendor_id is None:
            raise ValueError("no active seller to copy products to")
    result = edits.clone_catalog(m, vendor_id, n)
    result.write(m, target)
    return result.report


def merge_order_feed(spark: SparkSession, path: str, feed: DataFrame, target: str | None = None) -> DataFrame:
    """Bring orders and stored daily sales up to date; returns the feed's dates before and after.

    The new snapshot at ``target`` holds the merged orders and, as
    ``daily_sales``, the sales of all dates. A snapshot without stored daily
    sales has them summed up once.
    """
    m = _m(spark, path)
    stored, _ = resolve_table(spark, path, "daily_sales")
    daily = spark.read.parquet(stored) if stored else sales.daily_sales(m)
    merged = order_feed.merge_order_feed(m.purchases, daily, feed)
    snapshots.write_changes(spark, m, {"purchases": merged.orders, "daily_sales": merged.daily}, target)
    return merged.report


# Reports that also store the rows behind them


def _stored(spark: SparkSession, rows: DataFrame, target: str | None, name: str) -> DataFrame:
    """Write ``rows`` to ``target``, by default a new shared folder, and read them back."""
    target = target or snapshots.shared_dir(spark, "reports", f"{name}-{uuid.uuid4().hex}")
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def vendor_scoped_inventory(spark: SparkSession, path: str, start=REPORT_START, end=REPORT_END,
                            target: str | None = None) -> DataFrame:
    """Every vendor's inventory report; the stock ledger behind it is written to ``target``."""
    m = _m(spark, path)
    return reports.vendor_scoped_inventory(m, _stored(spark, reports.vendor_stock_ledger(m, start, end), target, "stock-ledger"))


def audit_marketplace(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Broken links and wrong order totals per check; the failing rows are written to ``target``."""
    m = _m(spark, path)
    return audit.summarize(m, _stored(spark, audit.failing_rows(m), target, "audit"))


def customer_scores_drift(spark: SparkSession, path: str, before=DRIFT_FROM, after=SCORES_AS_OF) -> DataFrame:
    """How every customer's churn band changed between two dates."""
    return customers.churn_drift(_m(spark, path), before, after)


def vendor_payouts(spark: SparkSession, path: str) -> DataFrame:
    """Every vendor's monthly payment statement."""
    return portals.vendor_payouts(_m(spark, path))


def bought_together(spark: SparkSession, path: str) -> DataFrame:
    """For every product, the products most typically bought in the same orders."""
    return portals.bought_together(_m(spark, path))


def vendor_portals(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Every vendor's portal figures; the tables behind them are written below ``target``."""
    m = _m(spark, path)
    target = target or snapshots.shared_dir(spark, "reports", f"portals-{uuid.uuid4().hex}")
    stored = {name: _stored(spark, rows, os.path.join(target, name), name) for name, rows in portals.portal_tables(m).items()}
    return portals.vendor_portals(m, stored)


def predict_churn(spark: SparkSession, path: str, as_of: dt.datetime = CHURN_AS_OF) -> DataFrame:
    """Every customer's trained probability of not ordering in the next 60 days."""
    return retention.predict_churn(_m(spark, path), as_of)


# Streams


def _stream_to_end(spark: SparkSession, path: str, table: str, start, keys: list[str], schema,
                   folder: str | None) -> DataFrame:
    folder = folder or snapshots.shared_dir(spark, "streams", f"{table}-{uuid.uuid4().hex}")
    log = streams.UpsertLog(os.path.join(folder, "table"), keys)
    query = start(spark, os.path.join(path, f"{table}.parquet"), log, os.path.join(folder, "checkpoint"))
    streams.run_until_caught_up(query)
    return log.read(spark, schema)


def streaming_daily_sales(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Run the daily sales stream over the purchases arrived so far and return the kept table."""
    return _stream_to_end(spark, path, "purchases", streams.daily_sales_stream, ["order_date"],
                          streams.DAILY_SALES_SCHEMA, folder)


def streaming_vendor_sales(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return _stream_to_end(spark, path, "order_lines", streams.vendor_sales_stream, ["vendor_id"],
                          streams.VENDOR_SALES_SCHEMA, folder)


def streaming_stock_receipts(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    return _stream_to_end(spark, path, "stock_receipts", streams.stock_receipts_stream, ["product_id"],
                          streams.STOCK_RECEIPTS_SCHEMA, folder)


# Approximate variants for very large tables


def approx_clv_tiers(spark: SparkSession, path: str) -> DataFrame:
    return churn.approx_clv_tiers(_m(spark, path))


def approx_monthly_buyers(spark: SparkSession, path: str) -> DataFrame:
    return churn.approx_monthly_buyers(_m(spark, path))


# Pages and report packages


def admin_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.admin_dashboard_rows(_m(spark, path))


def export_report(spark: SparkSession, path: str, kind: str = "sales", role: str = "admin",
                  vendor_id: int | None = None, start=REPORT_START, end=REPORT_END,
                  target: str | None = None) -> DataFrame:
    return export.export_report(spark, _m(spark, path), kind, role, start, end, vendor_id, target=target)


def reports_on_drifted_tables(spark: SparkSession, products: DataFrame, lines: DataFrame, orders: DataFrame,
                              start=REPORT_START, end=REPORT_END, target: str | None = None,
                              allow_drifted_names: bool = False) -> DataFrame:
    """Write the sales and inventory packages of exported tables; returns stock and sales per product.

    The packages go to the folders ``sales`` and ``inventory`` below ``target``.
    """
    m = reports.within_period(normalize.open_export(products, lines, orders, allow_drifted_names), start, end)
    target = target or snapshots.shared_dir(spark, "reports", f"export-{uuid.uuid4().hex}")
    for kind in export.VENDOR_KINDS:
        export.export_report(spark, m, kind, "admin", start, end, target=os.path.join(target, kind))
    return reports.stock_and_sales(m, start, end)
