"""Sales headline figures and time series.

Order-level figures aggregate ``purchases`` alone. Line-level figures
aggregate lines per product first (partial aggregation absorbs the
best-seller skew before any shuffle) and only then join the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    line_revenue, money, money_sum, month_key, safe_ratio,
)
from marketlens.operators.scope import valid_items, valid_orders
from marketlens.sources.tables import Marketplace

COMMISSION = 0.10
MARGIN = 0.85


def sales_kpis(m: Marketplace, commission: float = COMMISSION, margin: float = MARGIN) -> DataFrame:
    """GMV, platform revenue at a flat commission, profit, order count, average order value."""
    gmv = money_sum(money("total_amount"))
    return (
        valid_orders(m)
        .agg(gmv.alias("gmv"), F.count(F.lit(1)).alias("order_count"))
        .select(
            "gmv",
            (F.col("gmv") * F.lit(commission)).alias("revenue"),
            (F.col("gmv") * F.lit(commission) * F.lit(margin)).alias("profit"),
            "order_count",
            safe_ratio(F.col("gmv"), F.col("order_count")).alias("avg_order_value"),
        )
    )


def entity_counts(m: Marketplace) -> DataFrame:
    """Distinct vendors, customers, products and orders, any status."""
    parts = [
        m.sellers.agg(F.count_distinct("vendor_id").alias("total_vendors")),
        m.buyers.agg(F.count_distinct("customer_id").alias("total_customers")),
        m.products.agg(F.count_distinct("product_id").alias("total_products")),
        m.purchases.agg(F.count_distinct("order_id").alias("total_orders")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)  # one-row frames
    return out


def _daily(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.to_date("created_at").alias("order_date")).agg(
        F.sum(money("total_amount")).alias("_rev"), F.count(F.lit(1)).alias("order_count")
    )


def daily_sales(m: Marketplace) -> DataFrame:
    """Valid revenue and order count per calendar day with orders."""
    return _daily(valid_orders(m)).select(
        "order_date", F.col("_rev").cast("double").alias("revenue"), "order_count"
    )


def cumulative_gmv(m: Marketplace) -> DataFrame:
    """Running total of valid daily revenue.

    The window runs over one row per day, a small bounded set, so a single
    ordered pass is fine.
    """
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _daily(valid_orders(m)).select(
        "order_date",
        F.col("_rev").cast("double").alias("revenue"),
        F.sum("_rev").over(w).cast("double").alias("cumulative_revenue"),
    )


def monthly_gmv(m: Marketplace) -> DataFrame:
    return valid_orders(m).groupBy(month_key("created_at").alias("month")).agg(
        money_sum(money("total_amount")).alias("revenue")
    )


def monthly_gross(m: Marketplace) -> DataFrame:
    """Revenue and orders per month over all orders, cancelled included."""
    return m.purchases.groupBy(month_key("created_at").alias("month")).agg(
        money_sum(money("total_amount")).alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )


def _product_category(m: Marketplace) -> DataFrame:
    return m.products.where(F.col("category").isNotNull()).select("product_id", "category")


def category_sales(m: Marketplace) -> DataFrame:
    """Line revenue per category over every line; deleted products left out."""
    per_product = m.order_lines.groupBy("product_id").agg(F.sum(line_revenue()).alias("_rev"))
    return (
        per_product.join(_product_category(m), "product_id")
        .groupBy("category")
        .agg(F.sum("_rev").cast("double").alias("revenue"))
    )


def lines_with_orders(lines: DataFrame, orders: DataFrame, *cols: str) -> DataFrame:
    """Lines joined to their order's columns (a shuffle join on order_id, which has no skew)."""
    return lines.join(orders.select("order_id", *cols), "order_id")


def category_monthly_sales(m: Marketplace) -> DataFrame:
    """Valid line revenue per (month, category)."""
    lines = lines_with_orders(
        m.order_lines, valid_orders(m).withColumn("month", month_key("created_at")), "month"
    )
    per_product = lines.groupBy("product_id", "month").agg(F.sum(line_revenue()).alias("_rev"))
    return (
        per_product.join(_product_category(m), "product_id")
        .groupBy("month", "category")
        .agg(F.sum("_rev").cast("double").alias("revenue"))
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Each order's total recomputed from its lines, exact to the cent."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_revenue()).cast("double").alias("total_amount"),
    )


def valid_units(m: Marketplace) -> DataFrame:
    """Total units over lines of valid orders as a one-row frame (null when none)."""
    return valid_items(m).agg(F.sum("quantity").alias("units"))

