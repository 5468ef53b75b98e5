"""Vendor portals: monthly payouts, what sells together, and every vendor's own figures.

A portal counts the lines of the products that a vendor owns today, so other
vendors' lines in shared orders never show. Payouts follow the vendor stored
on the line at sale time, who is the one to be paid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import elapsed_days, line_revenue, money_sum, month_key, safe_ratio, sig12_key
from marketlens.functions.partitions import spread
from marketlens.functions.ranking import ranked_within
from marketlens.operators.scope import valid_orders
from marketlens.sources.tables import Marketplace

TOGETHER = 5
# Pairs of products that an order line takes part in, about; only the number of partitions depends on it.
PAIRS_A_LINE = 2
# A vendor's customer counts as lost this many days before the vendor's latest order.
LOST_AFTER_DAYS = 60


def vendor_payouts(m: Marketplace) -> DataFrame:
    """Per vendor and month: sales, refunds, open amounts, commission on delivered goods and the payout."""
    orders = valid_orders(m).select("order_id", "status", month_key("created_at").alias("month"))
    within = lambda *statuses: money_sum(F.when(F.col("status").isin(*statuses), line_revenue()))
    amounts = m.order_lines.join(orders, "order_id").groupBy("vendor_id", "month").agg(
        money_sum(line_revenue()).alias("sales"),
        within("Returned", "Refunded").alias("refunded"),
        within("Pending", "Shipped").alias("pending"),
        within("Delivered").alias("delivered"),
    )
    return (
        amounts.join(m.sellers.select("vendor_id", "commission_percentage"), "vendor_id")
        .withColumn("commission", F.col("delivered") * F.col("commission_percentage") / 100)
        .select("vendor_id", "month", "sales", "refunded", "pending", "delivered", "commission",
                (F.col("delivered") - F.col("commission")).alias("payout"))
    )


def bought_together(m: Marketplace, k: int = TOGETHER) -> DataFrame:
    """The k products most typically in the same valid orders, by cosine over orders; ties by lower id.

    Products are paired within an order only, each pair once, so the work
    grows with the orders' sizes and not with how often a product sells.
    Orders, and then pairs, are dealt out so that a task's share is bounded.
    """
    rows = m.order_lines.count()
    lines = m.order_lines.select("order_id", "product_id").join(m.products.select("product_id"), "product_id", "left_semi")
    held = spread(lines, rows, "order_id").join(valid_orders(m).select("order_id"), "order_id", "left_semi").distinct()
    pairs = held.join(held.select("order_id", F.col("product_id").alias("other_product_id")), "order_id").where(
        "product_id < other_product_id")
    pairs = spread(pairs, PAIRS_A_LINE * rows, "product_id", "other_product_id").groupBy("product_id", "other_product_id").agg(
        F.count(F.lit(1)).alias("orders_together"))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    scored = (
        pairs.join(orders, "product_id")
        .join(orders.select(F.col("product_id").alias("other_product_id"), F.col("_n").alias("_m")), "other_product_id")
        .select("product_id", "other_product_id", "orders_together",
                (F.col("orders_together") / F.sqrt(F.col("_n") * F.col("_m"))).alias("similarity"))
    )
    both = scored.unionByName(scored.select(
        F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"),
        "orders_together", "similarity"))
    best = ranked_within(both, ["product_id"], [sig12_key(F.col("similarity")).desc(), F.col("other_product_id")], k)
    return best.select("product_id", F.col("rank").cast("int").alias("rank"), "other_product_id",
                       "orders_together", "similarity")


def portal_tables(m: Marketplace) -> dict[str, DataFrame]:
    """The tables behind the portals: per vendor and month, product, category and customer."""
    owned = (
        m.order_lines.select("order_id", "product_id", "quantity", "price_per_unit")
        .join(m.products.select("product_id", "vendor_id", "category"), "product_id")
    )
    orders = valid_orders(m).select("order_id", "customer_id", "created_at")
    per_order = (
        owned.groupBy("vendor_id", "order_id").agg(F.sum(line_revenue()).alias("_revenue")).join(orders, "order_id")
    )
    per_product = owned.join(orders.select("order_id"), "order_id", "left_semi")
    return {
        "months": per_order.groupBy("vendor_id", month_key("created_at").alias("month")).agg(
            money_sum(F.col("_revenue")).alias("revenue"), F.count(F.lit(1)).alias("orders")),
        "products": per_product.groupBy("vendor_id", "product_id").agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")),
        "categories": per_product.groupBy("vendor_id", "category").agg(money_sum(line_revenue()).alias("revenue")),
        "customers": per_order.groupBy("vendor_id", "customer_id").agg(
            F.count(F.lit(1)).alias("orders"), money_sum(F.col("_revenue")).alias("spend"),
            F.max("created_at").alias("last_order")),
    }


def vendor_portals(m: Marketplace, tables: dict[str, DataFrame], lost_after: int = LOST_AFTER_DAYS) -> DataFrame:
    """Every vendor's headline figures from its ``portal_tables``."""
    customers = tables["customers"]
    latest = customers.groupBy("vendor_id").agg(F.max("last_order").alias("_latest"))
    known = F.col("customer_id").isNotNull()
    headline = customers.join(latest, "vendor_id").groupBy("vendor_id").agg(
        F.sum(F.col("spend").cast("decimal(28,2)")).cast("double").alias("revenue"),
        F.sum("orders").alias("order_count"),
        F.count("customer_id").alias("customers"),
        F.count_if(known & (F.col("orders") > 1)).alias("returning_customers"),
        F.count_if(known & (elapsed_days("last_order", "_latest") > lost_after)).alias("churned_customers"),
    )
    best = tables["products"].groupBy("vendor_id").agg(
        F.min_by("product_id", F.struct(-F.col("units"), F.col("product_id"))).alias("best_product_id"))
    ratings = (
        m.reviews.select("product_id", "rating").join(m.products.select("product_id", "vendor_id"), "product_id")
        .groupBy("vendor_id").agg(F.avg("rating").alias("avg_rating"))
    )
    joined = m.sellers.select("vendor_id")
    for part in (headline, best, ratings):
        joined = joined.join(part, "vendor_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return joined.select(
        "vendor_id", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), count("order_count"),
        safe_ratio(F.col("revenue"), F.col("order_count")).alias("avg_order_value"),
        *map(count, ("customers", "returning_customers", "churned_customers")), "best_product_id", "avg_rating",
    )
