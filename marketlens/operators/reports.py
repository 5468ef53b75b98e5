"""Sales, inventory, customer and vendor reports for a period or an as-of date.

Report periods are whole calendar days, written as a half-open range on
the raw order timestamp (``start <= created_at < end + 1 day``) so the
filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import elapsed_days, is_valid_status, line_revenue, money, pct, safe_ratio
from marketlens.functions.partitions import spread
from marketlens.functions.ranking import ranked_within, top_k
from marketlens.operators.catalog import is_low_stock
from marketlens.operators.churn import churn_profile_base
from marketlens.operators.customers import lifecycle_kpis
from marketlens.operators.vendors import RETURN_STATUSES
from marketlens.sources.tables import Marketplace

# Estimated refund share of revenue, by who reads the report.
REFUND_RATE = {"admin": 0.034, "vendor": 0.021}
TAX_RATE = 0.18
COST_RATIO = 0.70
# The low-stock threshold of vendors that set none.
DEFAULT_THRESHOLD = 25
ALERT_LIMIT = 4
NEW_CUSTOMER_DAYS = 30
IDLE_DAYS = 30
PAYABLE_STATUSES = ["Pending", "Shipped"]
UNKNOWN_METHOD = "Unknown"


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) and not isinstance(d, dt.datetime) else dt.date.fromisoformat(str(d)[:10])


def period_orders(m: Marketplace, start, end) -> DataFrame:
    """Orders of any status dated start..end inclusive (23:59 on end counts)."""
    lo = dt.datetime.combine(_day(start), dt.time())
    hi = dt.datetime.combine(_day(end) + dt.timedelta(days=1), dt.time())
    return m.of_months("purchases", lo, hi).where((F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(hi)))


def period_lines(m: Marketplace, start, end, *order_cols: str) -> DataFrame:
    orders = period_orders(m, start, end).select("order_id", *order_cols)
    return m.of_months("order_lines", _day(start), _day(end)).join(orders, "order_id")


def within_period(m: Marketplace, start, end) -> Marketplace:
    """``m`` with the orders of the period and their lines only, for several reports on the same period.

    Both are kept dealt out by order, so that no report has to send them again to join them.
    """
    spark = m.purchases.sparkSession
    by_order = lambda rows: rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "order_id")
    orders = by_order(period_orders(m, start, end).select(*m.purchases.columns)).persist(StorageLevel.MEMORY_AND_DISK)
    lines = m.of_months("order_lines", _day(start), _day(end)).select(*m.order_lines.columns)
    lines = by_order(lines).join(orders.select("order_id"), "order_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    return m.replace(purchases=orders, order_lines=lines)


def _vendor_lines(m: Marketplace, lines: DataFrame, vendor_id: int) -> DataFrame:
    own = m.products.where(F.col("vendor_id") == F.lit(vendor_id)).select("product_id")
    return lines.join(own, "product_id", "left_semi")


def sales_report_kpis(m: Marketplace, start, end, role: str = "admin", vendor_id: int | None = None) -> DataFrame:
    if role not in REFUND_RATE:
        raise ValueError(f"unknown role {role!r}")
    lines = period_lines(m, start, end)
    if role == "vendor":
        if vendor_id is None:
            raise ValueError("a vendor report needs a vendor_id")
        lines = _vendor_lines(m, lines, vendor_id)
    return lines.agg(
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast("double").alias("revenue"),
        F.count_distinct("order_id").alias("order_count"),
    ).select(
        "revenue", "order_count",
        safe_ratio(F.col("revenue"), F.col("order_count")).alias("avg_order_value"),
        (F.col("revenue") * F.lit(REFUND_RATE[role])).alias("est_refunds"),
    )


def product_performance(m: Marketplace, start, end) -> DataFrame:
    per_product = period_lines(m, start, end).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("_rev")
    )
    return per_product.join(m.products.select("product_id", "name", "category"), "product_id").select(
        "product_id", "name", "category", "units", F.col("_rev").cast("double").alias("revenue")
    )


def category_breakdown(m: Marketplace, start, end) -> DataFrame:
    per_product = period_lines(m, start, end).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("_rev")
    )
    cats = m.products.where(F.col("category").isNotNull()).select("product_id", "category")
    return per_product.join(cats, "product_id").groupBy("category").agg(
        F.sum("units").alias("units"), F.sum("_rev").cast("double").alias("revenue")
    )


def daily_flow(m: Marketplace, start, end) -> DataFrame:
    lines = period_lines(m, start, end, "created_at")
    per_order = lines.groupBy("order_id", F.to_date("created_at").alias("order_date")).agg(
        F.sum(line_revenue()).alias("_rev")
    )
    return per_order.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("_rev").cast("double").alias("revenue")
    )


def payment_split(m: Marketplace, start, end, tax: float = TAX_RATE) -> DataFrame:
    lines = period_lines(m, start, end, "payment_method")
    return (
        lines.groupBy(F.coalesce("payment_method", F.lit(UNKNOWN_METHOD)).alias("payment_method"))
        .agg(F.sum(line_revenue()).cast("double").alias("revenue"))
        .withColumn("tax_estimate", F.col("revenue") * F.lit(tax))
    )


def stock_and_sales(m: Marketplace, start, end, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Every product with its stock, its value at cost, and the units sold in the period at today's price."""
    sold = period_lines(m, start, end).groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    units = F.coalesce("_units", F.lit(0)).cast("bigint")
    return m.products.join(sold, "product_id", "left").select(
        "product_id", "name", "category", units.alias("units"), (units * F.col("price")).alias("revenue"),
        "current_stock", "low_stock_threshold",
        (F.col("current_stock") <= F.col("low_stock_threshold")).alias("low_stock"),
        (F.col("current_stock") * F.lit(cost_ratio) * F.col("price")).alias("stock_value"),
    )


def period_growth(m: Marketplace, start, end) -> DataFrame:
    s, e = _day(start), _day(end)
    span = (e - s).days + 1
    prev_start = s - dt.timedelta(days=span)
    lines = period_lines(m, prev_start, e, "created_at")
    current = F.col("created_at") >= F.lit(dt.datetime.combine(s, dt.time()))
    agg = lines.agg(
        F.sum(F.when(current, line_revenue())).alias("_cur"),
        F.sum(F.when(~current, line_revenue())).alias("_prev"),
    )
    return agg.select(
        F.coalesce(F.col("_cur"), F.lit(0)).cast("double").alias("current_revenue"),
        F.coalesce(F.col("_prev"), F.lit(0)).cast("double").alias("previous_revenue"),
    ).withColumn(
        "growth_pct",
        F.when(
            F.col("previous_revenue") != 0,
            F.lit(100.0) * (F.col("current_revenue") - F.col("previous_revenue")) / F.col("previous_revenue"),
        ),
    )


def inventory_valuation(m: Marketplace, cost_ratio: float = COST_RATIO) -> DataFrame:
    return m.products.agg(
        F.count_distinct("product_id").alias("product_count"),
        F.coalesce(F.sum(F.col("current_stock").cast("decimal(20,0)") * money("price")), F.lit(0))
        .cast("double")
        .alias("_value"),
        F.count_if(is_low_stock()).alias("low_stock_count"),
    ).select("product_count", (F.col("_value") * F.lit(cost_ratio)).alias("stock_value"), "low_stock_count")


def stock_ledger(m: Marketplace, start, end, receipts: DataFrame | None = None,
                 cost_ratio: float = COST_RATIO) -> DataFrame:
    """Per product: opening, received, sold and closing units for the period.

    closing is today's stock; sold counts valid orders in the period;
    received counts each receipt id once; opening is solved from the three.
    """
    out = (
        period_lines(m, start, end, "status")
        .where(is_valid_status("status"))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_out"))
    )
    receipts = m.stock_receipts if receipts is None else receipts
    lo = dt.datetime.combine(_day(start), dt.time())
    hi = dt.datetime.combine(_day(end) + dt.timedelta(days=1), dt.time())
    inbound = (
        receipts.where((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi)))
        .dropDuplicates(["receipt_id"])
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_in"))
    )
    units_in = F.coalesce("_in", F.lit(0)).cast("bigint")
    units_out = F.coalesce("_out", F.lit(0)).cast("bigint")
    return (
        m.products.select("product_id", "current_stock", "low_stock_threshold", "price")
        .join(inbound, "product_id", "left")
        .join(out, "product_id", "left")
        .select(
            "product_id",
            (F.col("current_stock") - units_in + units_out).alias("opening"),
            units_in.alias("units_in"),
            units_out.alias("units_out"),
            F.col("current_stock").alias("closing"),
            "low_stock_threshold",
            (F.col("current_stock") * F.lit(cost_ratio) * F.col("price")).alias("value_at_cost"),
        )
    )


def _alert() -> F.Column:
    return F.concat(
        F.lit("SKU #"), F.col("product_id").cast("string"), F.lit(" ("), F.col("name"),
        F.lit(") needs restocking soon. Current count: "), F.col("current_stock").cast("string"), F.lit("."),
    )


def restock_alerts(m: Marketplace, limit: int = ALERT_LIMIT) -> DataFrame:
    low = m.products.where(is_low_stock()).select("product_id", "name", "current_stock")
    return low.orderBy("product_id").limit(limit).select("product_id", _alert().alias("message"))


def vendor_stock_ledger(m: Marketplace, start, end) -> DataFrame:
    """Every product's stock movement in the period, with its vendor."""
    return stock_ledger(m, start, end).join(m.products.select("product_id", "vendor_id"), "product_id")


def vendor_scoped_inventory(m: Marketplace, ledger: DataFrame, limit: int = ALERT_LIMIT,
                            cost_ratio: float = COST_RATIO) -> DataFrame:
    """The inventory report of every vendor at once: valuation, movement and the first alerts.

    ``ledger`` is the result of ``vendor_stock_ledger``. A vendor whose
    products all lack a threshold is judged by DEFAULT_THRESHOLD.
    """
    moved = ledger.groupBy("vendor_id").agg(*(F.sum(c).alias(c) for c in ("opening", "units_in", "units_out", "closing")))
    bare = m.products.groupBy("vendor_id").agg(F.max("low_stock_threshold").isNull().alias("_bare"))
    products = m.products.join(bare, "vendor_id").withColumn(
        "low_stock_threshold", F.when(F.col("_bare"), F.lit(DEFAULT_THRESHOLD)).otherwise(F.col("low_stock_threshold")))
    value = products.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum(F.col("current_stock").cast("decimal(20,0)") * money("price")).cast("double").alias("_value"),
        F.count_if(is_low_stock()).alias("low_stock_count"),
    )
    first = ranked_within(products.where(is_low_stock()), ["vendor_id"], [F.col("product_id")], limit)
    alerts = first.groupBy("vendor_id").agg(F.array_sort(F.collect_list(F.struct("rank", _alert().alias("text")))).alias("_alerts"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    joined = m.sellers.select("vendor_id")
    for part in (value, moved, alerts):
        joined = joined.join(part, "vendor_id", "left")
    return joined.select(
        "vendor_id", zero("product_count"), (F.coalesce("_value", F.lit(0.0)) * F.lit(cost_ratio)).alias("stock_value"),
        *map(zero, ("low_stock_count", "opening", "units_in", "units_out", "closing")),
        F.coalesce(F.col("_alerts.text"), F.array().cast("array<string>")).alias("alerts"),
    )


def vendor_report(m: Marketplace, business_name: str | None = None) -> DataFrame:
    """Per seller: valid purchase value, payables after commission, return rate."""
    sellers = m.sellers
    if business_name is not None:
        sellers = sellers.where(F.col("business_name") == F.lit(business_name))
    lines = m.order_lines.select("order_id", "vendor_id", "quantity", "price_per_unit").join(
        m.purchases.select("order_id", "status"), "order_id"
    )
    values = lines.groupBy("vendor_id").agg(
        F.sum(F.when(is_valid_status("status"), line_revenue())).alias("_all"),
        F.sum(F.when(F.col("status").isin(PAYABLE_STATUSES), line_revenue())).alias("_open"),
        pct(F.count_if(F.col("status").isin(RETURN_STATUSES)), F.count(F.lit(1))).alias("return_rate"),
    )
    return (
        sellers.select("vendor_id", "business_name", "owner_name", "phone", "commission_percentage")
        .join(values, "vendor_id", "left")
        .select(
            "vendor_id", "business_name", "owner_name", "phone",
            F.coalesce(F.col("_all"), F.lit(0)).cast("double").alias("purchases_value"),
            (F.coalesce(F.col("_open"), F.lit(0)).cast("double")
             * (F.lit(1.0) - F.col("commission_percentage") / 100)).alias("payables"),
            F.coalesce("return_rate", F.lit(0.0)).alias("return_rate"),
        )
    )


def vendor_report_totals(report: DataFrame) -> DataFrame:
    return report.agg(
        F.count(F.lit(1)).alias("vendor_count"),
        F.coalesce(F.sum("purchases_value"), F.lit(0.0)).alias("total_purchases"),
        F.coalesce(F.sum("payables"), F.lit(0.0)).alias("total_payables"),
    )


def customer_report_kpis(m: Marketplace, as_of) -> DataFrame:
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    accounts = m.users.agg(F.count_if(F.col("role") == "customer").alias("total_accounts"))
    first = (
        m.purchases.where(is_valid_status("status"))
        .groupBy("customer_id")
        .agg(F.min("created_at").alias("_first"))
        .join(m.buyers.select("customer_id"), "customer_id", "left_semi")
    )
    new = first.agg(
        F.count_if(
            (F.col("_first") >= as_of_ts - F.expr(f"INTERVAL {NEW_CUSTOMER_DAYS} DAYS")) & (F.col("_first") < as_of_ts)
        ).alias("new_customers")
    )
    rate = lifecycle_kpis(m).select(F.col("retention_rate").alias("returning_rate"))
    return accounts.crossJoin(new).crossJoin(rate)


def customer_ledger(m: Marketplace, as_of, top: int = 10, inactive: int = 5,
                    profile: DataFrame | None = None) -> DataFrame:
    p = churn_profile_base(m) if profile is None else profile
    cols = [
        "customer_id", "name", F.col("frequency").alias("orders"), F.col("clv").alias("spend"),
        F.to_date("last_purchase").alias("last_active"),
    ]
    best = top_k(p, top, [F.col("clv").desc(), F.col("customer_id")]).select(
        F.lit("top").alias("list"), "rank", *cols
    )
    idle = p.where(
        F.col("last_purchase").isNull()
        | (elapsed_days("last_purchase", F.lit(as_of).cast("timestamp_ntz")) > IDLE_DAYS)
    )
    low = top_k(idle, inactive, [F.col("clv").asc(), F.col("customer_id")]).select(
        F.lit("inactive").alias("list"), "rank", *cols
    )
    return best.unionByName(low)


def vendor_sales_reports(m: Marketplace, start, end) -> DataFrame:
    """The vendor-scoped sales headline for every seller at once.

    Lines are attributed to the vendor that owns the product today. They
    are first summed per (product, order), which collapses repeats before
    the catalogue join, then per (vendor, order) for the distinct order
    count. All of an order's lines stay in one task, whose share is bounded.
    """
    lines = spread(m.of_months("order_lines", _day(start), _day(end)), m.order_lines.count(), "order_id").join(
        period_orders(m, start, end).select("order_id"), "order_id")
    per_po = lines.groupBy("product_id", "order_id").agg(F.sum(line_revenue()).alias("_rev"))
    per_vo = (
        per_po.join(m.products.select("product_id", "vendor_id"), "product_id")
        .groupBy("vendor_id", "order_id")
        .agg(F.sum("_rev").alias("_rev"))
    )
    per_v = per_vo.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("_orders"), F.sum("_rev").alias("_rev"))
    rate = REFUND_RATE["vendor"]
    return m.sellers.select("vendor_id").join(per_v, "vendor_id", "left").select(
        "vendor_id",
        F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.col("_orders"), F.lit(0)).alias("order_count"),
    ).select(
        "vendor_id", "revenue", "order_count",
        safe_ratio(F.col("revenue"), F.col("order_count")).alias("avg_order_value"),
        (F.col("revenue") * F.lit(rate)).alias("est_refunds"),
    )
