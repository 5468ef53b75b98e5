"""Valid-order filters, vendor scoping and account rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import is_valid_status, line_revenue, money_sum_or_null
from marketlens.sources.tables import Marketplace

# Seller statuses that block a vendor from signing in.
BLOCKED_VENDOR_STATUSES = ["Pending", "Suspended"]
DEFAULT_CITY = "Unknown"
DEFAULT_COMMISSION = 10.0


def valid_orders(m: Marketplace) -> DataFrame:
    """Orders that count as sales: status not exactly 'Cancelled' (null kept)."""
    return m.purchases.where(is_valid_status("status"))


def valid_items(m: Marketplace) -> DataFrame:
    """Order lines of valid orders; repeats and lines of deleted products kept."""
    keys = valid_orders(m).select("order_id")
    return m.order_lines.join(keys, "order_id", "left_semi")


def scoped_lines(m: Marketplace, vendor_id: int) -> DataFrame:
    """Lines whose product currently belongs to the vendor (every repeat counts)."""
    if vendor_id is None:
        raise ValueError("vendor_id is required for a vendor-scoped view")
    own = m.products.where(F.col("vendor_id") == F.lit(vendor_id)).select("product_id")
    return m.order_lines.join(own, "product_id", "left_semi")


def scoped_orders(m: Marketplace, vendor_id: int) -> DataFrame:
    """Orders holding at least one scoped line, totals recomputed from those lines only."""
    per_order = scoped_lines(m, vendor_id).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        money_sum_or_null(line_revenue()).alias("total_amount"),
    )
    return m.purchases.select("order_id", "customer_id", "status", "created_at", "payment_method").join(
        per_order, "order_id", "inner"
    )


def vendor_scope(m: Marketplace, vendor_id: int) -> Marketplace:
    """The marketplace as one vendor sees it.

    Its seller row, its products, their order lines, the orders holding
    them (totals recomputed from its own lines, so other vendors' lines
    never leak in), the reviews of its products and the customers of its
    orders. Vendor id 0 is a real vendor; ``None`` is refused.
    """
    if vendor_id is None:
        raise ValueError("vendor_id is required for a vendor-scoped view")
    products = m.products.where(F.col("vendor_id") == F.lit(vendor_id))
    lines = scoped_lines(m, vendor_id)
    orders = scoped_orders(m, vendor_id).select(
        "order_id", "customer_id", "total_amount", "status", "created_at", "payment_method"
    )
    reviews = m.reviews.join(products.select("product_id"), "product_id", "left_semi")
    buyers = m.buyers.join(orders.select("customer_id"), "customer_id", "left_semi")
    sellers = m.sellers.where(F.col("vendor_id") == F.lit(vendor_id))
    return m.replace(
        sellers=sellers, products=products, order_lines=lines, purchases=orders,
        reviews=reviews, buyers=buyers,
    )


def vendor_profile(m: Marketplace, vendor_id: int | None = None, user_id: int | None = None) -> DataFrame:
    """One vendor's profile by vendor id, else by login account (lowest vendor id)."""
    s = m.sellers
    cols = s.columns
    city = F.col("city") if "city" in cols else F.lit(DEFAULT_CITY)
    commission = (
        F.col("commission_percentage") if "commission_percentage" in cols else F.lit(DEFAULT_COMMISSION)
    )
    if vendor_id is not None:
        picked = s.where(F.col("vendor_id") == F.lit(vendor_id))
    elif user_id is not None:
        picked = s.where(F.col("user_id") == F.lit(user_id)).orderBy("vendor_id").limit(1)
    else:
        return s.sparkSession.createDataFrame([], _PROFILE_SCHEMA)
    return picked.select(
        "vendor_id", "user_id", "business_name", "owner_name",
        city.cast("string").alias("city"), "state",
        commission.cast("double").alias("commission_percentage"), "status",
    ).limit(1)


_PROFILE_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("business_name", T.StringType()), T.StructField("owner_name", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("commission_percentage", T.DoubleType()), T.StructField("status", T.StringType()),
])


def account_access(m: Marketplace) -> DataFrame:
    """Per account: role, the vendor it acts for, and whether it may sign in.

    A vendor account acts for the lowest vendor_id linked to it and is
    refused only while that seller is exactly 'Pending' or 'Suspended'.
    """
    first_seller = (
        m.sellers.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min_by(F.struct("vendor_id", "status"), "vendor_id").alias("s"))
        .select("user_id", F.col("s.vendor_id").alias("vendor_id"), F.col("s.status").alias("seller_status"))
    )
    is_vendor = F.col("role").eqNullSafe(F.lit("vendor"))
    return (
        m.users.select("user_id", "role")
        .join(first_seller, "user_id", "left")
        .select(
            "user_id",
            "role",
            F.when(is_vendor, F.col("vendor_id")).alias("vendor_id"),
            (~(is_vendor & F.coalesce(F.col("seller_status").isin(BLOCKED_VENDOR_STATUSES), F.lit(False))))
            .alias("allowed"),
        )
    )
