"""Keeping stored orders and their daily sales up to date from a feed of new and changed orders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import CANCELLED, is_valid_status, money
from marketlens.sources.tables import SCHEMAS, Delta

SUM = "decimal(28,2)"


@dataclass
class OrderMerge:
    """``orders`` is what changes in the orders table; ``daily`` the sales of all dates; ``report`` the feed's dates."""

    orders: Delta
    daily: DataFrame
    report: DataFrame


def _sums(orders: DataFrame, sign: int) -> DataFrame:
    """What valid orders add to (``sign`` 1) or take from (-1) the sales of their dates."""
    valid = is_valid_status()
    return orders.select(
        F.to_date("created_at").alias("order_date"), F.when(valid, money("total_amount") * sign).alias("revenue"),
        F.when(valid, F.lit(sign)).alias("orders"))


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row for each order of a feed that may repeat itself, in any row order.

    A cancellation is final. Other versions of an order carry no time of
    change, so the greatest row is taken, whichever came last.
    """
    columns = SCHEMAS["purchases"].fieldNames()
    version = F.struct(F.col("status").eqNullSafe(CANCELLED).alias("final"), *columns)
    return feed.groupBy(F.col("order_id").alias("_key")).agg(F.max(version).alias("_last")).select(*(f"_last.{c}" for c in columns))


def merge_order_feed(orders: DataFrame, daily: DataFrame, feed: DataFrame) -> OrderMerge:
    """Replace or add the feed's orders, and correct the sales of the dates they touch.

    ``daily`` (order_date, revenue, order_count) holds the sales of ``orders``.
    Only stored orders that the feed replaces are looked at: what they added
    to their dates is taken off again, so history is not summed up anew.
    Applying a feed twice changes nothing.
    """
    feed = latest_versions(feed)
    # Order ids grow with time, so this range keeps most of a large table from being read.
    first, last = feed.agg(F.min("order_id"), F.max("order_id")).first()
    replaced = orders.where(F.col("order_id").between(first, last)).join(feed.select("order_id"), "order_id", "left_semi")
    change = _sums(feed, 1).unionByName(_sums(replaced, -1)).groupBy("order_date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM).alias("more"), F.coalesce(F.sum("orders"), F.lit(0)).alias("more_orders"))
    named = feed.select(F.to_date("created_at").alias("order_date")).distinct().withColumn("in_feed", F.lit(True))
    before, orders_before = F.coalesce(F.col("revenue").cast(SUM), F.lit(0).cast(SUM)), F.coalesce("order_count", F.lit(0))
    merged = daily.join(change, "order_date", "full").join(named, "order_date", "left").select(
        "order_date", "in_feed", before.cast("double").alias("revenue_before"), orders_before.cast("bigint").alias("orders_before"),
        (before + F.coalesce("more", F.lit(0).cast(SUM))).cast("double").alias("revenue_after"),
        (orders_before + F.coalesce("more_orders", F.lit(0))).cast("bigint").alias("orders_after"))
    return OrderMerge(
        Delta(feed, feed.select("order_id")),
        merged.where("orders_after > 0").select("order_date", F.col("revenue_after").alias("revenue"), F.col("orders_after").alias("order_count")),
        merged.where("in_feed").drop("in_feed"))
