"""Catalogue search, facets, best-sellers and inventory figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import month_key, safe_ratio
from marketlens.functions.ranking import top_k
from marketlens.operators.scope import valid_items
from marketlens.sources.tables import Marketplace


def search_products(
    m: Marketplace,
    query: str | None = None,
    vendor: str | None = None,
    category: str | None = None,
    regex: bool = True,
) -> DataFrame:
    """Products matching all given filters, with their vendor's business name.

    ``query`` is trimmed, lower-cased and searched as a regular expression
    anywhere in the lower-cased name, or literally with ``regex=False``. ``vendor`` is a business name that
    resolves to the lowest vendor_id carrying exactly that name.
    """
    p = m.products
    if query is not None:
        name, wanted = F.lower("name"), query.strip().lower()
        p = p.where(name.rlike(wanted) if regex else name.contains(wanted))
    if category is not None:
        p = p.where(F.col("category") == F.lit(category))
    if vendor is not None:
        chosen = m.sellers.where(F.col("business_name") == F.lit(vendor)).agg(
            F.min("vendor_id").alias("vendor_id")
        )
        p = p.join(chosen, "vendor_id", "left_semi")
    return p.join(m.sellers.select("vendor_id", "business_name"), "vendor_id", "left").select(
        "product_id", "vendor_id", "business_name", "category", "name", "price", "current_stock", "status"
    )


def catalog_facets(m: Marketplace) -> DataFrame:
    vendors = m.sellers.where(F.col("business_name").isNotNull()).select(
        F.lit("vendor").alias("facet"), F.col("business_name").alias("value")
    )
    cats = m.products.where(F.col("category").isNotNull()).select(
        F.lit("category").alias("facet"), F.col("category").alias("value")
    )
    return vendors.unionByName(cats).distinct()


def category_product_counts(m: Marketplace) -> DataFrame:
    return (
        m.products.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )


def product_units(lines: DataFrame) -> DataFrame:
    """Units per product; map-side partial sums absorb a best-selling product."""
    return lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))


def top_products(m: Marketplace, k: int = 10) -> DataFrame:
    """Best sellers by units over every line, catalogue products only."""
    ranked = product_units(m.order_lines).join(m.products.select("product_id", "name", "category"), "product_id")
    return top_k(ranked, k, [F.col("units").desc(), F.col("product_id")]).select(
        "rank", "product_id", "name", "category", "units"
    )


def is_low_stock() -> F.Column:
    """Stock at or below the threshold; a null threshold is never low."""
    return F.coalesce(F.col("current_stock") <= F.col("low_stock_threshold"), F.lit(False))


def inventory_kpis(m: Marketplace) -> DataFrame:
    stock = m.products.agg(
        F.coalesce(F.sum("current_stock"), F.lit(0)).alias("total_stock"),
        F.avg("current_stock").alias("_mean_stock"),
        F.count_if(is_low_stock()).alias("low_stock_count"),
    )
    out = valid_items(m).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units_out"))
    return stock.crossJoin(out).select(
        "total_stock",
        "units_out",
        (F.col("total_stock") + F.col("units_out")).alias("units_in"),
        F.when(F.col("_mean_stock") > 0, safe_ratio(F.col("units_out"), F.col("_mean_stock")))
        .otherwise(F.lit(0.0))
        .alias("turnover"),
        "low_stock_count",
    )


def low_stock(m: Marketplace, limit: int | None = None) -> DataFrame:
    """Products at or below their threshold; with a limit, the lowest product ids."""
    low = m.products.where(is_low_stock()).select(
        "product_id", "vendor_id", "name", "category", "current_stock", "low_stock_threshold"
    )
    return low.orderBy("product_id").limit(limit) if limit is not None else low


def stock_by_category(m: Marketplace) -> DataFrame:
    return (
        m.products.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("current_stock").alias("total_stock"))
    )


def monthly_units(m: Marketplace) -> DataFrame:
    """Units per order month over all orders, cancelled included.

    Lines are summed per order before the join, so the join sees one row
    per order.
    """
    per_order = m.order_lines.groupBy("order_id").agg(F.sum("quantity").alias("_units"))
    return (
        per_order.join(m.purchases.select("order_id", month_key("created_at").alias("month")), "order_id")
        .groupBy("month")
        .agg(F.sum("_units").alias("units"))
    )
