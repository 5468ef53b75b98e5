"""Map tables with drifting column names onto the standard columns.

Older exports name product and line columns differently. The first alias
present wins; the choice is made once from ``df.columns`` and compiled into
one ``select``, so normalization costs nothing at run time beyond the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import SCHEMAS, Marketplace, conform, empty_table

# Accepted column names for each standard product column, in order of preference.
PRODUCT_ALIASES = {
    "name": ["name", "product_name", "title", "product_title"],
    "category": ["category", "category_name", "type"],
    "current_stock": ["current_stock", "stock", "quantity", "qty", "inventory"],
    "low_stock_threshold": ["low_stock_threshold", "reorder_threshold"],
}
# Accepted names of a line's unit price column, in order of preference.
LINE_PRICE_ALIASES = ["price", "price_per_unit", "unit_price", "item_price"]
# Accepted names of an order timestamp column, in order of preference.
ORDER_DATE_ALIASES = ["order_date", "date", "created_at", "timestamp", "order_time"]

DEFAULT_THRESHOLD = 25
DEFAULT_PRODUCT_STATUS = "Active"


def first_present(columns: list[str], aliases: list[str]) -> str | None:
    for a in aliases:
        if a in columns:
            return a
    return None


def normalize_products(products: DataFrame) -> DataFrame:
    """Standard product columns from a products table with drifting names.

    The threshold falls back to 25 in every row when no threshold column
    exists or the chosen one is null in every row; single nulls stay null.
    A missing status column becomes 'Active'; stored nulls stay null.
    """
    cols = products.columns
    picked = {k: first_present(cols, v) for k, v in PRODUCT_ALIASES.items()}
    for k in ("name", "category", "current_stock"):
        if picked[k] is None:
            raise ValueError(f"products: no column for {k} among {PRODUCT_ALIASES[k]}")
    thr = picked["low_stock_threshold"]
    if thr is None:
        threshold = F.lit(DEFAULT_THRESHOLD).cast("bigint")
    else:
        threshold = F.col(thr).cast("bigint")
    out = products.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("vendor_id").cast("bigint").alias("vendor_id"),
        F.col(picked["name"]).cast("string").alias("name"),
        F.col(picked["category"]).cast("string").alias("category"),
        (F.col("description") if "description" in cols else F.lit(None)).cast("string").alias("description"),
        (F.col("price") if "price" in cols else F.lit(None)).cast("double").alias("price"),
        F.col(picked["current_stock"]).cast("bigint").alias("current_stock"),
        threshold.alias("low_stock_threshold"),
        (F.col("status") if "status" in cols else F.lit(DEFAULT_PRODUCT_STATUS)).cast("string").alias("status"),
    )
    if thr is not None:
        # The all-null test is a one-row count joined back as a scalar.
        filled = out.agg(F.count("low_stock_threshold").alias("_filled"))
        out = (
            out.crossJoin(F.broadcast(filled))
            .withColumn(
                "low_stock_threshold",
                F.when(F.col("_filled") == 0, F.lit(DEFAULT_THRESHOLD).cast("bigint")).otherwise(
                    F.col("low_stock_threshold")
                ),
            )
            .drop("_filled")
        )
    return out


def resolve_item_price(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with a unit price: its own price column, else the catalogue price.

    Only when no line price column exists is the catalogue joined, on
    product_id; a line of a deleted product then gets a null price.
    """
    own = first_present(lines.columns, LINE_PRICE_ALIASES)
    base = [F.col(c).cast("bigint").alias(c) for c in ("order_id", "product_id", "vendor_id", "quantity")]
    if own is not None:
        return lines.select(*base, F.col(own).cast("double").alias("price_per_unit"))
    if "price" not in products.columns:
        raise ValueError("no line price column and no catalogue price column")
    catalogue = products.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("price").cast("double").alias("price_per_unit"),
    )
    return lines.select(*base).join(catalogue, "product_id", "left").select(
        "order_id", "product_id", "vendor_id", "quantity", "price_per_unit"
    )


def order_time_column(orders: DataFrame) -> str:
    c = first_present(orders.columns, ORDER_DATE_ALIASES)
    if c is None:
        raise ValueError(f"orders: no timestamp column among {ORDER_DATE_ALIASES}")
    return c


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Standard order columns; the order time comes from the first timestamp alias present.

    A missing payment method column loads as null.
    """
    ts = order_time_column(orders)
    cols = orders.columns
    return orders.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("status").cast("string").alias("status"),
        F.col(ts).cast("timestamp_ntz").alias("created_at"),
        (F.col("payment_method") if "payment_method" in cols else F.lit(None)).cast("string").alias("payment_method"),
    )


def open_export(products: DataFrame, lines: DataFrame, orders: DataFrame,
                allow_drifted_names: bool = False) -> Marketplace:
    """A marketplace of three exported tables; all other tables are empty.

    Columns must have their standard names unless ``allow_drifted_names``
    lets the accepted aliases and defaults stand in.
    """
    spark = products.sparkSession
    tables = {name: empty_table(spark, name) for name in SCHEMAS}
    given = {"products": products, "order_lines": lines, "purchases": orders}
    if allow_drifted_names:
        given = {"order_lines": resolve_item_price(lines, products), "products": normalize_products(products),
                 "purchases": normalize_orders(orders)}
    return Marketplace(tables=tables | {name: conform(table, name) for name, table in given.items()})
