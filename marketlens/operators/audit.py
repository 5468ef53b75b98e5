"""Checks of the marketplace tables that the reports rely on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import line_revenue, money
from marketlens.sources.tables import Marketplace

# Links between tables: table, column and the table that must hold the value.
LINKS = [
    ("sellers", "user_id", "users"), ("buyers", "user_id", "users"), ("products", "vendor_id", "sellers"),
    ("order_lines", "vendor_id", "sellers"), ("purchases", "customer_id", "buyers"), ("reviews", "customer_id", "buyers"),
    ("order_lines", "order_id", "purchases"), ("order_lines", "product_id", "products"), ("reviews", "product_id", "products"),
]
TOTALS = "purchases.total_amount"
HALF_CENT = 0.005


def failing_rows(m: Marketplace) -> DataFrame:
    """(check_name, row) of every row with a broken link or a wrong order total; ``row`` is JSON."""
    def named(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(name).alias("check_name"), F.to_json(F.struct("*")).alias("row"))

    failed = [named(f"{table}.{column}", m.table(table).join(m.table(parent).select(column).distinct(), column, "left_anti"))
              for table, column, parent in LINKS]
    sums = m.order_lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("_lines"))
    off = F.abs(money("total_amount") - F.coalesce("_lines", F.lit(0))) > F.lit(HALF_CENT)
    failed.append(named(TOTALS, m.purchases.join(sums, "order_id", "left").where(off).drop("_lines")))
    return reduce(DataFrame.unionByName, failed)


def summarize(m: Marketplace, failed: DataFrame) -> DataFrame:
    """One row per check with the rows it looked at and those in ``failed``."""
    tables = {f"{table}.{column}": table for table, column, _ in LINKS} | {TOTALS: "purchases"}
    counts = {table: m.table(table).agg(F.count(F.lit(1)).alias("rows_checked")) for table in sorted(set(tables.values()))}
    checked = reduce(DataFrame.unionByName, (
        counts[table].select(F.lit(name).alias("check_name"), "rows_checked") for name, table in tables.items()))
    bad = failed.groupBy("check_name").agg(F.count(F.lit(1)).alias("bad_rows"))
    return checked.join(bad, "check_name", "left").select("check_name", "rows_checked", F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"))
