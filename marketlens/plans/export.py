"""Produce and write one report package for an admin or a vendor.

A vendor may request only the sales and inventory packages, and every
table of a vendor's package is computed on the vendor-scoped marketplace.
Each table is written as its own Parquet folder with the report title,
the entity (admin or the vendor id) and the period as columns.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import reports
from marketlens.operators.scope import vendor_scope
from marketlens.sources.snapshots import shared_dir, write_counted
from marketlens.sources.tables import Marketplace

TITLES = {
    "sales": "Sales Report",
    "inventory": "Inventory Report",
    "customer": "Customer Report",
    "vendor": "Vendor Report",
}
VENDOR_KINDS = ("sales", "inventory")


def report_tables(m: Marketplace, kind: str, role: str, vendor_id: int | None, start, end,
                  as_of) -> dict[str, DataFrame]:
    """The tables of one report package, scoped for a vendor."""
    if kind not in TITLES:
        raise ValueError(f"unknown report {kind!r}")
    if role not in ("admin", "vendor"):
        raise ValueError(f"unknown role {role!r}")
    if role == "vendor":
        if kind not in VENDOR_KINDS:
            raise PermissionError(f"a vendor may not request the {kind} report")
        if vendor_id is None:
            raise ValueError("a vendor report needs a vendor_id")
        m = vendor_scope(m, vendor_id)
    if kind == "sales":
        return {
            "kpis": reports.sales_report_kpis(m, start, end, role, vendor_id),
            "products": reports.product_performance(m, start, end),
            "categories": reports.category_breakdown(m, start, end),
            "daily": reports.daily_flow(m, start, end),
            "payments": reports.payment_split(m, start, end),
        }
    if kind == "inventory":
        return {
            "kpis": reports.inventory_valuation(m),
            "ledger": reports.stock_ledger(m, start, end),
            "alerts": reports.restock_alerts(m),
        }
    if kind == "customer":
        return {"kpis": reports.customer_report_kpis(m, as_of), "ledger": reports.customer_ledger(m, as_of)}
    return {"vendor_report": reports.vendor_report(m)}


def export_report(spark: SparkSession, m: Marketplace, kind: str, role: str, start, end,
                  vendor_id: int | None = None, as_of=None, target: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Write every table of the package under ``target``; returns (table_name, row_count)."""
    as_of = as_of or dt.datetime.combine(reports._day(end) + dt.timedelta(days=1), dt.time())
    tables = report_tables(m, kind, role, vendor_id, start, end, as_of)
    target = target or shared_dir(spark, "reports", f"{kind}-{role}-{vendor_id if role == 'vendor' else 'admin'}-"
                                  f"{reports._day(start)}-{reports._day(end)}-{uuid.uuid4().hex}")
    entity = "admin" if role == "admin" else str(vendor_id)
    period = f"{reports._day(start)} to {reports._day(end)}"
    counts = []
    for name, df in tables.items():
        out = df.select(
            F.lit(TITLES[kind]).alias("title"), F.lit(entity).alias("entity"), F.lit(period).alias("period"), "*"
        )
        counts.append((name, write_counted(out, os.path.join(target, name), fmt)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
