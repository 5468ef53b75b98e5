"""The admin landing page as one long table of labelled figures.

Each section is computed by its operator; the sections are unioned into
(section, position, label, value) rows so one action refreshes the page;
products low in stock carry their category and threshold too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import top_k
from marketlens.operators import catalog, forecast, sales, vendors
from marketlens.sources.tables import Marketplace

LOW_STOCK_SHOWN = 5
FORECASTS_SHOWN = 8
TOP_VENDORS_SHOWN = 5


def _long(df: DataFrame, section: str, pos, label, value, category=None, threshold=None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"), pos.cast("int").alias("position"),
        label.cast("string").alias("label"), value.cast("double").alias("value"),
        F.lit(category).cast("string").alias("category"), F.lit(threshold).cast("double").alias("threshold"),
    )


def admin_dashboard(m: Marketplace) -> dict[str, DataFrame]:
    """The page's tables: headline, entity counts, monthly gross, top vendors, low stock, forecasts."""
    forecasts = forecast.forecast_demand(m)
    return {
        "headline": sales.sales_kpis(m),
        "entities": sales.entity_counts(m),
        "monthly_gross": sales.monthly_gross(m),
        "top_vendors": vendors.top_vendors(m, TOP_VENDORS_SHOWN),
        "low_stock": catalog.low_stock(m, LOW_STOCK_SHOWN),
        "forecasts": top_k(forecasts, FORECASTS_SHOWN, [F.col("product_id")], "position"),
    }


def admin_dashboard_rows(m: Marketplace) -> DataFrame:
    d = admin_dashboard(m)
    head = d["headline"].selectExpr(
        "stack(5, 1, 'gmv', gmv, 2, 'revenue', revenue, 3, 'profit', profit, "
        "4, 'order_count', CAST(order_count AS DOUBLE), 5, 'avg_order_value', avg_order_value) AS (p, l, v)"
    )
    ents = d["entities"].selectExpr(
        "stack(4, 1, 'total_vendors', total_vendors, 2, 'total_customers', total_customers, "
        "3, 'total_products', total_products, 4, 'total_orders', total_orders) AS (p, l, v)"
    )
    # One row per month: a small, bounded window.
    month_pos = F.dense_rank().over(Window.orderBy("month"))
    parts = [
        _long(head, "headline", F.col("p"), F.col("l"), F.col("v")),
        _long(ents, "entities", F.col("p"), F.col("l"), F.col("v")),
        _long(d["monthly_gross"], "monthly_gross", month_pos, F.col("month"), F.col("revenue")),
        _long(d["top_vendors"], "top_vendors", F.col("rank"), F.col("business_name"), F.col("revenue")),
        _long(top_k(d["low_stock"], LOW_STOCK_SHOWN, [F.col("product_id")], "p"), "low_stock", F.col("p"),
              F.col("name"), F.col("current_stock"), F.col("category"), F.col("low_stock_threshold")),
        _long(d["forecasts"], "demand_forecast", F.col("position"), F.col("product_name"),
              F.col("predicted_required_stock")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

