"""Marketplace analytics on Spark: sales, vendors, inventory, customers, churn,
recommendations, forecasts, reports and batch catalogue edits."""

from marketlens.sources.tables import Marketplace, load_marketplace

__all__ = ["Marketplace", "load_marketplace"]
