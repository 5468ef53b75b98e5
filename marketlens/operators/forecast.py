"""Trend fits, flat-rate projections, seasonality and the stock demand model.

Series here are per day or per month, so their windows run over a few
hundred rows at most. The demand model trains once on every product's
zero-filled monthly history with MLlib's random forest.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import line_revenue, trunc_long
from marketlens.operators import sales
from marketlens.operators.catalog import product_units, stock_by_category
from marketlens.operators.scope import valid_orders
from marketlens.operators.vendors import vendor_fulfillment, vendor_ratings
from marketlens.sources.snapshots import exists, move, shared_dir
from marketlens.sources.tables import Marketplace

# Trend used when there are fewer than two sales days.
DEFAULT_REVENUE_INTERCEPT = 1000.0
DEFAULT_ORDERS_INTERCEPT = 10.0
HORIZON = 30
# Flat growth rates of the projection screen.
CUSTOMER_GROWTH = 0.12
DEMAND_GROWTH = 1.15
VENDOR_GROWTH = 1.05
DEMAND_IF_NO_SALES = 150
VENDORS_IF_NONE = 5
REVENUE_STEPS = [1.05, 1.10, 1.15]
ORDER_STEPS = [1.04, 1.08, 1.12]
BASE_FROM = 0.8
BASE_TO = 1.15
# Rise of the customer-base factor from the first to the last month.
BASE_STEP = 0.35
CATEGORY_UPLIFT = 1.12
REORDER_FACTOR = 1.5
VENDOR_LIFT = 3.5
# Units assumed for a product that never sold, and the offset of the demand feature.
UNITS_IF_NEVER_SOLD = 10
DEMAND_FEATURE_OFFSET = 5
STOCK_FLOOR = 15
FOREST_TREES = 10


def indexed_days(m: Marketplace) -> DataFrame:
    """Daily valid sales numbered 0, 1, ... in date order (missing days do not count)."""
    w = Window.orderBy("order_date")
    return sales.daily_sales(m).withColumn("idx", (F.row_number().over(w) - 1).cast("bigint"))


def _fit(days: DataFrame) -> DataFrame:
    """Least-squares lines of revenue and orders on the day index; defaults under two days."""
    two = F.count(F.lit(1)) >= 2
    return days.agg(
        F.count(F.lit(1)).alias("days"),
        F.when(two, F.regr_slope("revenue", "idx")).otherwise(0.0).alias("revenue_slope"),
        F.when(two, F.regr_intercept("revenue", "idx")).otherwise(DEFAULT_REVENUE_INTERCEPT).alias("revenue_intercept"),
        F.when(two, F.regr_slope("order_count", "idx")).otherwise(0.0).alias("orders_slope"),
        F.when(two, F.regr_intercept("order_count", "idx")).otherwise(DEFAULT_ORDERS_INTERCEPT).alias("orders_intercept"),
    )


def daily_trend(m: Marketplace) -> DataFrame:
    return _fit(indexed_days(m)).select(
        F.col("days").cast("bigint").alias("days"),
        F.coalesce("revenue_slope", F.lit(0.0)).alias("revenue_slope"),
        F.coalesce("revenue_intercept", F.lit(DEFAULT_REVENUE_INTERCEPT)).alias("revenue_intercept"),
        F.coalesce("orders_slope", F.lit(0.0)).alias("orders_slope"),
        F.coalesce("orders_intercept", F.lit(DEFAULT_ORDERS_INTERCEPT)).alias("orders_intercept"),
    )


def _sum_of_line(intercept: F.Column, slope: F.Column, n: F.Column, h: int) -> F.Column:
    """Sum of intercept + slope x i for i = n .. n + h - 1."""
    return F.lit(float(h)) * intercept + slope * (F.lit(float(h)) * n + F.lit(h * (h - 1) / 2.0))


def sales_forecast(m: Marketplace, horizon: int = HORIZON) -> DataFrame:
    t = daily_trend(m)
    rev = _sum_of_line(F.col("revenue_intercept"), F.col("revenue_slope"), F.col("days"), horizon)
    orders = _sum_of_line(F.col("orders_intercept"), F.col("orders_slope"), F.col("days"), horizon)
    return t.select(
        F.lit(horizon).cast("int").alias("horizon_days"),
        F.greatest(rev, F.lit(0.0)).alias("forecast_revenue"),
        trunc_long(F.greatest(orders, F.lit(0.0))).alias("forecast_orders"),
    )


def growth_projections(m: Marketplace) -> DataFrame:
    customers = m.buyers.agg(F.count(F.lit(1)).alias("_c"))
    units = sales.valid_units(m)
    vendors = m.sellers.agg(F.count(F.lit(1)).alias("_v"))
    return customers.crossJoin(units).crossJoin(vendors).select(
        trunc_long(F.col("_c").cast("double") * F.lit(CUSTOMER_GROWTH)).alias("customer_growth"),
        F.when(F.col("units").isNull(), F.lit(DEMAND_IF_NO_SALES).cast("bigint"))
        .otherwise(trunc_long(F.col("units").cast("double") * F.lit(DEMAND_GROWTH)))
        .alias("product_demand"),
        F.when(F.col("_v") == 0, F.lit(VENDORS_IF_NONE).cast("bigint"))
        .otherwise(trunc_long(F.col("_v").cast("double") * F.lit(VENDOR_GROWTH)))
        .alias("vendor_growth"),
    )


def monthly_projection(m: Marketplace) -> DataFrame:
    """Monthly gross history plus three projected months scaled from the latest month."""
    hist = sales.monthly_gross(m).withColumn("is_projection", F.lit(False))
    last = hist.agg(F.max_by(F.struct("month", "revenue", "order_count"), "month").alias("l")).where(
        F.col("l").isNotNull()
    )
    steps = F.array(*[
        F.struct(F.lit(i + 1).alias("i"), F.lit(r).alias("rf"), F.lit(o).alias("of"))
        for i, (r, o) in enumerate(zip(REVENUE_STEPS, ORDER_STEPS))
    ])
    proj = last.select("l", F.explode(steps).alias("s")).select(
        F.date_format(F.add_months(F.to_date(F.concat(F.col("l.month"), F.lit("-01"))), F.col("s.i")), "yyyy-MM").alias(
            "month"
        ),
        (F.col("l.revenue") * F.col("s.rf")).alias("revenue"),
        trunc_long(F.col("l.order_count").cast("double") * F.col("s.of")).alias("order_count"),
        F.lit(True).alias("is_projection"),
    )
    return hist.select("month", "revenue", "order_count", "is_projection").unionByName(proj)


def actual_vs_predicted(m: Marketplace) -> DataFrame:
    p = monthly_projection(m)
    last_actual = p.where(~F.col("is_projection")).agg(F.max("month").alias("_last"))
    return p.crossJoin(F.broadcast(last_actual)).select(
        "month",
        F.when(~F.col("is_projection"), F.col("revenue")).alias("actual"),
        F.when(F.col("is_projection") | (F.col("month") == F.col("_last")), F.col("revenue")).alias("predicted"),
    )


def customer_base_projection(m: Marketplace) -> DataFrame:
    months = monthly_projection(m).select("month")
    c = m.buyers.agg(F.count(F.lit(1)).cast("double").alias("_c"))
    # One row per month of the timeline: a small, bounded window.
    w = Window.orderBy("month")
    ranked = months.withColumn("_i", F.row_number().over(w) - 1).withColumn(
        "_m", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    )
    f = (
        F.when(F.col("_m") == 1, F.lit(BASE_FROM))
        .when(F.col("_i") == F.col("_m") - 1, F.lit(BASE_TO))
        .otherwise(F.lit(BASE_FROM) + F.lit(BASE_STEP) * F.col("_i") / (F.col("_m") - 1))
    )
    return ranked.crossJoin(c).select("month", trunc_long(F.col("_c") * f).alias("customer_base"))


def category_demand(m: Marketplace, uplift: float = CATEGORY_UPLIFT) -> DataFrame:
    return stock_by_category(m).select(
        "category", "total_stock",
        trunc_long(F.col("total_stock").cast("double") * F.lit(uplift)).alias("projected_demand"),
    )


def replenishment(m: Marketplace, factor: float = REORDER_FACTOR, limit: int | None = None) -> DataFrame:
    out = m.products.select(
        "product_id", "name", "current_stock", "low_stock_threshold",
        trunc_long(F.col("low_stock_threshold").cast("double") * F.lit(factor)).alias("reorder_quantity"),
    )
    return out.orderBy("product_id").limit(limit) if limit is not None else out


def vendor_projection(m: Marketplace, lift: float = VENDOR_LIFT, limit: int | None = None) -> DataFrame:
    """Score from fulfilment rate, else rating x 20, plus a lift, clamped to [50, 100].

    With a limit, only the vendors with the lowest ids.
    """
    sellers = m.sellers.select("vendor_id", "business_name")
    base = F.coalesce(F.col("fulfillment_rate"), F.col("avg_rating") * 20)
    return (
        (sellers if limit is None else sellers.orderBy("vendor_id").limit(limit))
        .join(vendor_fulfillment(m).select("vendor_id", "fulfillment_rate"), "vendor_id", "left")
        .join(vendor_ratings(m).select("vendor_id", "avg_rating"), "vendor_id", "left")
        .select(
            "vendor_id", "business_name", base.alias("base"),
            F.least(F.lit(100.0), F.greatest(F.lit(50.0), base + F.lit(lift))).alias("projected_score"),
        )
    )


def seasonal_index(m: Marketplace) -> DataFrame:
    """Valid line revenue per (category, quarter) over its category's mean quarter."""
    lines = sales.lines_with_orders(
        m.order_lines, valid_orders(m).withColumn("quarter", F.quarter("created_at")), "quarter"
    )
    per_product = lines.groupBy("product_id", "quarter").agg(F.sum(line_revenue()).alias("_rev"))
    cats = m.products.where(F.col("category").isNotNull()).select("product_id", "category")
    per_cat = per_product.join(cats, "product_id").groupBy("category", "quarter").agg(F.sum("_rev").alias("_rev"))
    w = Window.partitionBy("category")
    mean = F.sum("_rev").over(w).cast("double") / F.count(F.lit(1)).over(w)
    return per_cat.select(
        "category", F.col("quarter").cast("int").alias("quarter"),
        F.col("_rev").cast("double").alias("revenue"),
        (F.col("_rev").cast("double") / mean).alias("seasonal_index"),
    )


def forecast_accuracy(m: Marketplace, holdout: int = HORIZON) -> DataFrame:
    """Fit the daily trend without the last ``holdout`` sales days and score it on them."""
    days = indexed_days(m).persist(StorageLevel.MEMORY_AND_DISK)
    n = days.agg(F.count(F.lit(1)).alias("n"))
    marked = days.crossJoin(F.broadcast(n)).withColumn("_train", F.col("idx") < F.col("n") - holdout)
    fit = _fit(marked.where("_train")).select(
        F.coalesce("revenue_slope", F.lit(0.0)).alias("rs"),
        F.coalesce("revenue_intercept", F.lit(DEFAULT_REVENUE_INTERCEPT)).alias("ri"),
        F.coalesce("orders_slope", F.lit(0.0)).alias("os"),
        F.coalesce("orders_intercept", F.lit(DEFAULT_ORDERS_INTERCEPT)).alias("oi"),
    )
    test = marked.where(~F.col("_train")).crossJoin(F.broadcast(fit))
    errs = test.agg(
        F.count(F.lit(1)).alias("held_out_days"),
        F.sum(F.abs(F.col("ri") + F.col("rs") * F.col("idx") - F.col("revenue"))).alias("re"),
        F.sum("revenue").alias("ra"),
        F.sum(F.abs(F.col("oi") + F.col("os") * F.col("idx") - F.col("order_count"))).alias("oe"),
        F.sum(F.col("order_count").cast("double")).alias("oa"),
    ).crossJoin(n)

    def acc(err: str, actual: str) -> F.Column:
        score = F.greatest(F.lit(0.0), F.lit(100.0) * (F.lit(1.0) - F.col(err) / F.col(actual)))
        ok = (F.col("n") > holdout) & (F.coalesce(F.col(actual), F.lit(0.0)) != 0)
        return F.when(ok, score).otherwise(F.lit(0.0))

    return errs.select(
        F.explode(F.array(
            F.struct(F.lit("revenue").alias("measure"), acc("re", "ra").alias("accuracy")),
            F.struct(F.lit("orders").alias("measure"), acc("oe", "oa").alias("accuracy")),
        )).alias("x"),
        F.col("held_out_days").cast("bigint").alias("held_out_days"),
    ).select("x.measure", "held_out_days", "x.accuracy")


def demand_features(m: Marketplace, vendor_id: int | None = None) -> DataFrame:
    """Per product: stock, all-time units (10 if never sold) and units // 12 + 5."""
    products = m.products
    lines = m.order_lines
    if vendor_id is not None:
        products = products.where(F.col("vendor_id") == F.lit(vendor_id))
        lines = lines.where(F.col("vendor_id") == F.lit(vendor_id))
    units = F.coalesce(F.col("units"), F.lit(UNITS_IF_NEVER_SOLD).cast("bigint"))
    return products.select("product_id", F.col("name").alias("product_name"), "current_stock").join(
        product_units(lines), "product_id", "left"
    ).select(
        "product_id", "product_name", "current_stock", units.alias("units"),
        (F.floor(units / 12) + DEMAND_FEATURE_OFFSET).cast("bigint").alias("demand_feature"),
    )


def monthly_history(m: Marketplace) -> DataFrame:
    """Units per product and month, zero-filled from the first sale month to the last data month.

    Lines are summed per (product, month) before the months are filled, so
    a best-selling product is one row per month, not one per line.
    """
    lines = sales.lines_with_orders(
        m.order_lines, m.purchases.withColumn("month_start", F.trunc("created_at", "month")), "month_start"
    )
    actual = lines.groupBy("product_id", "month_start").agg(F.sum("quantity").alias("units"))
    last = m.purchases.agg(F.trunc(F.max("created_at"), "month").alias("_last"))
    first = actual.groupBy("product_id").agg(F.min("month_start").alias("_first"))
    grid = first.crossJoin(F.broadcast(last)).select(
        "product_id",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    )
    return grid.join(actual, ["product_id", "month_start"], "left").select(
        "product_id", "month_start", F.coalesce("units", F.lit(0)).cast("double").alias("units")
    )


def history_features(hist: DataFrame) -> DataFrame:
    """Previous month's units, mean of the previous three months and month of year."""
    w = Window.partitionBy("product_id").orderBy("month_start")
    return hist.select(
        "product_id", "month_start", "units",
        F.lag("units", 1).over(w).alias("prev_units"),
        F.avg("units").over(w.rowsBetween(-3, -1)).alias("mean3_units"),
        F.month("month_start").cast("double").alias("month_of_year"),
    )


FEATURES = ["prev_units", "mean3_units", "month_of_year"]


def train_demand_model(hist: DataFrame, trees: int = FOREST_TREES, seed: int = 42):
    train = history_features(hist).where(F.col("prev_units").isNotNull())
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    rf = RandomForestRegressor(numTrees=trees, seed=seed, labelCol="units", featuresCol="features")
    return rf.fit(assembled)


def stored_demand_model(hist: DataFrame, trees: int = FOREST_TREES, model_dir: str | None = None) -> RandomForestRegressionModel:
    """The forest for these monthly histories, trained only if none is stored yet.

    Models are kept below ``model_dir`` (by default in the shared checkpoint
    directory) by the last month of the data and a digest of all histories, so
    every later call on the same data finds them, and changed data does not.
    """
    spark = hist.sparkSession
    digest = F.sum(F.xxhash64("product_id", "month_start", "units").cast("decimal(38,0)"))
    last, *known = hist.agg(F.date_format(F.max("month_start"), "yyyy-MM"), F.count(F.lit(1)), digest).first()
    name = f"demand-{last}-{trees}-{hashlib.sha256(repr(known).encode()).hexdigest()[:16]}"
    root = model_dir or shared_dir(spark, "models")
    if not exists(spark, target := os.path.join(root, name)):
        model = train_demand_model(hist, trees)
        unfinished = f"{target}-{uuid.uuid4().hex}"
        model.write().save(unfinished)
        # Readers see a whole model or none. Where another job was first, its equal model stays in use.
        move(spark, unfinished, target)
        return model
    return RandomForestRegressionModel.load(target)


def next_month_features(m: Marketplace, hist: DataFrame) -> DataFrame:
    """Features of the month after the last one for every product; zeros for products never sold."""
    w = Window.partitionBy("product_id").orderBy(F.col("month_start").desc())
    recent = hist.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 3)
    feats = recent.groupBy("product_id").agg(
        F.max(F.when(F.col("_r") == 1, F.col("units"))).alias("prev_units"),
        F.avg("units").alias("mean3_units"),
    )
    last = m.purchases.agg(F.add_months(F.trunc(F.max("created_at"), "month"), 1).alias("_next"))
    return (
        m.products.select("product_id", F.col("name").alias("product_name"), "current_stock")
        .join(feats, "product_id", "left")
        .crossJoin(F.broadcast(last))
        .select(
            "product_id", "product_name", "current_stock",
            F.coalesce("prev_units", F.lit(0.0)).alias("prev_units"),
            F.coalesce("mean3_units", F.lit(0.0)).alias("mean3_units"),
            F.month("_next").cast("double").alias("month_of_year"),
        )
    )


def forecast_demand(m: Marketplace, vendor_id: int | None = None, trees: int = FOREST_TREES,
                    floor: int = STOCK_FLOOR, model_dir: str | None = None) -> DataFrame:
    """Next month's required stock per product: max(trunc(forest prediction), floor).

    The forest is trained once on all products' monthly histories and found
    again by later calls (see ``stored_demand_model``).
    """
    hist = monthly_history(m).persist(StorageLevel.MEMORY_AND_DISK)
    model = stored_demand_model(hist, trees, model_dir)
    feats = next_month_features(m, hist)
    if vendor_id is not None:
        feats = feats.join(m.products.where(F.col("vendor_id") == F.lit(vendor_id)).select("product_id"),
                           "product_id", "left_semi")
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats))
    return scored.select(
        "product_id", "product_name", "current_stock",
        F.greatest(trunc_long(F.col("prediction")), F.lit(floor).cast("bigint")).alias("predicted_required_stock"),
    )

