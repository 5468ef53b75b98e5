"""A trained estimate of which customers will stop ordering.

The model learns from what customers did up to one horizon before the as-of
date and whether they ordered within that horizon, so no order at or after
the as-of date touches it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import elapsed_days
from marketlens.operators.scope import valid_orders
from marketlens.sources.tables import Marketplace

HORIZON_DAYS = 60
# Orders are counted over these last days before the date of the features.
RECENT_DAYS = [30, 60, 120, 240]
REGULARIZATION = 1e-4
# The estimate while there is no past horizon to learn from.
UNTRAINED = 0.5

FEATURES = ["recency", "log_recency", "log_frequency", "inverse_frequency", "log_tenure", "pace",
            *(f"last_{days}" for days in RECENT_DAYS)]


def behaviour(orders: DataFrame, at: dt.datetime) -> DataFrame:
    """FEATURES of every customer with an order before ``at``, from those orders only."""
    moment = F.lit(at).cast("timestamp_ntz")
    age = elapsed_days("created_at", moment)
    known = orders.where(F.col("created_at") < moment).groupBy("customer_id").agg(
        F.min(age).alias("_recency"), F.max(age).alias("_tenure"), F.count(F.lit(1)).alias("_frequency"),
        *(F.log1p(F.count_if(age < days)).alias(f"last_{days}") for days in RECENT_DAYS),
    )
    return known.select(
        "customer_id", (F.col("_recency") / 100).alias("recency"), F.log1p("_recency").alias("log_recency"),
        F.log1p("_frequency").alias("log_frequency"), (1 / (F.col("_frequency") + 1)).alias("inverse_frequency"),
        F.log1p("_tenure").alias("log_tenure"),
        F.log((F.col("_frequency") + 1) / (F.col("_tenure") + 30)).alias("pace"),
        *(f"last_{days}" for days in RECENT_DAYS),
    )


def with_outcome(customers: DataFrame, orders: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``customers`` with ``churned``: no order from ``start`` until before ``end``."""
    between = (F.col("created_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("created_at") < F.lit(end).cast("timestamp_ntz"))
    active = orders.where(between).select("customer_id", F.lit(True).alias("_active")).distinct()
    # A null customer_id is one customer, as in the grouping.
    same = customers["customer_id"].eqNullSafe(active["customer_id"])
    return customers.join(active, same, "left").select(customers["*"], F.col("_active").isNull().alias("churned"))


def probability(weights: list[float], intercept: float) -> Column:
    """The trained logistic curve over FEATURES, as an expression that carries numbers instead of the model to the tasks."""
    margin = F.lit(intercept)
    for name, weight in zip(FEATURES, weights, strict=True):
        margin = margin + F.lit(weight) * F.col(name)
    return 1 / (1 + F.exp(-margin))


def predict_churn(m: Marketplace, as_of: dt.datetime, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Every earlier customer's probability of no order within the horizon, and what happened.

    ``churned`` is null while the orders do not yet reach the horizon's end.
    """
    orders = valid_orders(m).select("customer_id", "created_at")
    horizon = dt.timedelta(days=horizon_days)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = with_outcome(behaviour(orders, as_of - horizon), orders, as_of - horizon, as_of)
    training = assembler.transform(past).select("features", F.col("churned").cast("double").alias("label"))
    now = behaviour(orders, as_of)
    if training.isEmpty():
        scored = now.withColumn("churn_probability", F.lit(UNTRAINED))
    else:
        model = LogisticRegression(regParam=REGULARIZATION).fit(training)
        scored = now.withColumn("churn_probability", probability([float(w) for w in model.coefficients], float(model.intercept)))
    reached = orders.agg(F.coalesce(F.max("created_at") >= F.lit(as_of + horizon).cast("timestamp_ntz"), F.lit(False)).alias("_reached"))
    return (
        with_outcome(scored.select("customer_id", "churn_probability"), orders, as_of, as_of + horizon)
        .crossJoin(F.broadcast(reached))  # one row
        .select("customer_id", "churn_probability", F.when(F.col("_reached"), F.col("churned")).alias("churned"))
    )
