"""The churn estimate beats a plain score and knows nothing of later orders."""

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlens.operators.retention import predict_churn
from marketlens.sources.tables import load_marketplace
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 5, 1)


def _area(outcome: pd.Series, score: pd.Series) -> float:
    """Area under the ROC curve, from ranks."""
    positive, ranks = outcome.sum(), score.rank()
    return (ranks[outcome].sum() - positive * (positive + 1) / 2) / (positive * (len(outcome) - positive))


def test_estimate_beats_recency_score_and_constant(spark):
    folder = data_dir("sf0.01")
    got = predict_churn(load_marketplace(spark, folder), AS_OF).toPandas()
    plain = duckdb.sql(f"""
        SELECT customer_id, COUNT(*) AS orders, MIN(epoch_us(TIMESTAMP '2026-05-01') - epoch_us(created_at)) // 86400000000 AS recency
        FROM '{folder}/purchases.parquet' WHERE status IS DISTINCT FROM 'Cancelled' AND created_at < TIMESTAMP '2026-05-01' GROUP BY 1""").df()
    both = got.merge(plain, on="customer_id")
    assert len(both) == len(got) == len(plain)
    churned = both.churned.astype(bool)
    score = 0.85 * both.recency / both.recency.max() + 0.15 / (both.orders + 1)
    assert _area(churned, both.churn_probability) > _area(churned, score)
    assert np.mean((both.churn_probability - churned) ** 2) < churned.mean() * (1 - churned.mean())


def test_later_orders_change_nothing_and_an_open_horizon_has_no_outcome(spark):
    m = load_marketplace(spark, data_dir("sf0.001"))
    earlier = m.replace(purchases=m.purchases.where(F.col("created_at") < F.lit(AS_OF)))
    full = {r.customer_id: r.churn_probability for r in predict_churn(m, AS_OF).collect()}
    cut = predict_churn(earlier, AS_OF).collect()
    assert all(r.churned is None for r in cut)
    assert full.keys() == {r.customer_id for r in cut}
    assert all(abs(full[r.customer_id] - r.churn_probability) < 1e-6 for r in cut)


def test_estimates_carry_no_model_object_to_the_tasks(spark):
    plan = predict_churn(load_marketplace(spark, data_dir("sf0.001")), AS_OF)._jdf.queryExecution().toString()
    assert "churn_probability" in plan and "UDF" not in plan


def test_no_orders_and_no_past_horizon(spark):
    m = load_marketplace(spark, data_dir("sf0.001"))
    assert predict_churn(m.replace(purchases=m.purchases.limit(0)), AS_OF).count() == 0
    first = m.purchases.agg(F.min("created_at")).first()[0]
    assert {r.churn_probability for r in predict_churn(m, first + dt.timedelta(days=5)).collect()} == {0.5}
