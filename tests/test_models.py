"""Laws of the fitted models and hand-built edge cases of the churn rules."""

import datetime as dt

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from marketlens.operators import churn, customers, forecast
from marketlens.sources.tables import SCHEMAS, Marketplace, load_marketplace
from tests.conftest import data_dir

T0 = dt.datetime(2026, 1, 31, 12, 0, 0)


def _market(spark, orders, buyers):
    """A marketplace from made-up rows (test input, not real customers)."""
    tables = {
        "purchases": spark.createDataFrame(orders, SCHEMAS["purchases"]),
        "buyers": spark.createDataFrame(buyers, SCHEMAS["buyers"]),
    }
    return Marketplace(tables=tables)


def test_recency_bands_use_whole_24_hour_periods(spark):
    latest = T0
    orders = [
        (1, 1, 10.0, "Delivered", latest, "UPI"),
        (2, 2, 10.0, "Delivered", latest - dt.timedelta(days=30, hours=23), "UPI"),
        (3, 3, 10.0, "Delivered", latest - dt.timedelta(days=31), "UPI"),
        (4, 4, 10.0, None, latest - dt.timedelta(days=60), "UPI"),
        (5, 5, 10.0, "Shipped", latest - dt.timedelta(days=61), "UPI"),
        (6, 6, 10.0, "Cancelled", latest, "UPI"),
    ]
    buyers = [(i, 100 + i, f"Buyer {i}", None) for i in range(1, 8)]
    p = {r.customer_id: r for r in churn.churn_profile(_market(spark, orders, buyers)).collect()}
    assert [p[i].churn_risk for i in (1, 2, 3, 4, 5)] == ["Low", "Low", "Medium", "Medium", "High"]
    assert p[4].frequency == 1  # a null status is a valid order
    for i in (6, 7):  # only cancelled orders, or none at all
        assert (p[i].frequency, p[i].clv, p[i].recency_days, p[i].churn_risk) == (0, 0.0, 180, "High")
        assert (p[i].clv_tier, p[i].segment) == ("Low Value", "Inactive")


def test_equal_spend_puts_every_buyer_in_the_top_tier(spark):
    orders = [(i, i, 50.0, "Delivered", T0, "COD") for i in range(1, 6)]
    buyers = [(i, i, None, None) for i in range(1, 7)]
    p = churn.churn_profile(_market(spark, orders, buyers)).collect()
    tiers = {r.customer_id: r.clv_tier for r in p}
    assert all(tiers[i] == "High Value" for i in range(1, 6)) and tiers[6] == "Low Value"


def test_kmeans_clusters_are_locally_optimal_and_named_by_spend(spark):
    m = load_marketplace(spark, data_dir("sf0.01"))
    seg = customers.kmeans_segments(customers.rfm(m), restarts=2)
    z = customers.standardize(seg, customers.RFM).toPandas()
    cols = [f"{c}_z" for c in customers.RFM]
    means = z.groupby("segment")[cols].mean()
    for _, row in z.iterrows():
        d = ((means - row[cols].astype(float)) ** 2).sum(axis=1)
        assert d[row["segment"]] <= d.min() + 1e-9
    spend = z.groupby("segment")["monetary"].mean()
    present = [s for s in customers.SEGMENTS if s in spend.index]
    assert all(spend[a] > spend[b] for a, b in zip(present, present[1:]))
    rfm = {r.customer_id: tuple(r)[1:] for r in customers.rfm(m).collect()}
    assert all(rfm[r.customer_id] == (r.recency, r.frequency, r.monetary) for r in seg.collect())


def test_kmeans_under_four_customers(spark):
    df = spark.createDataFrame(
        [(7, 3, 2, 10.0), (3, 1, 5, 99.0), (9, 2, 1, 5.0)], "customer_id bigint, recency bigint, frequency bigint, monetary double"
    )
    seg = {r.customer_id: r.segment for r in customers.kmeans_segments(df).collect()}
    assert seg == {3: "Premium", 7: "Regular", 9: "Regular"}


def test_customer_scores_laws(spark):
    m = load_marketplace(spark, data_dir("sf0.001"))
    rows = customers.customer_scores(m, dt.datetime(2026, 7, 16), restarts=2).collect()
    assert len(rows) == m.buyers.count()
    for r in rows:
        assert 0.0 <= r.churn_probability <= 1.0
        expected = None if r.churn_probability == 0 else (
            "Low" if r.churn_probability <= 0.4 else "Medium" if r.churn_probability <= 0.7 else "High"
        )
        assert r.risk_level == expected
        assert abs(r.predicted_clv_12m - round(r.monetary * 1.15 + 150, 2)) < 0.011
        assert r.segment in customers.SEGMENTS


def test_forest_floor_and_holdout_error(spark):
    m = load_marketplace(spark, data_dir("sf0.01"))
    out = forecast.forecast_demand(m).collect()
    assert len(out) == m.products.count() and all(r.predicted_required_stock >= 15 for r in out)
    hist = forecast.monthly_history(m)
    last = hist.agg(F.max("month_start")).first()[0]
    feats = forecast.history_features(hist).where(F.col("prev_units").isNotNull())
    assembled = VectorAssembler(inputCols=forecast.FEATURES, outputCol="features").transform(feats)
    model = RandomForestRegressor(numTrees=10, seed=42, labelCol="units").fit(
        assembled.where(F.col("month_start") < F.lit(last))
    )
    test = model.transform(assembled.where(F.col("month_start") == F.lit(last)))
    errs = test.agg(
        F.avg(F.abs(F.col("prediction") - F.col("units"))).alias("forest"),
        F.avg(F.abs(F.col("prev_units") - F.col("units"))).alias("naive"),
    ).first()
    assert errs.forest <= 1.1 * errs.naive


def test_later_forecasts_train_nothing(spark, monkeypatch, tmp_path):
    m = load_marketplace(spark, data_dir("sf0.001"))
    first = forecast.forecast_demand(m, model_dir=str(tmp_path)).orderBy("product_id").collect()
    monkeypatch.setattr(forecast, "train_demand_model", None)
    assert forecast.forecast_demand(m, model_dir=str(tmp_path)).orderBy("product_id").collect() == first
    changed = m.replace(order_lines=m.order_lines.where("quantity < 10"))
    with pytest.raises(TypeError):
        forecast.forecast_demand(changed, model_dir=str(tmp_path))


def test_directory_defaults_and_segment_filter(spark):
    m = _market(spark, [(1, 1, 10.0, "Delivered", T0, "UPI")], [(1, 1, None, None), (2, 2, "Ana", None)])
    assignment = spark.createDataFrame([(1, "Regular", 10.0)], "customer_id bigint, segment string, clv double")
    rows = {r.customer_id: tuple(r)[1:] for r in customers.customer_directory(m, assignment).collect()}
    assert rows == {1: ("Customer #1", "N/A", "Regular", 10.0), 2: ("Ana", "N/A", "Inactive", 0.0)}
    only = customers.customer_directory(m, assignment, segment="Inactive").collect()
    assert [r.customer_id for r in only] == [2]
