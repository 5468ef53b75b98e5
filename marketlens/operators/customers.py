"""Customer lifecycle figures, RFM features, k-means segments and scores."""

from __future__ import annotations

from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import elapsed_days, money, pct, round_cents, safe_ratio
from marketlens.operators.churn import buyer_activity, latest_valid_order
from marketlens.operators.scope import valid_orders
from marketlens.sources.tables import Marketplace

CHURN_DAYS = 60
# Segment names, from the highest to the lowest mean spend.
SEGMENTS = ["Premium", "Regular", "Occasional", "Inactive"]
# Values given to a customer without orders when scoring as of a date.
NO_ORDER_RECENCY = 365
CLV_GROWTH = 1.15
CLV_BASE = 150.0
RFM = ["recency", "frequency", "monetary"]


def rfm(m: Marketplace) -> DataFrame:
    """Recency, frequency and spend per customer with a valid order."""
    act = buyer_activity(valid_orders(m)).crossJoin(F.broadcast(latest_valid_order(m)))
    return act.select(
        "customer_id",
        elapsed_days("last_purchase", "_latest").alias("recency"),
        F.col("frequency").alias("frequency"),
        F.col("clv").alias("monetary"),
    )


def lifecycle_kpis(m: Marketplace, churn_days: int = CHURN_DAYS) -> DataFrame:
    total = m.buyers.agg(F.count_distinct("customer_id").alias("total_customers"))
    r = rfm(m).agg(
        F.count_if(F.col("frequency") > 1).alias("returning_customers"),
        F.count_if(F.col("recency") > churn_days).alias("churned_customers"),
        F.sum(money("monetary")).alias("_spend"),
        F.count(F.lit(1)).alias("_buyers"),
    )
    return total.crossJoin(r).select(
        "total_customers",
        "returning_customers",
        (F.col("total_customers") - F.col("returning_customers")).alias("new_customers"),
        pct(F.col("returning_customers"), F.col("total_customers")).alias("retention_rate"),
        "churned_customers",
        pct(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate"),
        safe_ratio(F.col("_spend"), F.col("_buyers")).alias("avg_clv"),
    )


def lifecycle_breakdown(kpis: DataFrame) -> DataFrame:
    return kpis.selectExpr(
        "stack(4, 'composition', 'New', CAST(new_customers AS DOUBLE),"
        " 'composition', 'Returning', CAST(returning_customers AS DOUBLE),"
        " 'rates', 'Retention', retention_rate, 'rates', 'Churn', churn_rate) AS (chart, label, value)"
    )


def standardize(df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    """z-scores with the population deviation; a constant column becomes 0.

    Means and deviations are one global aggregate, broadcast back as a
    one-row frame.
    """
    stats = df.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols]
    )
    z = [
        F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        .otherwise(F.lit(0.0))
        .alias(f"{c}{suffix}")
        for c in cols
    ]
    return df.crossJoin(F.broadcast(stats)).select(*df.columns, *z)


def standardize_rfm(m: Marketplace) -> DataFrame:
    return standardize(rfm(m), RFM).select("customer_id", "recency_z", "frequency_z", "monetary_z")


def kmeans_segments(features: DataFrame, k: int = 4, seed: int = 42, restarts: int = 5,
                    max_iter: int = 200, tol: float = 1e-10) -> DataFrame:
    """Name k-means clusters of standardized RFM by descending mean monetary.

    ``features`` holds customer_id, recency, frequency, monetary. MLlib has
    no restart option, so several seeds are fitted at the same time on the persisted input
    and the lowest within-cluster cost wins. A fit stops only when no
    centre moves by more than ``tol`` (far below the data's scale), so
    every point sits in the cluster whose mean is nearest. Under k rows,
    the lowest customer_id is 'Premium' and the rest 'Regular'.
    """
    z = standardize(features, RFM)
    assembled = VectorAssembler(inputCols=[f"{c}_z" for c in RFM], outputCol="features").transform(z)
    # Every k-means iteration is a job over the input's partitions; keep one per core, not per shuffle slot.
    cores = features.sparkSession.sparkContext.defaultParallelism
    assembled = assembled.coalesce(cores).persist(StorageLevel.MEMORY_AND_DISK)
    n = assembled.count()
    if n < k:
        w = Window.orderBy("customer_id")
        return features.withColumn(
            "segment", F.when(F.row_number().over(w) == 1, SEGMENTS[0]).otherwise(SEGMENTS[1])
        ).select("customer_id", *RFM, "segment")

    def fit(number: int) -> tuple[float, int, KMeansModel]:
        limit = max_iter
        while True:
            model = KMeans(k=k, seed=seed + number, maxIter=limit, tol=tol, featuresCol="features",
                           predictionCol="cluster").fit(assembled)
            if model.summary.numIter < limit:
                return model.summary.trainingCost, number, model
            limit *= 4  # not settled yet

    # A fit is a chain of small jobs; several at once keep the cores busy.
    with ThreadPool(restarts) as pool:
        fits = pool.map(lambda job: job(), [inheritable_thread_target(features.sparkSession)(partial(fit, number)) for number in range(restarts)])
    best = min(fits, key=lambda found: found[:2])[2]
    clustered = best.transform(assembled).select("customer_id", *RFM, "cluster")
    # One row per cluster (at most k): the naming table is tiny.
    names = (
        clustered.groupBy("cluster")
        .agg(F.avg("monetary").alias("_mean"))
        .withColumn("_order", F.row_number().over(Window.orderBy(F.col("_mean").desc(), F.col("cluster"))))
        .select("cluster", F.element_at(F.array(*[F.lit(s) for s in SEGMENTS]), F.col("_order")).alias("segment"))
    )
    return clustered.join(F.broadcast(names), "cluster").select("customer_id", *RFM, "segment")


def rfm_as_of(m: Marketplace, as_of) -> DataFrame:
    """Per customer row, all orders (cancelled too) against a fixed date."""
    act = m.purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(money("total_amount")).cast("double").alias("_spend"),
        F.max("created_at").alias("_last"),
    )
    return m.buyers.select("customer_id").join(act, "customer_id", "left").select(
        "customer_id",
        F.when(F.col("_last").isNull(), F.lit(NO_ORDER_RECENCY).cast("bigint"))
        .otherwise(elapsed_days(F.col("_last"), F.lit(as_of).cast("timestamp_ntz")))
        .alias("recency"),
        F.coalesce("_n", F.lit(0)).alias("frequency"),
        F.coalesce("_spend", F.lit(0.0)).alias("monetary"),
    )


def churn_score(r: DataFrame) -> DataFrame:
    """Churn probability from recency relative to the largest recency, and its band."""
    top = r.agg(F.max("recency").alias("_r"))
    p = F.least(
        F.greatest(
            F.lit(0.85) * F.coalesce(F.try_divide(F.col("recency").cast("double"), F.col("_r")), F.lit(0.0))
            + F.lit(0.15) / (F.col("frequency") + 1),
            F.lit(0.0),
        ),
        F.lit(1.0),
    )
    band = (
        F.when(F.col("churn_probability") <= 0, F.lit(None).cast("string"))
        .when(F.col("churn_probability") <= 0.4, "Low")
        .when(F.col("churn_probability") <= 0.7, "Medium")
        .otherwise("High")
    )
    return (
        r.crossJoin(F.broadcast(top))
        .withColumn("churn_probability", p)
        .withColumn("risk_level", band)
        .drop("_r")
    )


def projected_clv(monetary: F.Column) -> F.Column:
    return round_cents(monetary * F.lit(CLV_GROWTH) + F.lit(CLV_BASE))


def customer_scores(m: Marketplace, as_of, restarts: int = 5) -> DataFrame:
    """RFM as of a date, k-means segment, churn probability and band, projected CLV."""
    r = rfm_as_of(m, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    seg = kmeans_segments(r, restarts=restarts).select("customer_id", "segment")
    return churn_score(r).join(seg, "customer_id", "left").select(
        "customer_id", "recency", "frequency", "monetary", "segment", "churn_probability", "risk_level",
        projected_clv(F.col("monetary")).alias("predicted_clv_12m"),
    )


def segment_summary(assignment: DataFrame, segment: str = "segment", spend: str = "clv") -> DataFrame:
    return assignment.groupBy(F.col(segment).alias("segment")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        (F.sum(money(F.coalesce(F.col(spend), F.lit(0.0)))).cast("double") / F.count(F.lit(1))).alias("avg_spend"),
    )


def customer_directory(m: Marketplace, assignment: DataFrame, segment: str | None = None,
                       segment_col: str = "segment", spend_col: str = "clv") -> DataFrame:
    """Every customer with display name, contact, segment ('Inactive' if none) and spend."""
    a = assignment.select("customer_id", F.col(segment_col).alias("_seg"), F.col(spend_col).alias("_spend"))
    out = m.buyers.select("customer_id", "name").join(a, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("name"), F.concat(F.lit("Customer #"), F.col("customer_id").cast("string"))).alias(
            "display_name"
        ),
        F.lit("N/A").alias("email"),
        F.coalesce("_seg", F.lit("Inactive")).alias("segment"),
        F.coalesce("_spend", F.lit(0.0)).alias("spend"),
    )
    return out.where(F.col("segment") == F.lit(segment)) if segment is not None else out


def churn_drift(m: Marketplace, before, after) -> DataFrame:
    """Every customer's churn probability and band at two dates, and by how many bands it moved towards 'High'.

    Each date sees only the purchases made up to then.
    """
    def run(as_of, prefix: str) -> DataFrame:
        known = m.purchases.where(F.col("created_at") <= F.lit(as_of).cast("timestamp_ntz"))
        return churn_score(rfm_as_of(m.replace(purchases=known), as_of)).select(
            "customer_id", F.col("churn_probability").alias(f"{prefix}_probability"), F.col("risk_level").alias(f"{prefix}_band"))

    level = lambda band: F.array_position(F.array(*map(F.lit, ("Low", "Medium", "High"))), F.col(band))
    return run(before, "before").join(run(after, "after"), "customer_id").withColumn(
        "band_change", (level("after_band") - level("before_band")).cast("int"))
