"""Per-customer churn and lifetime-value profile and the summaries built on it.

The profile is one shuffle of valid orders on customer_id (map-side partial
aggregation absorbs a heavy buyer), a left join to the customer table and
a one-row broadcast of the latest order time. It is persisted because the
value-tier quantiles and every churn summary read it again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import elapsed_days, line_revenue, money, month_key, pct
from marketlens.functions.quantiles import exact_quantiles
from marketlens.functions.ranking import top_k
from marketlens.operators.scope import valid_orders
from marketlens.sources.tables import Marketplace

# Recency of a customer who never bought, in days.
NO_ORDER_RECENCY = 180
RISKS = ["Low", "Medium", "High"]
TIERS = ["High Value", "Medium Value", "Low Value"]
TRIGGER_DAYS = 30


def latest_valid_order(m: Marketplace) -> DataFrame:
    """One row: the latest valid order time overall (customers missing from buyers included)."""
    return valid_orders(m).agg(F.max("created_at").alias("_latest"))


def buyer_activity(orders: DataFrame) -> DataFrame:
    """Per customer over the given orders: count, exact spend, first and last order time."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum(money("total_amount")).cast("double").alias("clv"),
        F.min("created_at").alias("first_purchase"),
        F.max("created_at").alias("last_purchase"),
    )


def risk_band(recency: F.Column, low: int, medium: int) -> F.Column:
    return F.when(recency <= low, "Low").when(recency <= medium, "Medium").otherwise("High")


def value_tiers(profile: DataFrame, q_low: float = 0.2, q_high: float = 0.8,
                quantiles: DataFrame | None = None) -> DataFrame:
    """Add clv_tier from quantiles of clv over customers with orders.

    ``quantiles`` (one row with q20 and q80) may be given; by default they
    are computed exactly.
    """
    if quantiles is None:
        quantiles = exact_quantiles(
            profile.where(F.col("frequency") > 0), "clv", {"q20": q_low, "q80": q_high}
        )
    has = F.col("frequency") > 0
    tier = (
        F.when(has & (F.col("clv") >= F.col("q80")), "High Value")
        .when(has & (F.col("clv") >= F.col("q20")), "Medium Value")
        .otherwise("Low Value")
    )
    return profile.crossJoin(F.broadcast(quantiles.select("q20", "q80"))).withColumn("clv_tier", tier)


def rule_segment() -> F.Column:
    return (
        F.when(F.col("clv_tier") == "High Value", "Premium")
        .when(F.col("frequency") >= 3, "Regular")
        .when(F.col("frequency") >= 1, "Occasional")
        .otherwise("Inactive")
    )


def churn_profile_base(m: Marketplace, low: int = 30, medium: int = 60, persist: bool = True) -> DataFrame:
    """Per customer: frequency, clv, purchase dates, recency and risk band (no tiers yet)."""
    activity = buyer_activity(valid_orders(m))
    base = (
        m.buyers.select("customer_id", "name")
        .join(activity, "customer_id", "left")
        .crossJoin(F.broadcast(latest_valid_order(m)))
        .select(
            "customer_id",
            "name",
            F.coalesce("frequency", F.lit(0)).alias("frequency"),
            F.coalesce("clv", F.lit(0.0)).alias("clv"),
            "first_purchase",
            "last_purchase",
            F.when(F.col("last_purchase").isNull(), F.lit(NO_ORDER_RECENCY).cast("bigint"))
            .otherwise(elapsed_days("last_purchase", "_latest"))
            .alias("recency_days"),
        )
        .withColumn(
            "churn_risk",
            F.when(F.col("last_purchase").isNull(), "High").otherwise(risk_band(F.col("recency_days"), low, medium)),
        )
    )
    return base.persist(StorageLevel.MEMORY_AND_DISK) if persist else base


def churn_profile(m: Marketplace, low: int = 30, medium: int = 60, persist: bool = True,
                  quantiles: DataFrame | None = None) -> DataFrame:
    """One row per customer: frequency, clv, purchase dates, recency, risk, tier, segment.

    The base profile is persisted: the exact tier quantiles read it three
    times and the summaries read the result again.
    """
    base = churn_profile_base(m, low, medium, persist)
    return value_tiers(base, quantiles=quantiles).select(
        "customer_id", "name", "frequency", "clv", "first_purchase", "last_purchase",
        "recency_days", "churn_risk", "clv_tier", rule_segment().alias("segment"),
    )


def churn_kpis(p: DataFrame) -> DataFrame:
    return p.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("churn_risk").isin("Medium", "High")).alias("at_risk"),
        F.coalesce(F.sum(money("clv")).cast("double") / F.count(F.lit(1)), F.lit(0.0)).alias("avg_clv"),
        F.count_if(F.col("clv_tier") == "High Value").alias("high_value_count"),
        F.count_if(F.col("frequency") > 1).alias("_returning"),
        F.count_if(F.col("churn_risk") == "High").alias("_high"),
    ).select(
        "total_customers", "at_risk", "avg_clv", "high_value_count",
        pct(F.col("_returning"), F.col("total_customers")).alias("retention_rate"),
        pct(F.col("_high"), F.col("total_customers")).alias("churn_rate"),
    )


def risk_distribution(p: DataFrame) -> DataFrame:
    return p.groupBy("churn_risk").agg(F.count(F.lit(1)).alias("customers"))


def churn_by_segment(p: DataFrame) -> DataFrame:
    return p.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn_risk") == "High").alias("_high")
    ).select("segment", "customers", pct(F.col("_high"), F.col("customers")).alias("high_risk_pct"))


def top_customers(p: DataFrame, k: int = 10) -> DataFrame:
    display = F.coalesce(F.col("name"), F.concat(F.lit("Customer ID: "), F.col("customer_id").cast("string")))
    return top_k(p, k, [F.col("clv").desc(), F.col("customer_id")]).select(
        "rank", "customer_id", display.alias("display_name"), "frequency", "clv", "churn_risk"
    )


def clv_histogram(p: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of positive clv in ``bins`` equal-width bins from the least to the greatest value.

    Bin b holds [lo + (b-1)w, lo + bw); the greatest value falls in the
    last bin. A value is placed by division and then nudged one bin when
    float rounding put it on the wrong side of an edge computed the same
    way as the reported bounds.
    """
    pos = p.where(F.col("clv") > 0).select("clv")
    stats = pos.agg(F.min("clv").alias("lo"), F.max("clv").alias("hi")).where(F.col("lo").isNotNull())
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    placed = pos.crossJoin(F.broadcast(stats)).select(
        "clv", "lo", "w",
        F.when(F.col("w") == 0, F.lit(1))
        .otherwise(F.floor((F.col("clv") - F.col("lo")) / F.col("w")) + 1)
        .cast("int")
        .alias("b0"),
    )
    def edge(b: F.Column) -> F.Column:
        return F.col("lo") + (b - 1) * F.col("w")

    placed = placed.select(
        F.when(F.col("w") == 0, F.lit(1))
        .when(F.col("clv") < edge(F.col("b0")), F.col("b0") - 1)
        .when(F.col("clv") >= edge(F.col("b0") + 1), F.col("b0") + 1)
        .otherwise(F.col("b0"))
        .alias("b")
    ).select(F.least(F.greatest(F.col("b"), F.lit(1)), F.lit(bins)).cast("int").alias("bin"))
    counts = placed.groupBy("bin").agg(F.count(F.lit(1)).alias("customers"))
    grid = stats.select(
        "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("customers", F.lit(0)).alias("customers")
    )


def monthly_churn_triggers(m: Marketplace, days: int = TRIGGER_DAYS, last: int = 12) -> DataFrame:
    """Distinct customers per month of (valid order time + days), the latest ``last`` months."""
    shifted = valid_orders(m).select(
        "customer_id", month_key(F.col("created_at") + F.expr(f"INTERVAL {int(days)} DAYS")).alias("month")
    )
    per_month = shifted.groupBy("month").agg(F.count_distinct("customer_id").alias("customers"))
    return top_k(per_month, last, [F.col("month").desc()]).select("month", "customers")


def tier_risk_matrix(p: DataFrame) -> DataFrame:
    return (
        p.groupBy("clv_tier")
        .pivot("churn_risk", RISKS)
        .agg(F.count(F.lit(1)))
        .select(
            "clv_tier",
            *[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r.lower()) for r in RISKS],
        )
    )


def tier_revenue(p: DataFrame) -> DataFrame:
    return p.groupBy("clv_tier").agg(F.sum(money("clv")).cast("double").alias("total_clv"))


def category_clv(m: Marketplace, basis: str = "order_total") -> DataFrame:
    """Mean per-customer spend attributed to each category.

    With basis 'order_total' each line contributes its whole order's total
    (an order with two lines in a category counts twice); with 'line' it
    contributes its own revenue. Lines are summed per (customer, product)
    before the catalogue join, so a best-selling product arrives as one
    row per buyer rather than one per line.
    """
    if basis not in ("order_total", "line"):
        raise ValueError("basis must be 'order_total' or 'line'")
    orders = valid_orders(m).select("order_id", "customer_id", money("total_amount").alias("_total"))
    lines = m.order_lines.select("order_id", "product_id", "quantity", "price_per_unit").join(orders, "order_id")
    contribution = F.col("_total") if basis == "order_total" else line_revenue()
    per_product = lines.groupBy("customer_id", "product_id").agg(F.sum(contribution).alias("_v"))
    cats = m.products.where(F.col("category").isNotNull()).select("product_id", "category")
    per_customer = per_product.join(cats, "product_id").groupBy("customer_id", "category").agg(
        F.sum("_v").alias("_v")
    )
    return per_customer.groupBy("category").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_v").cast("double").alias("_sum")
    ).select("category", "customers", (F.col("_sum") / F.col("customers")).alias("avg_customer_value"))


def clv_vs_frequency(p: DataFrame) -> DataFrame:
    return p.where(F.col("clv") > 0).select("customer_id", "frequency", "clv", "churn_risk")


def acquisition_vs_churn(p: DataFrame, last: int = 12, days: int = TRIGGER_DAYS) -> DataFrame:
    bought = p.where(F.col("first_purchase").isNotNull())
    acquired = bought.groupBy(month_key("first_purchase").alias("month")).agg(
        F.count(F.lit(1)).alias("acquired")
    )
    churned = (
        bought.where(F.col("churn_risk") == "High")
        .groupBy(month_key(F.col("last_purchase") + F.expr(f"INTERVAL {int(days)} DAYS")).alias("month"))
        .agg(F.count(F.lit(1)).alias("churned"))
    )
    both = acquired.join(churned, "month", "full").select(
        "month",
        F.coalesce("acquired", F.lit(0)).alias("acquired"),
        F.coalesce("churned", F.lit(0)).alias("churned"),
    )
    return top_k(both, last, [F.col("month").desc()]).select("month", "acquired", "churned")


def approx_clv_tiers(m: Marketplace, accuracy: int = 10_000) -> DataFrame:
    """Value tiers from approximate quantiles (rank error at most n / accuracy).

    For customer tables too large for the exact quantile passes: one
    ``percentile_approx`` sketch per task, merged once.
    """
    base = churn_profile_base(m)
    q = base.where(F.col("frequency") > 0).agg(
        F.percentile_approx("clv", F.array(F.lit(0.2), F.lit(0.8)), accuracy).alias("_q")
    ).select(F.col("_q")[0].alias("q20"), F.col("_q")[1].alias("q80"))
    return value_tiers(base, quantiles=q).select("customer_id", "clv", "clv_tier", "q20", "q80")


def approx_monthly_buyers(m: Marketplace, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Distinct buyers per month of valid orders, estimated with HyperLogLog++.

    Months whose estimate is small (under twice ``exact_below``) are
    recounted exactly; their rows are few by definition, so only the large
    months keep the estimate.
    """
    orders = valid_orders(m).select("customer_id", month_key("created_at").alias("month"))
    est = orders.groupBy("month").agg(F.approx_count_distinct("customer_id", rsd).alias("buyers"))
    small = est.where(F.col("buyers") < 2 * exact_below).select("month")
    exact = orders.join(F.broadcast(small), "month", "left_semi").groupBy("month").agg(
        F.count_distinct("customer_id").alias("_exact")
    )
    return est.join(exact, "month", "left").select(
        "month", F.coalesce("_exact", "buyers").cast("bigint").alias("buyers")
    )
