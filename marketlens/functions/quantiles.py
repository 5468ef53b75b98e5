"""Exact, linearly interpolated quantiles without gathering a column in one task.

Spark's exact ``percentile`` merges a map of every distinct value in a
single final task. Here the exact answer is found in three distributed
passes over the input:

1. ``percentile_approx`` brackets each target rank between two values.
2. One aggregate counts the values below and up to each bracket; this
   proves the bracket holds the ranks needed (if the sketch missed, the
   bracket widens to the whole column, which is still exact).
3. Only the values inside a bracket are sorted and ranked, offset by the
   count below it.

Interpolation follows the usual linear rule: for n values and probability
p, position = p x (n - 1) and the result lies between the values at the
floor and ceiling of that position, computed from the nearer end (the
same rounding as NumPy's default method).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000
# Half-width of the bracket in probability units (many times the sketch's error).
BRACKET = 20.0 / ACCURACY


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float]) -> DataFrame:
    """One row with a column per entry of ``probs`` (null when there are no values)."""
    names = list(probs)
    v = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    pcts = []
    for n in names:
        p = probs[n]
        pcts += [max(0.0, p - BRACKET), min(1.0, p + BRACKET)]
    sketch = v.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", F.array(*[F.lit(x) for x in pcts]), ACCURACY).alias("b"),
    )
    # One row per (target, neighbour) rank to find: k = floor(p(n-1)) and k + 1.
    target_rows = []
    for i, n in enumerate(names):
        p = float(probs[n])
        pos = F.lit(p) * (F.col("n") - 1)
        k = F.floor(pos).cast("bigint")
        target_rows.append(
            F.struct(
                F.lit(i).alias("t"),
                k.alias("k"),
                (pos - k).alias("frac"),
                F.col("b")[2 * i].alias("lo"),
                F.col("b")[2 * i + 1].alias("hi"),
            )
        )
    targets = sketch.where(F.col("n") > 0).select(
        "n", F.explode(F.array(*target_rows)).alias("x")
    ).select("n", "x.*")
    need_hi = F.least(F.col("k") + 2, F.col("n"))
    checks = (
        v.crossJoin(F.broadcast(targets.select("t", "lo", "hi")))
        .groupBy("t")
        .agg(
            F.count_if(F.col("v") < F.col("lo")).alias("below"),
            F.count_if(F.col("v") <= F.col("hi")).alias("upto"),
        )
    )
    bounds = targets.join(checks, "t").select(
        "t", "k", "frac", "n",
        ((F.col("below") <= F.col("k")) & (F.col("upto") >= need_hi)).alias("ok"),
        "lo", "hi", "below",
    ).select(
        "t", "k", "frac", "n",
        F.when(F.col("ok"), F.col("lo")).alias("lo"),
        F.when(F.col("ok"), F.col("hi")).alias("hi"),
        F.when(F.col("ok"), F.col("below")).otherwise(F.lit(0)).alias("below"),
    )
    inside = v.crossJoin(F.broadcast(bounds)).where(
        (F.col("lo").isNull() | (F.col("v") >= F.col("lo")))
        & (F.col("hi").isNull() | (F.col("v") <= F.col("hi")))
    )
    # Equal values are counted first, so that many of them are one row of the window.
    counted = inside.groupBy("t", "v").agg(F.count(F.lit(1)).alias("c"), *(F.first(x).alias(x) for x in ("k", "frac", "below")))
    w = Window.partitionBy("t").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("next", F.col("below") + F.sum("c").over(w)).withColumn("r", F.col("next") - F.col("c"))
    holds = lambda rank: (F.col("r") <= rank) & (rank < F.col("next"))
    picked = ranked.where(holds(F.col("k")) | holds(F.col("k") + 1)).groupBy("t").agg(
        F.max(F.when(holds(F.col("k")), F.col("v"))).alias("v0"),
        F.max(F.when(holds(F.col("k") + 1), F.col("v"))).alias("v1"),
        F.first("frac").alias("frac"),
    )
    interp = picked.select(
        "t",
        F.when(F.col("v1").isNull() | (F.col("frac") == 0), F.col("v0"))
        .when(F.col("frac") < 0.5, F.col("v0") + (F.col("v1") - F.col("v0")) * F.col("frac"))
        .otherwise(F.col("v1") - (F.col("v1") - F.col("v0")) * (1 - F.col("frac")))
        .alias("q"),
    )
    # A global aggregate always yields one row; absent targets stay null.
    return interp.agg(*[F.max(F.when(F.col("t") == i, F.col("q"))).alias(n) for i, n in enumerate(names)])
