"""Ranking helpers: top-k, contiguous global ranks and per-group ranks.

A global ``row_number()`` over an unpartitioned window moves every row into
one task. ``global_rank`` instead range-partitions the rows, numbers them
inside each partition, and adds the row count of all earlier partitions.
The range-partitioned copy is checkpointed first so that the partition
counts and the per-row numbers come from the same physical partitioning,
also when a task is retried after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with rank 1..k (a bounded, per-request result).

    Executes as a distributed take-ordered: each task keeps its own k best
    rows and only those reach the final merge.
    """
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn(name, F.row_number().over(w))


def ranked_within(df: DataFrame, keys: list[str], order: list[Column], k: int | None = None,
                  name: str = "rank") -> DataFrame:
    """Rank rows inside each group of ``keys``; keep ranks <= k when given.

    With a limit Spark plans a per-group top-k (WindowGroupLimit) before
    the shuffle, so a large group never ships more than k rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    return out.where(F.col(name) <= k) if k is not None else out


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Contiguous ranks 1..n over all rows by ``order`` without a single-task window.

    ``order`` must be a total order (end it with a unique key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: a bounded side, safe to broadcast.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
