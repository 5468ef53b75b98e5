"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where a component is its smallest node.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest node that it knows, until all nodes hang on their component's
    smallest. Minima are aggregated before they are joined back, so a node with
    very many neighbours is no single group. Rounds are cut off by checkpoints.
    """
    ensure_checkpoint_dir(links.sparkSession, None)
    pairs = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower"))
             .where("node <> lower").distinct())
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
        least = both.groupBy("node").agg(F.least(F.min("lower"), F.col("node")).alias("least"))
        large = (both.join(least, "node").where("lower > node")
                 .select(F.col("lower").alias("node"), F.col("least").alias("lower")).distinct())
        least = large.groupBy("node").agg(F.min("lower").alias("least"))
        small = large.join(least, "node").where("lower <> least").select(F.col("lower").alias("node"), F.col("least").alias("lower"))
        pairs = small.unionByName(least.select("node", F.col("least").alias("lower"))).distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "lower").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("lower").alias("node"), F.col("lower").alias("component")).distinct()
    return pairs.select("node", F.col("lower").alias("component")).unionByName(roots)
