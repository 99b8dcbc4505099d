"""Connected components of large sparse graphs, in rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.sources.state import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: columns node, root.

    ``links`` holds undirected links between numbers a and b.  Links with a null end or from a node to
    itself are ignored; nodes without links are absent.  Each round points every node's larger
    neighbours, then its smaller ones, at its smallest neighbour, until each component is a star.  The
    number of rounds grows with the logarithm of the longest path; each round's links are checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def settled(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = pairs.where("high > low").distinct().checkpoint()
        return pairs, tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    pairs, state = settled(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                           .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    while True:
        # Larger neighbours of a node move to the smallest in its neighbourhood, itself included.
        around = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        least = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        pairs = around.where("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        # Smaller neighbours, and the node itself, move to the smallest of them.
        least = pairs.groupBy("high").agg(F.min("low").alias("least"))
        moved = pairs.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs, now = settled(moved.union(least.select("high", F.col("least").alias("low"))))
        if now == state:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                pairs.select("low", "low").distinct())
        state = now
