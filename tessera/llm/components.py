"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Each round ties the larger neighbours of every node, then the smaller ones,
    to its smallest neighbour. Components become stars in a number of rounds
    that grows with the logarithm of their size. Rounds are checkpointed, so a
    lost executor costs one round at most.
    """
    stars = checkpoint(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = None
    while state != (now := _state(stars)):
        state = now
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        large = both.where("other > node").join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(
            F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("low").alias("root"))
        stars = checkpoint(small.union(low.select("node", "low")).distinct())
    roots = stars.select(F.col("root").alias("node"), "root").distinct()
    return stars.union(roots)


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
