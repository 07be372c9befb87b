"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b: long) to the smallest node of its component: (node, root).

    Neighbourhoods are turned into stars around their smallest node again and
    again, from above and from below, until nothing changes.  Minima are taken
    with partial sums and the joins can split a much linked node.
    """
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = stars.select("a", "b").union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(lower, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("least").alias("b")).distinct())
        stars = stored(small, "components")
        now = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())
        before = now
