"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import new_work_dir

HUBS = 1000  # at most twice as many nodes are joined by broadcast


def _with_least(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """Add ``least``, the smallest ``b`` that each ``a`` of ``pairs`` is paired with.

    Nodes in more than one of ``HUBS`` parts of all pairs are few by that
    measure alone; they are looked up by broadcast, so that none of them lands
    in one task.  All others meet their minimum in a shuffle.
    """
    least = pairs.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
    hub = F.col("n") > n_pairs / HUBS
    marked = pairs.join(F.broadcast(least.filter(hub).drop("n")), "a", "left")
    rest = marked.filter(F.col("least").isNull()).drop("least").join(least.filter(~hub).drop("n"), "a")
    return marked.filter(F.col("least").isNotNull()).unionByName(rest)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b; of any ordered type) to the smallest node of its component: (node, root).

    In every round each node's larger neighbours are tied to the smallest node
    it knows, then its smaller ones, until nothing changes.  The number of
    rounds grows with the logarithm of the longest chain, and the number of
    pairs never grows.  Every round is stored in the shared checkpoint folder.
    NULL nodes and pairs of a node with itself are left out.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")

    def stored(pairs: DataFrame) -> DataFrame:
        path = f"{work}/{uuid.uuid4().hex[:8]}"
        pairs.write.parquet(path)
        return spark.read.schema(pairs.schema).parquet(path)

    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    pairs = stored(edges.filter("a <> b").select(high, low).distinct())
    state = None
    while True:
        n = pairs.count()
        both = _with_least(pairs.union(pairs.select("b", "a")), 2 * n)
        larger = stored(both.filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        smaller = _with_least(larger, n)
        pairs = stored(smaller.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                      F.col("least").alias("b")).distinct())
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())
        state = now
