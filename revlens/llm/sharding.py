"""Deal records to weighted shards by rendezvous hashing of a stable key.

Every shard draws a number from the key, and the record goes to the shard with
the best draw.  A new shard changes no other draw, so it only takes records and
none moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import running_sum, stored


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard 0 .. len(weights) - 1 of a key; a shard's share of the keys follows its weight.

    A null key counts as one more key value.  All shards need a positive weight.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        # 53 random bits as a number strictly between 0 and 1
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        draws.append(F.struct((F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*draws))["shard"]


def deal_to_shards(records: DataFrame, key: str, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in the shard) and ``grown_shard``.

    ``grown_shard`` is the shard with one more shard of ``new_weight``.  Slots
    follow the order of the input's partitions and rows.  Records with equal
    keys, null ones included, share a shard; repeated rows get slots of their
    own.  Other columns pass through, but for those named like the new ones,
    which are replaced.
    """
    dealt = stored(records.withColumns({
        "shard": rendezvous_shard(F.col(key), weights),
        "grown_shard": rendezvous_shard(F.col(key), [*weights, new_weight]),
        "__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}), "sharding")
    return running_sum(dealt, F.lit(1), ["shard"], "__part", ["__row"], "slot").drop("__part", "__row")
