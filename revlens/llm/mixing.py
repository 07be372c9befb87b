"""Mix sources to target weights by temperature.

A source's weight is its share of the tokens raised to an exponent and
normalised: 1 keeps the natural mix, 0 makes all sources equal.  The exponent
is bisected until the weights reach a target entropy, or until the most
repeated source is read as often as allowed.  The mix is then dealt into
blocks in which each source fills its own budget of tokens.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import running_sum, stored

LEVELS = 5  # halvings settled by one pass over the sources
PASSES = 8
PIECES = 1024  # pieces of a source that are summed apart


def estimated_tokens(text: Column) -> Column:
    """About four bytes make a token; one more ends the document."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4) + 1


def find_exponent(sources: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent from 0 to 1 that meets the target over ``sources`` (tokens).

    With ``target_entropy`` (nats): the largest exponent whose weights have at
    least that entropy, or 0 if even equal weights have less.  With
    ``max_repeats``: the smallest exponent that reads no source more often,
    when the least repeated source is read once.  An empty table gives 1.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    share = F.col("tokens") / F.lit(sources.agg(F.sum("tokens")).first()[0] or 1)
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        steps = [low + (high - low) * i / 2 ** LEVELS for i in range(1, 2 ** LEVELS)]
        powers = [F.pow(share, F.lit(x)) for x in steps]
        row = sources.agg(*(F.struct(F.sum(p).alias("sum"), F.sum(p * F.log(share)).alias("logs"),
                                     F.max(p / share).alias("most"), F.min(p / share).alias("least")) for p in powers)).first()
        if row[0]["sum"] is None:
            return 1.0
        left, right = 0, 2 ** LEVELS
        while right - left > 1:
            middle = (left + right) // 2
            x = row[middle - 1]
            if target_entropy is not None:
                up = math.log(x["sum"]) - steps[middle - 1] * x["logs"] / x["sum"] >= target_entropy
            else:
                up = x["most"] / x["least"] > max_repeats
            left, right = (middle, right) if up else (left, middle)
        low, high = low + (high - low) * left / 2 ** LEVELS, low + (high - low) * right / 2 ** LEVELS
    return low if target_entropy is not None else high


def source_plan(docs: DataFrame, tokens: Column, source: str = "source", target_entropy: float | None = None,
                max_repeats: float | None = None, budget: int | None = None) -> DataFrame:
    """Per source: its tokens, its weight in the mix and how often it is read (``repeats``).

    ``budget`` is the number of tokens to draw.  Without it the mix is as large
    as it must be to read every source at least once, so that no document is lost.
    A null source is a source of its own.
    """
    sources = stored(docs.groupBy(F.col(source).alias("source")).agg(F.sum(tokens).alias("tokens")), "mixing-sources")
    exponent = find_exponent(sources, target_entropy, max_repeats)
    powered = sources.withColumn("power", F.pow(F.col("tokens").cast("double"), F.lit(exponent)))
    total = powered.agg(F.sum("power"), F.min(F.col("power") / F.col("tokens"))).first()
    drawn = F.lit(float(budget)) * F.col("power") / F.lit(total[0]) if budget else F.col("power") / F.lit(total[1] or 1.0)
    return stored(powered.select("source", "tokens", (F.col("power") / F.lit(total[0] or 1.0)).alias("weight"),
                                 (drawn / F.col("tokens")).alias("repeats")), "mixing-plan")


def mix(docs: DataFrame, plan: DataFrame, tokens: Column, key: str = "doc_id", source: str = "source",
        block_tokens: int = 1 << 18, seed: int = 7) -> DataFrame:
    """Draw ``docs`` as ``plan`` says and deal the draws into blocks of about ``block_tokens``.

    Each reading of a source goes through it in another random order.  A block
    takes from every source the documents that begin within that source's next
    ``weight * block_tokens`` tokens.  Adds ``reading`` (from 0), ``block`` and
    ``turn``, the random order inside the block; a document read several times
    has several rows, and repeated rows are drawn each for itself.  Columns of
    ``docs`` with these names are replaced.
    """
    own = plan.select(F.col("source").alias("__source"), F.col("tokens").alias("__tokens"),
                      F.col("weight").alias("__weight"), F.col("repeats").alias("__repeats"))
    drawn = (docs.drop("reading", "block", "turn")
             .join(own, F.col(source).eqNullSafe(F.col("__source")))
             .withColumn("__size", tokens)
             .withColumn("reading", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("__repeats"), F.lit(1)).cast("int") - 1)))
             .withColumn("turn", F.xxhash64(key, "__size", "reading", F.lit(seed)))
             .withColumn("__piece", F.shiftright("turn", 64 - int(math.log2(PIECES))))
             .withColumn("__group", F.coalesce(F.col("__source"), F.lit("")))
             .withColumn("__null", F.col("__source").isNull()))
    placed = running_sum(drawn, F.col("__size"), ["__group", "__null", "reading"], "__piece", ["turn"], "__start")
    start = F.col("__start") + F.col("reading") * F.col("__tokens")
    return (placed.where(start < F.col("__repeats") * F.col("__tokens"))
            .withColumn("block", F.floor(start / (F.col("__weight") * block_tokens)))
            .withColumn("turn", F.xxhash64("turn", "block"))
            .drop("__source", "__tokens", "__weight", "__repeats", "__size", "__piece", "__start", "__group", "__null"))
