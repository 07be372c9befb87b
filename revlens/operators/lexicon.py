"""Sentiment lexicon normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import contains_unicode_space, nfc, strip_unicode_space


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """One weight per single-word token.

    Tokens are put in NFC, stripped of surrounding white space and lower-cased;
    rows with a NULL weight, an empty token or a phrase (inner white space)
    are dropped.  Among conflicting weights of one token the largest absolute
    value wins, and between w and -w the positive one.
    """
    norm = F.lower(strip_unicode_space(nfc(F.col("token"))))
    w = F.col("weight")
    # Order by |w| first, then prefer the positive sign.
    preference = F.abs(w) * 2 + F.when(w > 0, 1).otherwise(0)
    return (lexicon.select(norm.alias("token"), w.cast("int").alias("weight"))
            .filter(w.isNotNull() & (F.col("token") != "") & ~contains_unicode_space(F.col("token")))
            .groupBy("token")
            .agg(F.max_by("weight", preference).alias("weight")))


def lexicon_for_lookup(lexicon: DataFrame) -> DataFrame:
    """The cleaned lexicon restricted to non-zero weights.

    It carries no broadcast hint: Spark broadcasts it if its measured size allows.
    """
    return clean_lexicon(lexicon).filter(F.col("weight") != 0)
