"""Corpus preprocessing and data-quality operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import epoch_year, has_visible_text, review_year, strip_unicode_space
from revlens.operators.graph import connected_components
from revlens.schema import REVIEW_COLUMNS


def keep_rule(asin="asin", overall="overall", text="reviewText"):
    """The cleaning rule: a product id, stars from 1 to 5 and visible text."""
    return (F.col(asin).isNotNull()
            & F.col(overall).isNotNull() & F.col(overall).between(1.0, 5.0)
            & F.coalesce(has_visible_text(F.col(text)), F.lit(False)))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with an asin, stars within 1..5 and non-blank text; keep duplicates.

    A plain filter: Catalyst pushes the NULL and range checks into the
    parquet scan, and nothing is trimmed or deduplicated.
    """
    return reviews.filter(keep_rule())


def text_fingerprint(text) -> list:
    """Three independent hashes plus the length of a string; NULL-safe.

    Grouping by this fingerprint instead of by the text keeps long review
    bodies out of the shuffle.  Two different texts collide only if they have
    the same length and agree on a 64-bit and a 32-bit hash.
    """
    t = F.col(text) if isinstance(text, str) else text
    return [F.xxhash64(t).alias("_fp64"), F.hash(t).alias("_fp32"), F.length(t).alias("_fplen")]


def duplicate_review_groups(reviews: DataFrame) -> DataFrame:
    """Groups of reviews identical in every column except review_id.

    Strings compare exactly, arrays element by element, NULL equals NULL
    (grouping semantics).  The review body enters the grouping key only as a
    fingerprint, so the shuffle carries a few bytes per row, not the text.
    """
    others = [c for c in REVIEW_COLUMNS if c not in ("review_id", "reviewText")]
    keyed = reviews.select("review_id", *others, *text_fingerprint("reviewText"))
    return (keyed.groupBy(*others, "_fp64", "_fp32", "_fplen")
            .agg(F.min("review_id").alias("first_review_id"), F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") >= 2)
            .select("first_review_id", "n_copies", "asin", "reviewerID", "overall"))


def shared_text_reviews(cleaned: DataFrame) -> DataFrame:
    """Texts (trimmed of surrounding white space) used by two or more distinct reviewers."""
    trimmed = strip_unicode_space("reviewText")
    keyed = cleaned.select("review_id", "reviewerID", "asin", "overall", *text_fingerprint(trimmed))
    return (keyed.groupBy("_fp64", "_fp32", "_fplen")
            .agg(F.min("review_id").alias("first_review_id"),
                 F.count(F.lit(1)).alias("n_reviews"),
                 F.countDistinct("reviewerID").alias("n_reviewers"),
                 F.countDistinct("asin").alias("n_products"),
                 F.min("overall").alias("min_overall"),
                 F.max("overall").alias("max_overall"))
            .filter(F.col("n_reviewers") >= 2)
            .select("first_review_id", "n_reviews", "n_reviewers", "n_products", "min_overall", "max_overall"))


QUALITY_RULES = ["null_asin", "bad_stars", "blank_text", "bad_review_time", "missing_unix_time",
                 "year_mismatch", "kept"]


def review_quality_report(reviews: DataFrame) -> DataFrame:
    """Rows breaking each data rule, plus the rows cleaning keeps; one scan, one global aggregate."""
    ty, ey = review_year("reviewTime"), epoch_year("unixReviewTime")
    checks = {
        "null_asin": F.col("asin").isNull(),
        "bad_stars": F.col("overall").isNull() | ~F.col("overall").between(1.0, 5.0),
        "blank_text": ~F.coalesce(has_visible_text("reviewText"), F.lit(False)),
        "bad_review_time": ty.isNull(),
        "missing_unix_time": F.col("unixReviewTime").isNull(),
        "year_mismatch": ty.isNotNull() & ey.isNotNull() & (ty != ey),
        "kept": keep_rule(),
    }
    counts = reviews.agg(*[F.count_if(F.coalesce(checks[r], F.lit(False))).alias(r) for r in QUALITY_RULES])
    stack = ", ".join(f"'{r}', {r}" for r in QUALITY_RULES)
    return counts.select(F.expr(f"stack({len(QUALITY_RULES)}, {stack}) as (rule, n_rows)"))


def copied_text_rings(cleaned: DataFrame, min_length: int = 100) -> DataFrame:
    """Rings of reviewers connected through copied texts, directly or through others.

    Texts are equal if they agree exactly after removing space, tab, CR and LF
    around them; those of fewer than ``min_length`` code points are ignored,
    since short phrases coincide by chance.  Each text ties its reviewers to the
    smallest of them, so a text shared by thousands gives thousands of pairs,
    not millions.  Returns reviewerID, ring_id (the ring's smallest reviewerID
    by code points) and n_reviewers for everyone who shares a text.
    """
    trimmed = F.btrim("reviewText", F.lit(" \t\r\n"))
    posted = (cleaned.filter((F.length(trimmed) >= min_length) & F.col("reviewerID").isNotNull())
              .select("reviewerID", F.unhex(F.sha2(trimmed, 256)).alias("text_key")).distinct())
    first = posted.groupBy("text_key").agg(F.min("reviewerID").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    rings = connected_components(posted.join(first, "text_key").select(F.col("reviewerID").alias("a"), F.col("first").alias("b")))
    sizes = rings.groupBy("root").agg(F.count(F.lit(1)).alias("n_reviewers"))
    return rings.join(sizes, "root").select(F.col("node").alias("reviewerID"), F.col("root").alias("ring_id"), "n_reviewers")
