"""Review ratings: the seven strategies applied to lexicon or model sentence scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.strategies import STRATEGY_CODES, all_strategy_columns, resolve_code, strategy_column
from revlens.operators.text import score_reviews


def review_ratings_all(scored: DataFrame, compat: bool = False, keep: Sequence[str] = ("asin", "overall")) -> DataFrame:
    """All seven strategy ratings per review from an ordered ``scores`` array; no shuffle."""
    return scored.select("review_id", *keep, "n", *all_strategy_columns("scores", compat))


def rate_cleaned_reviews(cleaned: DataFrame, lexicon: DataFrame,
                         keep: Sequence[str] = ("asin", "overall")) -> DataFrame:
    """Score the text of cleaned reviews once and rate it by all seven strategies."""
    return review_ratings_all(score_reviews(cleaned, lexicon, keep=keep), keep=keep)


def rate_reviews(ratings_all: DataFrame, code: str = "np") -> DataFrame:
    """review_id, asin, strategy (as given) and predicted (the strategy's column; np for unknown codes)."""
    col = resolve_code(code)
    return ratings_all.select("review_id", "asin", F.lit(code).alias("strategy"), F.col(col).alias("predicted"))


def stars_vs_rating(ratings_all: DataFrame, code: str = "np") -> DataFrame:
    col = resolve_code(code)
    return ratings_all.select("review_id", "overall", F.col(col).alias("predicted"))


def rating_match(ratings_all: DataFrame, code: str = "np", tolerance: float = 1.0) -> DataFrame:
    """Per review: gap = |overall - predicted| and whether it is within ``tolerance``."""
    col = resolve_code(code)
    gap = F.abs(F.col("overall") - F.col(col))
    return ratings_all.select("review_id", "asin", "overall", F.col(col).alias("predicted"),
                              gap.alias("gap"), (gap <= F.lit(float(tolerance))).alias("matches"))


def mismatch_rate_by_star(matches: DataFrame) -> DataFrame:
    rated = matches.filter(F.col("predicted").isNotNull())
    return (rated.groupBy("overall")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if(~F.col("matches")).alias("n_mismatch"))
            .withColumn("mismatch_share", F.col("n_mismatch") / F.col("n_reviews")))


def stars_rating_confusion(matches: DataFrame) -> DataFrame:
    """Stars against the text rating rounded half up to a star class, clamped to 1..5."""
    cls = F.greatest(F.lit(1), F.least(F.lit(5), F.floor(F.col("predicted") + F.lit(0.5)))).cast("int")
    return (matches.filter(F.col("predicted").isNotNull())
            .groupBy("overall", cls.alias("predicted_class"))
            .agg(F.count(F.lit(1)).alias("n_reviews")))


def reviewer_bias(rated: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Mean stars, mean text rating and their mean gap per reviewer with enough rated reviews.

    ``rated`` holds reviewerID, overall and predicted per review.
    """
    r = rated.filter(F.col("predicted").isNotNull())
    return (r.groupBy("reviewerID")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.avg("overall").alias("mean_overall"),
                 F.avg("predicted").alias("mean_predicted"),
                 F.avg(F.col("overall") - F.col("predicted")).alias("mean_gap"))
            .filter(F.col("n_reviews") >= min_reviews))


def model_strategy_ratings(score_arrays: DataFrame, code: str) -> DataFrame:
    """review_id, n and rating of one strategy from model score arrays (NULL when a score is NULL)."""
    rating = F.when(~F.col("has_null"), strategy_column(code, "scores"))
    return score_arrays.select("review_id", "n", rating.alias("rating"))


__all__ = ["STRATEGY_CODES", "review_ratings_all", "rate_cleaned_reviews", "rate_reviews", "stars_vs_rating",
           "rating_match", "mismatch_rate_by_star", "stars_rating_confusion", "reviewer_bias",
           "model_strategy_ratings"]


def reviewer_year_drift(rated: DataFrame, min_reviews: int = 2) -> DataFrame:
    """Per reviewer and text-date year: how far their stars sit from what their texts say.

    ``rated`` holds reviewerID, year, overall and predicted; only rated rows
    with a year count, and (reviewer, year) groups need ``min_reviews`` rows.
    """
    r = rated.filter(F.col("predicted").isNotNull() & F.col("year").isNotNull())
    return (r.groupBy("reviewerID", "year")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.avg("overall").alias("mean_overall"),
                 F.avg("predicted").alias("mean_predicted"),
                 F.avg(F.col("overall") - F.col("predicted")).alias("mean_gap"))
            .filter(F.col("n_reviews") >= min_reviews))
