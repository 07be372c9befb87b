"""Per-product aggregates: mean stars, mean text rating, gaps, Bayesian ratings, sketches.

Every aggregate here is a single ``groupBy('asin')`` whose partial
aggregation runs before the shuffle, so a product holding a large share of
all reviews costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import round2, round2_mean


def product_avg_stars(cleaned: DataFrame) -> DataFrame:
    return (cleaned.groupBy("asin")
            .agg(F.count(F.lit(1)).alias("n_reviews"), round2_mean("overall").alias("avg_overall")))


def product_avg_rating(rated: DataFrame, rating: str = "predicted") -> DataFrame:
    """Mean of the non-NULL ratings per product; products without any drop out."""
    return (rated.groupBy("asin")
            .agg(F.count(rating).alias("n_rated"), round2_mean(rating).alias("avg_predicted"))
            .filter(F.col("n_rated") > 0))


def product_stats(rated: DataFrame, rating: str = "predicted", compat: bool = False) -> DataFrame:
    """Both product averages from one groupBy over the same rated reviews.

    Returns asin, n_reviews, n_rated, avg_overall, avg_predicted (NULL when
    nothing is rated).  With ``compat=True`` a single NaN rating turns the
    product's average into 0.0, the legacy result of summing NaN and rounding.
    """
    r = F.col(rating)
    if compat:
        poisoned = F.bool_or(F.isnan(r))
        avg_pred = F.when(poisoned, F.lit(0.0)).otherwise(round2_mean(r, nan_as_zero=True))
    else:
        avg_pred = round2_mean(r)
    return (rated.groupBy("asin")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.count(r).alias("n_rated"),
                 round2_mean("overall").alias("avg_overall"), avg_pred.alias("avg_predicted")))


def product_comparison(stats: DataFrame) -> DataFrame:
    """Products with both averages: asin, avg_overall, avg_predicted."""
    return stats.filter(F.col("n_rated") > 0).select("asin", "avg_overall", "avg_predicted")


def product_errors(comparison: DataFrame) -> DataFrame:
    gap = F.col("avg_overall") - F.col("avg_predicted")
    return comparison.select("asin", (gap * gap).alias("sq_error"), F.abs(gap).alias("abs_error"))


def product_gap_top(stats: DataFrame, k: int = 100, min_reviews: int = 10) -> DataFrame:
    """The ``k`` products with the largest |avg_overall - avg_predicted| among those with enough reviews."""
    cand = (stats.filter((F.col("n_rated") > 0) & (F.col("n_reviews") >= min_reviews))
            .select("asin", "n_reviews", "avg_overall", "avg_predicted",
                    F.abs(F.col("avg_overall") - F.col("avg_predicted")).alias("abs_error")))
    order = [F.desc("abs_error"), F.asc("asin")]
    top = cand.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "asin", "n_reviews", "avg_overall", "avg_predicted", "abs_error")


def bayesian_rating(values: DataFrame, value: str) -> DataFrame:
    """Bayesian average per product: (C*m + sum(r)) / (C + count(r)).

    m is the mean of all non-NULL values and C the mean count per product
    that has any.  The per-product sums are checkpointed once (one row per
    product, in the shared checkpoint folder); both priors are scalar
    subqueries over that small table, so the plan needs no join to attach
    them and the reviews are read only once.
    """
    from revlens.session import checkpoint_root
    checkpoint_root(values.sparkSession)
    per_product = (values.filter(F.col(value).isNotNull()).groupBy("asin")
                   .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum(value).alias("_sum"))).checkpoint()
    m = per_product.select(F.sum("_sum") / F.sum("n_reviews")).scalar()
    c = per_product.select(F.sum("n_reviews") / F.count(F.lit(1))).scalar()
    adjusted = (c * m + F.col("_sum")) / (c + F.col("n_reviews"))
    return per_product.select("asin", "n_reviews", round2(adjusted).alias("adjusted"),
                              m.alias("prior_mean"), c.alias("prior_weight"))


def top_products_bayesian(bayes: DataFrame, k: int = 100) -> DataFrame:
    order = [F.desc("adjusted"), F.desc("n_reviews"), F.asc("asin")]
    top = bayes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "asin", "n_reviews", "adjusted")


def approx_distinct_reviewers(cleaned: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """Distinct reviewers per product from a theta sketch, capped by the review count.

    The sketch is exact below 2**lg_nom_entries distinct values and keeps a
    bounded size above it (relative standard error about 1.6% at 12).
    """
    est = F.round(F.theta_sketch_estimate(F.theta_sketch_agg(F.col("reviewerID"), lg_nom_entries))).cast("long")
    return (cleaned.groupBy("asin")
            .agg(F.count(F.lit(1)).alias("n_reviews"), est.alias("_est"))
            .select("asin", "n_reviews", F.least("_est", "n_reviews").alias("approx_reviewers")))


def approx_rating_quantiles(rated: DataFrame, rating: str = "np", min_ratings: int = 20,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each product's ratings (products with enough ratings).

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most n/accuracy, from a bounded mergeable sketch per product.
    """
    q = F.percentile_approx(F.col(rating), [0.5, 0.9], accuracy)
    return (rated.filter(F.col(rating).isNotNull()).groupBy("asin")
            .agg(F.count(F.lit(1)).alias("n_rated"), q.alias("_q"))
            .filter(F.col("n_rated") >= min_ratings)
            .select("asin", "n_rated", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def product_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("asin").agg(F.count(F.lit(1)).alias("n_reviews"))


def reception_shifts(rated: DataFrame, min_side: int = 10) -> DataFrame:
    """The day on which each product's stars changed most, with the mean stars and text ratings on either side.

    ``rated`` holds asin, overall, predicted and unixReviewTime per review.
    Every reviewed day splits a product's reviews into earlier ones and the
    rest; the split that explains most of the variance of the stars wins, the
    earliest of equal ones.  Reviews are summed up per day first, so however
    many a product has, its window holds one row per day.  Products whose stars
    never change, or with fewer than ``min_side`` reviews on a side, are left out.
    """
    day = F.floor(F.col("unixReviewTime") / 86400)
    first, last = (F.unix_date(F.lit(x).cast("date")) for x in ("0001-01-01", "9999-12-31"))
    days = (rated.withColumn("day", day).filter(F.col("day").between(first, last)).groupBy("asin", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("stars"),
                 F.count("predicted").alias("n_text"), F.coalesce(F.sum("predicted"), F.lit(0.0)).alias("text")))
    product = Window.partitionBy("asin")
    earlier = product.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rest = product.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    sums = [F.sum(c).over(side).alias(f"{c}_{name}")
            for name, side in (("before", earlier), ("after", rest)) for c in ("n", "stars", "n_text", "text")]
    splits = days.select("asin", "day", *sums).filter((F.col("n_before") >= min_side) & (F.col("n_after") >= min_side))
    means = {f"{c}_{side}": F.try_divide(f"{c}_{side}", f"{n}_{side}")
             for side in ("before", "after") for c, n in (("stars", "n"), ("text", "n_text"))}
    score = F.col("n_before") * F.col("n_after") * F.pow(F.col("stars_after") - F.col("stars_before"), F.lit(2))
    best = (splits.withColumns(means).withColumn("_score", score).withColumn("_best", F.max("_score").over(product))
            .filter((F.col("_best") > 1e-6) & (F.col("_score") >= F.col("_best") * (1 - 1e-9))))
    out = ["n_before", "n_after", "stars_before", "stars_after", "text_before", "text_after"]
    return (best.groupBy("asin").agg(F.min_by(F.struct("day", *out), "day").alias("_s"))
            .select("asin", F.date_from_unix_date(F.col("_s.day").cast("int")).alias("shift_day"), *[f"_s.{c}" for c in out]))
