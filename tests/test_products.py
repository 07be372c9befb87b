"""Product aggregates: Bayesian ratings, sketches and independence from partitioning."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from revlens.operators import products
from revlens.plans import batch


def test_bayesian_example(spark):
    # Made-up stars of two products.
    df = spark.createDataFrame([("A", 5.0), ("A", 4.0), ("A", 3.0), ("B", 1.0), ("B", 2.0), ("B", 2.0)],
                               "asin string, overall double")
    got = {r.asin: r for r in products.bayesian_rating(df, "overall").collect()}
    assert got["A"].adjusted == 3.42 and got["B"].adjusted == 2.25
    assert got["A"].prior_mean == pytest.approx(17 / 6) and got["A"].prior_weight == 3.0


def test_bayesian_lies_between_mean_and_prior(spark, data_root):
    ratings = batch.review_ratings_all(spark, f"{data_root}/sf0.01")
    means = {r.asin: r.m for r in ratings.groupBy("asin").agg(F.avg("np").alias("m")).collect()}
    for r in batch.bayesian_product_ratings(spark, f"{data_root}/sf0.01").collect():
        lo, hi = sorted([means[r.asin], r.prior_mean])
        assert lo - 0.005 - 1e-9 <= r.adjusted <= hi + 0.005 + 1e-9


def test_approx_distinct_reviewers_bounds(spark, data_root):
    cleaned = batch.clean_reviews(spark, f"{data_root}/sf0.01")
    exact = {r.asin: (r.d, r.n) for r in cleaned.groupBy("asin").agg(
        F.countDistinct("reviewerID").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    for r in products.approx_distinct_reviewers(cleaned).collect():
        d, n = exact[r.asin]
        assert r.n_reviews == n and r.approx_reviewers <= n
        if d <= 10:
            assert r.approx_reviewers == d
        else:
            assert abs(r.approx_reviewers - d) <= 0.1 * d


def test_approx_quantiles_acceptance(spark, data_root):
    ratings = batch.review_ratings_all(spark, f"{data_root}/sf0.1")
    values = {}
    for r in ratings.select("asin", "np").collect():
        if r.np is not None:
            values.setdefault(r.asin, []).append(r.np)
    got = products.approx_rating_quantiles(ratings, "np").collect()
    assert got
    for r in got:
        v = sorted(values[r.asin])
        n = len(v)
        assert r.n_rated == n >= 20
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            t = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ok = [i + 1 for i, x in enumerate(v) if x == value]
            assert ok and min(abs(i - t) for i in ok) <= slack, (r.asin, q)


def test_product_means_ignore_partitioning(spark, data_root):
    rated = batch.review_ratings_all(spark, f"{data_root}/sf0.01").select("asin", "overall", F.col("mss").alias("predicted"))
    a = sorted(products.product_stats(rated).collect())
    b = sorted(products.product_stats(rated.repartition(7, "overall").sortWithinPartitions(F.rand(1))).collect())
    assert a == b


def test_evaluation_laws(spark, data_root):
    for r in batch.compare_all_strategies(spark, f"{data_root}/sf0.01").collect():
        assert r.rmse >= r.mae


def test_reception_shift_by_hand(spark):
    # Made-up reviews: A falls from 5 to 1 on its third day, its texts later; B never changes; C has too few.
    day = 86400
    rows = [("A", s, t, None if d is None else d * day + 5) for s, t, d in
            [(5.0, 4.0, 0), (5.0, 4.0, 1), (1.0, 4.0, 2), (1.0, None, 2), (1.0, 1.0, 3), (1.0, 1.0, None), (1.0, 1.0, 10**12)]]
    rows += [("B", 3.0, 3.0, d * day) for d in range(-2, 4)] + [("C", 1.0, 1.0, 0), ("C", 5.0, 5.0, day)]
    df = spark.createDataFrame(rows, "asin string, overall double, predicted double, unixReviewTime long")
    got = [tuple(r) for r in products.reception_shifts(df, min_side=2).collect()]
    assert got == [("A", datetime.date(1970, 1, 3), 2, 3, 5.0, 1.0, 4.0, 2.5)]
