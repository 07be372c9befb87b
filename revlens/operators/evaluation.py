"""Evaluation of rating strategies against stars: RMSE and MAE over products.

Errors compare each product's rounded mean stars with its rounded mean text
rating, every product weighted equally.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import round2_mean, round2_of_scaled
from revlens.functions.strategies import STRATEGY_CODES


def gap_metrics(stars: str = "avg_overall", predicted: str = "avg_predicted") -> list[Column]:
    """Aggregates n_products, rmse and mae over the products that have both averages.

    Both averages are whole hundredths, so their gaps are summed as integers:
    equal data give equal metrics to the last digit, however Spark orders the rows.
    """
    gap = F.round((F.col(stars) - F.col(predicted)) * 100).cast("long")
    n = F.count(gap)
    return [n.alias("n_products"),
            F.when(n > 0, F.sqrt(F.sum(gap * gap) / n) / 100).alias("rmse"),
            F.when(n > 0, F.sum(F.abs(gap)) / n / 100).alias("mae")]


def metrics(comparison: DataFrame, strategy: str) -> DataFrame:
    """One row: strategy, n_products, rmse, mae (NULL metrics when no product is compared)."""
    return comparison.agg(F.lit(strategy).alias("strategy"), *gap_metrics())


def _wide_product_averages(ratings_all: DataFrame, group: list[str], compat: bool = False) -> DataFrame:
    """Mean stars and the mean of each strategy's ratings per group, in one aggregation."""
    aggs = [round2_mean("overall").alias("avg_overall")]
    for c in STRATEGY_CODES:
        if compat:
            avg = F.when(F.bool_or(F.isnan(c)), F.lit(0.0)).otherwise(round2_mean(c, nan_as_zero=True))
        else:
            avg = round2_mean(c)
        aggs += [F.count(c).alias(f"_n_{c}"), avg.alias(f"_avg_{c}")]
    return ratings_all.groupBy(*group).agg(*aggs)


def _long_comparison(wide: DataFrame, group: list[str]) -> DataFrame:
    stack = ", ".join(f"'{c}', _n_{c}, _avg_{c}" for c in STRATEGY_CODES)
    return (wide.select(*group, "avg_overall",
                        F.expr(f"stack({len(STRATEGY_CODES)}, {stack}) as (strategy, n_rated, avg_predicted)"))
            .filter(F.col("n_rated") > 0))


def compare_strategies(ratings_all: DataFrame, compat: bool = False) -> DataFrame:
    """Metrics of all seven strategies from one scoring pass, ranked by rmse then strategy.

    One shuffle by asin computes every strategy's product average together;
    the seven-way unpivot and the final aggregation work on product rows.
    """
    long = _long_comparison(_wide_product_averages(ratings_all, ["asin"], compat), ["asin"])
    per = long.groupBy("strategy").agg(*gap_metrics())
    codes = F.array(*[F.lit(c) for c in STRATEGY_CODES])
    # A strategy without compared products still gets its row, with NULL metrics.
    all_codes = ratings_all.sparkSession.range(1).select(F.explode(codes).alias("strategy"))
    full = all_codes.join(per, on="strategy", how="left") \
                    .select("strategy", F.coalesce("n_products", F.lit(0)).alias("n_products"), "rmse", "mae")
    # Seven rows at most reach this window.
    w = Window.orderBy(F.asc_nulls_last("rmse"), F.asc("strategy"))
    return full.select(F.row_number().over(w).cast("int").alias("rank"), "strategy", "n_products", "rmse", "mae")


def metrics_of_totals(totals: DataFrame, codes: list[str] = STRATEGY_CODES) -> DataFrame:
    """strategy, n_rated, n_products, rmse and mae from exact sums per product; always one row per strategy.

    ``totals`` holds ``n_<x>`` and ``sum_<x>`` for the stars (``overall``) and each strategy.
    """
    averages = totals.select("*", *[round2_of_scaled(f"sum_{c}", f"n_{c}").alias(f"avg_{c}") for c in ("overall", *codes)])
    found = averages.agg(*[F.struct(F.lit(c).alias("strategy"), F.coalesce(F.sum(f"n_{c}"), F.lit(0)).alias("n_rated"),
                                    *gap_metrics(predicted=f"avg_{c}")).alias(c) for c in codes])
    return found.select(F.inline(F.array(*codes)))


def strategy_significance(ratings_all: DataFrame) -> DataFrame:
    """For each pair of strategies: how much closer to the stars one comes per product, and how sure that is.

    ``mean_diff`` is the mean over products of the first strategy's absolute
    error minus the second's, negative when the first is closer;
    ``std_error`` is its standard error.  A difference of less than two
    standard errors may well be chance.  Only products rated by both
    strategies of a pair count, each equally.  One pass computes all pairs.
    """
    wide = _wide_product_averages(ratings_all, ["asin"])
    errors = wide.select(*[F.abs(F.col("avg_overall") - F.col(f"_avg_{c}")).alias(c) for c in STRATEGY_CODES])
    pairs = [(a, b, F.col(a) - F.col(b)) for a, b in combinations(STRATEGY_CODES, 2)]
    tests = errors.agg(*[F.struct(F.lit(a).alias("strategy_a"), F.lit(b).alias("strategy_b"), F.count(d).alias("n_products"),
                                  F.avg(d).alias("mean_diff"), (F.stddev_samp(d) / F.sqrt(F.count(d))).alias("std_error"))
                         .alias(f"{a}_{b}") for a, b, d in pairs])
    return tests.select(F.inline(F.array(*tests.columns)))


def strategy_metrics_by_year(ratings_all: DataFrame) -> DataFrame:
    """RMSE and MAE of every strategy per review year (years with a compared product)."""
    wide = _wide_product_averages(ratings_all.filter(F.col("year").isNotNull()), ["year", "asin"])
    long = _long_comparison(wide, ["year", "asin"])
    return long.groupBy("strategy", "year").agg(*gap_metrics())


def agreement(lexicon_ratings: DataFrame, model_ratings: DataFrame) -> DataFrame:
    """Per strategy: pairs of lexicon and model ratings of the same review, mean |diff| and correlation.

    Both inputs are wide (review_id plus one column per strategy); the join is
    one shuffle by review_id.
    """
    lex = lexicon_ratings.select("review_id", *[F.col(c).alias(f"l_{c}") for c in STRATEGY_CODES])
    mod = model_ratings.select("review_id", *[F.col(c).alias(f"m_{c}") for c in STRATEGY_CODES])
    stack = ", ".join(f"'{c}', l_{c}, m_{c}" for c in STRATEGY_CODES)
    long = (lex.join(mod, on="review_id")
            .select(F.expr(f"stack({len(STRATEGY_CODES)}, {stack}) as (strategy, lex, model)"))
            .filter(F.col("lex").isNotNull() & F.col("model").isNotNull()))
    corr = F.when((F.count(F.lit(1)) >= 2) & (F.stddev_pop("lex") > 0) & (F.stddev_pop("model") > 0),
                  F.corr("lex", "model"))
    return long.groupBy("strategy").agg(F.count(F.lit(1)).alias("n_reviews"),
                                        F.avg(F.abs(F.col("lex") - F.col("model"))).alias("mean_abs_diff"),
                                        corr.alias("correlation"))


def product_rating_trend(rated: DataFrame) -> DataFrame:
    """Per product and text-date year: reviews, mean stars and mean text rating (exact half-up rounding).

    ``rated`` holds asin, year, overall and predicted; rows with a NULL year
    are left out.  One partially aggregated shuffle by (asin, year).
    """
    from revlens.functions.columns import round2_mean as _r2
    return (rated.filter(F.col("year").isNotNull()).groupBy("asin", "year")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.count("predicted").alias("n_rated"),
                 _r2("overall").alias("avg_overall"), _r2("predicted").alias("avg_predicted")))
