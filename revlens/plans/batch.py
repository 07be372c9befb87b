"""Batch jobs over a folder of review tables.

Every function takes ``(spark, base)``, where ``base`` is a folder holding
``reviews.parquet``, ``lexicon.parquet``, ``sentence_labels.parquet`` and
``review_lines.parquet``, and returns a lazy DataFrame.  Optional keyword
parameters carry the defaults of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import review_year
from revlens.functions.strategies import STRATEGY_CODES, resolve_code
from revlens.operators import cleaning, evaluation, labels, products, ratings, text, trends
from revlens.sources import tables


# ----------------------------------------------------------------------------- inputs

def _cleaned(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_reviews(tables.read_reviews(spark, base))


def _ratings_all(spark: SparkSession, base: str, keep=("asin", "overall")) -> DataFrame:
    return ratings.rate_cleaned_reviews(_cleaned(spark, base), tables.read_lexicon(spark, base), keep=keep)


def _scored(spark: SparkSession, base: str, keep=("asin", "overall")) -> DataFrame:
    return text.score_reviews(_cleaned(spark, base), tables.read_lexicon(spark, base), keep=keep)


def _latest_labels(spark: SparkSession, base: str) -> DataFrame:
    return labels.latest_sentence_labels(tables.read_sentence_labels(spark, base))


def _model_scores(spark: SparkSession, base: str) -> DataFrame:
    return labels.sentence_scores(_latest_labels(spark, base), tables.read_reviews(spark, base))


def _model_ratings_wide(spark: SparkSession, base: str) -> DataFrame:
    from revlens.functions.strategies import strategy_column
    arrays = labels.score_arrays(_model_scores(spark, base))
    cols = [F.when(~F.col("has_null"), strategy_column(c, "scores")).alias(c) for c in STRATEGY_CODES]
    return arrays.select("review_id", "n", *cols)


# ----------------------------------------------------------------------------- cleaning and quality

def clean_reviews(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base)


def review_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.review_quality_report(tables.read_reviews(spark, base))


def duplicate_review_groups(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.duplicate_review_groups(tables.read_reviews(spark, base))


def shared_text_reviews(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.shared_text_reviews(_cleaned(spark, base))


def copied_text_rings(spark: SparkSession, base: str, min_length: int = 100) -> DataFrame:
    """Rings of reviewers whose stars may not be independent opinions, since they posted the same texts."""
    return cleaning.copied_text_rings(_cleaned(spark, base), min_length)


# ----------------------------------------------------------------------------- lexicon and text

def clean_lexicon(spark: SparkSession, base: str) -> DataFrame:
    from revlens.operators.lexicon import clean_lexicon as _clean
    return _clean(tables.read_lexicon(spark, base))


def review_sentences(spark: SparkSession, base: str) -> DataFrame:
    return text.review_sentences(_cleaned(spark, base))


def sentence_tokens(spark: SparkSession, base: str) -> DataFrame:
    return text.sentence_tokens(text.review_sentences(_cleaned(spark, base)))


def sentence_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return text.sentence_sentiment(_scored(spark, base, keep=()))


def review_score_vectors(spark: SparkSession, base: str) -> DataFrame:
    return text.review_score_vectors(_scored(spark, base))


def sentence_class_counts(spark: SparkSession, base: str) -> DataFrame:
    return text.sentence_class_counts(text.sentence_sentiment(_scored(spark, base, keep=())))


def sentence_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Sentence counts need no lexicon: n comes straight from the split."""
    from revlens.functions.text import sentences
    counts = _cleaned(spark, base).select(F.size(sentences(F.col("reviewText"))).alias("n"))
    return counts.groupBy("n").agg(F.count(F.lit(1)).alias("n_reviews"))


def position_score_profile(spark: SparkSession, base: str) -> DataFrame:
    return text.position_score_profile(_scored(spark, base, keep=("overall",)))


def unknown_token_frequency(spark: SparkSession, base: str, k: int = 1000) -> DataFrame:
    return text.unknown_token_frequency(_cleaned(spark, base), tables.read_lexicon(spark, base), k=k)


def product_aspect_sentiment(spark: SparkSession, base: str, min_sentences: int = 20) -> DataFrame:
    """The mean sentiment of the sentences that mention each frequent word of a product's reviews."""
    return text.product_aspect_sentiment(_cleaned(spark, base), tables.read_lexicon(spark, base), min_sentences)


# ----------------------------------------------------------------------------- ratings

def review_ratings_all(spark: SparkSession, base: str) -> DataFrame:
    return _ratings_all(spark, base)


def rate_reviews(spark: SparkSession, base: str, code: str = "np") -> DataFrame:
    return ratings.rate_reviews(_ratings_all(spark, base), code)


def stars_vs_rating(spark: SparkSession, base: str, code: str = "np") -> DataFrame:
    return ratings.stars_vs_rating(_ratings_all(spark, base), code)


def rating_match(spark: SparkSession, base: str, code: str = "np", tolerance: float = 1.0) -> DataFrame:
    return ratings.rating_match(_ratings_all(spark, base), code, tolerance)


def mismatch_rate_by_star(spark: SparkSession, base: str, code: str = "np") -> DataFrame:
    return ratings.mismatch_rate_by_star(ratings.rating_match(_ratings_all(spark, base), code))


def stars_rating_confusion(spark: SparkSession, base: str, code: str = "np") -> DataFrame:
    return ratings.stars_rating_confusion(ratings.rating_match(_ratings_all(spark, base), code))


def reviewer_bias(spark: SparkSession, base: str, code: str = "np", min_reviews: int = 5) -> DataFrame:
    col = resolve_code(code)
    rated = _ratings_all(spark, base, keep=("asin", "overall", "reviewerID"))
    return ratings.reviewer_bias(rated.select("reviewerID", "overall", F.col(col).alias("predicted")), min_reviews)


def reviewer_year_drift(spark: SparkSession, base: str, code: str = "np", min_reviews: int = 2) -> DataFrame:
    """Whether individual reviewers' stars drift away from their texts from year to year."""
    col = resolve_code(code)
    cleaned = _cleaned(spark, base).withColumn("year", review_year("reviewTime"))
    rated = ratings.rate_cleaned_reviews(cleaned, tables.read_lexicon(spark, base),
                                         keep=("asin", "overall", "reviewerID", "year"))
    return ratings.reviewer_year_drift(rated.select("reviewerID", "year", "overall", F.col(col).alias("predicted")),
                                       min_reviews)


# ----------------------------------------------------------------------------- products

def product_avg_stars(spark: SparkSession, base: str) -> DataFrame:
    return products.product_avg_stars(_cleaned(spark, base))


def product_avg_rating(spark: SparkSession, base: str, code: str = "np") -> DataFrame:
    return products.product_avg_rating(ratings.rate_reviews(_ratings_all(spark, base), code))


def _product_stats(spark: SparkSession, base: str, code: str) -> DataFrame:
    col = resolve_code(code)
    rated = _ratings_all(spark, base).select("asin", "overall", F.col(col).alias("predicted"))
    return products.product_stats(rated)


def product_comparison(spark: SparkSession, base: str, code: str = "np") -> DataFrame:
    return products.product_comparison(_product_stats(spark, base, code))


def product_errors(spark: SparkSession, base: str, code: str = "np") -> DataFrame:
    return products.product_errors(products.product_comparison(_product_stats(spark, base, code)))


def product_gap_top(spark: SparkSession, base: str, code: str = "np", k: int = 100,
                    min_reviews: int = 10) -> DataFrame:
    return products.product_gap_top(_product_stats(spark, base, code), k, min_reviews)


def bayesian_star_rating(spark: SparkSession, base: str) -> DataFrame:
    return products.bayesian_rating(_cleaned(spark, base).select("asin", "overall"), "overall")


def bayesian_product_ratings(spark: SparkSession, base: str, code: str = "np") -> DataFrame:
    col = resolve_code(code)
    return products.bayesian_rating(_ratings_all(spark, base).select("asin", F.col(col).alias("r")), "r")


def top_products_bayesian(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return products.top_products_bayesian(bayesian_star_rating(spark, base), k)


def approx_distinct_reviewers(spark: SparkSession, base: str) -> DataFrame:
    return products.approx_distinct_reviewers(_cleaned(spark, base))


def approx_rating_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return products.approx_rating_quantiles(_ratings_all(spark, base), "np")


# ----------------------------------------------------------------------------- evaluation

def rate_and_evaluate_metrics(spark: SparkSession, base: str, code: str = "np") -> DataFrame:
    """RMSE and MAE of one strategy, without writing the text outputs."""
    return evaluation.metrics(products.product_comparison(_product_stats(spark, base, code)), code)


def compare_all_strategies(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.compare_strategies(_ratings_all(spark, base))


def rate_and_evaluate_labelled_metrics(spark: SparkSession, base: str, code: str = "np") -> DataFrame:
    col = resolve_code(code)
    model = _model_ratings_wide(spark, base).select("review_id", F.col(col).alias("predicted"))
    rated = _cleaned(spark, base).select("review_id", "asin", "overall").join(model, "review_id", "left")
    return evaluation.metrics(products.product_comparison(products.product_stats(rated)), code)


def compare_all_strategies_compat(spark: SparkSession, base: str) -> DataFrame:
    """All seven strategies from model labels with the legacy literal behaviour.

    Only cleaned reviews that have labels count; labels map literally, mo
    keeps its -0.0 and NaN values, and one NaN turns a product's mean into 0.0.
    """
    from revlens.functions.strategies import strategy_column
    latest = _latest_labels(spark, base)
    arrays = labels.score_arrays(latest, compat=True)
    model = arrays.select("review_id", *[strategy_column(c, "scores", compat=True).alias(c) for c in STRATEGY_CODES])
    rated = _cleaned(spark, base).select("review_id", "asin", "overall").join(model, "review_id")
    return evaluation.compare_strategies(rated, compat=True).select("strategy", "n_products", "rmse", "mae")


def lexicon_vs_model_agreement(spark: SparkSession, base: str) -> DataFrame:
    # Only reviews with labels are scored.
    labelled = _cleaned(spark, base).join(tables.read_sentence_labels(spark, base).select("review_id"), "review_id", "left_semi")
    return evaluation.agreement(ratings.rate_cleaned_reviews(labelled, tables.read_lexicon(spark, base)), _model_ratings_wide(spark, base))


def strategy_significance(spark: SparkSession, base: str) -> DataFrame:
    """Whether one strategy really comes closer to the stars than another, for each pair of strategies."""
    return evaluation.strategy_significance(_ratings_all(spark, base))


def strategy_metrics_by_year(spark: SparkSession, base: str) -> DataFrame:
    cleaned = _cleaned(spark, base).withColumn("year", review_year("reviewTime"))
    rated = ratings.rate_cleaned_reviews(cleaned, tables.read_lexicon(spark, base), keep=("asin", "overall", "year"))
    return evaluation.strategy_metrics_by_year(rated)


# ----------------------------------------------------------------------------- model labels

def sentence_scores(spark: SparkSession, base: str) -> DataFrame:
    return _model_scores(spark, base)


def label_vocabulary_report(spark: SparkSession, base: str) -> DataFrame:
    return labels.label_vocabulary_report(tables.read_sentence_labels(spark, base))


def scoring_backlog(spark: SparkSession, base: str) -> DataFrame:
    """The distinct review texts that the external sentence model still has to score."""
    return labels.scoring_backlog(tables.read_reviews(spark, base), tables.read_sentence_labels(spark, base))


def _model_rating(spark: SparkSession, base: str, code: str) -> DataFrame:
    return ratings.model_strategy_ratings(labels.score_arrays(_model_scores(spark, base)), code)


def rating_np(spark: SparkSession, base: str) -> DataFrame:
    return _model_rating(spark, base, "np")


def rating_fso(spark: SparkSession, base: str) -> DataFrame:
    return _model_rating(spark, base, "fso")


def rating_fals(spark: SparkSession, base: str) -> DataFrame:
    return _model_rating(spark, base, "fals")


def rating_mo(spark: SparkSession, base: str) -> DataFrame:
    return _model_rating(spark, base, "mo")


def rating_sflam(spark: SparkSession, base: str) -> DataFrame:
    return _model_rating(spark, base, "sflam")


def rating_ms(spark: SparkSession, base: str) -> DataFrame:
    return _model_rating(spark, base, "ms")


def rating_mss(spark: SparkSession, base: str) -> DataFrame:
    return _model_rating(spark, base, "mss")


# ----------------------------------------------------------------------------- time

def review_year_job(spark: SparkSession, base: str) -> DataFrame:
    return trends.review_years(tables.read_reviews(spark, base))


def reviews_per_year(spark: SparkSession, base: str) -> DataFrame:
    return trends.reviews_per_year(tables.read_reviews(spark, base))


def epoch_year_volume(spark: SparkSession, base: str) -> DataFrame:
    return trends.epoch_year_volume(tables.read_reviews(spark, base))


def product_year_volume(spark: SparkSession, base: str) -> DataFrame:
    return trends.product_year_volume(tables.read_reviews(spark, base))


def year_disagreement(spark: SparkSession, base: str) -> DataFrame:
    return trends.year_disagreement(tables.read_reviews(spark, base))


def product_rating_trend(spark: SparkSession, base: str, code: str = "np") -> DataFrame:
    """How each product's stars and text ratings move from year to year."""
    col = resolve_code(code)
    cleaned = _cleaned(spark, base).withColumn("year", review_year("reviewTime"))
    scored = text.score_reviews(cleaned, tables.read_lexicon(spark, base), keep=("asin", "overall", "year"))
    from revlens.functions.strategies import strategy_column
    rated = scored.select("asin", "year", "overall", strategy_column(col, "scores").alias("predicted"))
    return evaluation.product_rating_trend(rated)


def reception_shifts(spark: SparkSession, base: str, min_side: int = 10) -> DataFrame:
    """When each product's stars changed most, and whether its texts changed with them."""
    rated = _ratings_all(spark, base, keep=("asin", "overall", "unixReviewTime")).withColumnRenamed("np", "predicted")
    return products.reception_shifts(rated, min_side)


def misjudged_phrases(spark: SparkSession, base: str, min_reviews: int = 20) -> DataFrame:
    """Words and word pairs beside the stars and the text ratings of their reviews, to guide new lexicon entries."""
    rated = ratings.rate_reviews(_ratings_all(spark, base))
    return text.misjudged_phrases(_cleaned(spark, base), rated, min_reviews)


# ----------------------------------------------------------------------------- raw deliveries

def land_review_files_rows(spark: SparkSession, base: str) -> DataFrame:
    """The valid delivered lines as review rows (without writing them anywhere)."""
    from revlens.sources import lines
    return lines.land_review_files(tables.read_review_lines(spark, base))


def review_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    from revlens.sources import lines
    return lines.review_line_rejects(tables.read_review_lines(spark, base))


def line_field_report(spark: SparkSession, base: str) -> DataFrame:
    from revlens.sources import lines
    return lines.line_field_report(tables.read_review_lines(spark, base))


def late_arrivals(spark: SparkSession, base: str, limit_days: int = 30) -> DataFrame:
    from revlens.sources import lines
    from revlens.operators.deliveries import late_arrivals as _late
    parsed = lines.parse_review_lines(lines.distinct_lines(tables.read_review_lines(spark, base)))
    return _late(lines.landed_rows(parsed, extra=["arrived_at"]), limit_days)


# ----------------------------------------------------------------------------- learned models

def star_bias_baseline(spark: SparkSession, base: str, lam: float = 10.0) -> DataFrame:
    from revlens.operators import learning
    from revlens.session import new_work_dir
    return learning.star_bias_baseline(spark, _cleaned(spark, base), new_work_dir(spark, "star_bias"), lam)


def star_classifier(spark: SparkSession, base: str) -> DataFrame:
    from revlens.operators import learning
    from revlens.session import new_work_dir
    train, test = learning.holdout_split(_cleaned(spark, base))
    return learning.star_classifier(train, test, tables.read_lexicon(spark, base),
                                    work_dir=new_work_dir(spark, "star_classifier"))


def lexicon_weight_learning(spark: SparkSession, base: str) -> DataFrame:
    from revlens.operators import learning
    train, _ = learning.holdout_split(_cleaned(spark, base))
    return learning.learn_lexicon_weights(train, tables.read_lexicon(spark, base))


def learned_position_weights(spark: SparkSession, base: str, lam: float = 1.0) -> DataFrame:
    """Weights of a review's first, middle and last sentences, learned from the stars."""
    from revlens.operators import learning
    return learning.learned_position_weights(_scored(spark, base), lam)


def extend_model_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Predictions of the external model's mean sentence score for the reviews that it did not score."""
    from revlens.operators import learning
    rated = _model_ratings_wide(spark, base).select("review_id", F.col("np").alias("rating"))
    return learning.extend_model_ratings(_cleaned(spark, base), rated)
