"""External-model sentence labels: latest run per review, scores and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import compat_label_score, label_score
from revlens.operators.cleaning import keep_rule


def latest_sentence_labels(labels: DataFrame) -> DataFrame:
    """Keep each review's latest scoring run whole; identical repeated rows count once.

    One shuffle by review_id: the window finds the latest run, and the
    deduplication and the sentence count reuse the same partitioning.
    """
    by_review = Window.partitionBy("review_id")
    latest = (labels.withColumn("_latest", F.max("scored_at").over(by_review))
              .filter(F.col("scored_at") == F.col("_latest"))
              .dropDuplicates(["review_id", "pos", "scored_at"]))
    return latest.select("review_id", "pos", F.count(F.lit(1)).over(by_review).cast("int").alias("n"),
                         "label", "scored_at")


def sentence_scores(latest: DataFrame, reviews: DataFrame) -> DataFrame:
    """Scores 1..5 from model labels, for reviews still present in the corpus."""
    present = reviews.select("review_id")
    return (latest.join(present, on="review_id", how="left_semi")
            .select("review_id", "pos", "n", "label", label_score("label").alias("score")))


def score_arrays(scored_labels: DataFrame, compat: bool = False) -> DataFrame:
    """Per review: the scores ordered by pos, n, and whether any score is NULL.

    A review's rows are bounded by its sentence count, so collecting them into
    one array per review is safe.
    """
    score = compat_label_score("label") if compat else F.col("score")
    pairs = F.array_sort(F.collect_list(F.struct(F.col("pos"), score.alias("score"))))
    return (scored_labels.groupBy("review_id")
            .agg(pairs.alias("_pairs"))
            .select("review_id",
                    F.size("_pairs").alias("n"),
                    F.transform("_pairs", lambda p: p["score"]).alias("scores"),
                    F.exists("_pairs", lambda p: p["score"].isNull()).alias("has_null")))


def label_vocabulary_report(labels: DataFrame) -> DataFrame:
    """Every distinct stored label with its rows, reviews and score in both modes."""
    return (labels.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("review_id").alias("n_reviews"))
            .select("label", "n_rows", "n_reviews",
                    label_score("label").alias("score"), compat_label_score("label").alias("compat_score")))


def scoring_backlog(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """The distinct texts of cleaned reviews that the external model never scored: review_id, n_reviews, reviewText.

    A text is done when any review with exactly that text has a label row.
    Reviews meet the labels and each other by id and by the SHA-256 of their
    text; only the one text of each listed id is fetched, at the end.
    """
    keyed = reviews.select("review_id", F.unhex(F.sha2("reviewText", 256)).alias("text_key"), keep_rule().alias("kept")).filter("text_key is not null")
    done = keyed.join(labels.select("review_id"), "review_id", "left_semi").select("text_key").distinct()
    waiting = (keyed.filter("kept").groupBy("text_key").agg(F.min("review_id").alias("review_id"), F.count(F.lit(1)).alias("n_reviews"))
               .join(done, "text_key", "left_anti"))
    return waiting.join(reviews.select("review_id", "reviewText"), "review_id").select("review_id", "n_reviews", "reviewText")
