"""Model labels: latest runs, both label mappings and model ratings."""

import datetime

from revlens.functions.columns import compat_label_score, label_score
from revlens.operators import labels

T1 = datetime.datetime(2014, 8, 1)
T2 = datetime.datetime(2014, 9, 1)


def test_label_mappings(spark):
    names = ["Very positive", "Strongly Positive", " positive ", "NEUTRAL", "Negative", "very negative",
             "Strongly Negative", "UNKNOWN", "", None, "Positive"]
    df = spark.createDataFrame([(n,) for n in names], "label string")
    got = [(r.s, r.c) for r in df.select(label_score("label").alias("s"), compat_label_score("label").alias("c")).collect()]
    assert got == [(5, 1), (5, 5), (4, 1), (3, 1), (2, 2), (1, 1), (1, 1), (None, 1), (None, 1), (None, 1), (4, 4)]


def test_latest_run_replaces_whole(spark):
    # Made-up scoring runs: review 1 is rescored with fewer sentences, with a repeated row.
    rows = [(1, 0, "Positive", T1), (1, 1, "Negative", T1), (1, 2, "Neutral", T1),
            (1, 0, "Very positive", T2), (1, 1, "Neutral", T2), (1, 1, "Neutral", T2),
            (2, 0, None, T1)]
    df = spark.createDataFrame(rows, "review_id long, pos int, label string, scored_at timestamp")
    got = sorted((r.review_id, r.pos, r.n, r.label) for r in labels.latest_sentence_labels(df).collect())
    assert got == [(1, 0, 2, "Very positive"), (1, 1, 2, "Neutral"), (2, 0, 1, None)]
    # Adding rows of a run already present changes nothing.
    again = labels.latest_sentence_labels(df.union(df.filter("scored_at = timestamp'2014-09-01'")))
    assert sorted((r.review_id, r.pos, r.n, r.label) for r in again.collect()) == got


def test_score_arrays_flag_null_scores(spark):
    # Made-up scored sentences, one with an unmapped label and one out of position order.
    rows = [(1, 0, 2, "Positive", 4), (1, 1, 2, "UNKNOWN", None), (2, 3, 2, "Positive", 4), (2, 1, 2, "Negative", 2)]
    df = spark.createDataFrame(rows, "review_id long, pos int, n int, label string, score int")
    got = {r.review_id: (r.scores, r.has_null) for r in labels.score_arrays(df).collect()}
    assert got == {1: ([4, None], True), 2: ([2, 4], False)}


def test_compat_nan_poisons_product_mean(spark):
    from revlens.functions.strategies import STRATEGY_CODES, strategy_column
    from revlens.operators import evaluation

    # Made-up label runs: review 1 has two sentences ([4,2]), review 2 three ([4,4,3]); one product.
    rows = [(1, 0, "Positive", T1), (1, 1, "Negative", T1),
            (2, 0, "Positive", T1), (2, 1, "Positive", T1), (2, 2, "Neutral", T1)]
    lab = spark.createDataFrame(rows, "review_id long, pos int, label string, scored_at timestamp")
    reviews = spark.createDataFrame([(1, "P", 4.0), (2, "P", 4.0)], "review_id long, asin string, overall double")

    def rated(compat):
        latest = labels.latest_sentence_labels(lab)
        if compat:
            arrays = labels.score_arrays(latest, compat=True)
        else:
            arrays = labels.score_arrays(latest.withColumn("score", label_score("label")))
        model = arrays.select("review_id", *[strategy_column(c, "scores", compat).alias(c) for c in STRATEGY_CODES])
        return reviews.join(model, "review_id")

    compat = {r.strategy: r for r in evaluation.compare_strategies(rated(True), compat=True).collect()}
    plain = {r.strategy: r for r in evaluation.compare_strategies(rated(False)).collect()}
    # mo: NaN for the two-sentence review makes the product mean 0.0, a gap of 4.0.
    assert compat["mo"].mae == 4.0
    # Without compat the NULL is skipped and the mean is that of [4,4,3]'s middle, 4.0.
    assert plain["mo"].mae == 0.0
