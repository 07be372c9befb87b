"""Texts with very long runs of one character, and dates that no calendar holds."""

import time

from pyspark.sql import functions as F

from revlens.functions.columns import epoch_year
from revlens.functions.text import sentences


def test_long_runs_split_in_linear_time(spark):
    texts = ["!" * 1_000_000, "a" + " " * 1_000_000 + "b", "Ends here  ", " x \r\n\t y. z "]
    start = time.perf_counter()
    found = [r[0] for r in spark.createDataFrame([(x,) for x in texts], "text string").select(sentences("text")).collect()]
    assert found == [[texts[0]], [texts[1]], [texts[2]], ["x", "y.", "z"]]
    assert time.perf_counter() - start < 20


def test_epoch_in_microseconds_has_no_year(spark):
    rows = spark.createDataFrame([(1_300_000_000,), (1_300_000_000_000_000_000,)], "t long")
    assert [r[0] for r in rows.select(epoch_year(F.col("t"))).collect()] == [2011, None]


def test_many_sentences_score_in_linear_time(spark):
    from revlens.operators.text import score_reviews
    lexicon = spark.createDataFrame([("good", 1)], "token string, weight int")
    rows = spark.createDataFrame([(1, "B1", "Good one. Plain. " * 50_000), (2, "B2", ""), (3, None, "... good good good!")],
                                 "review_id long, asin string, reviewText string")
    start = time.perf_counter()
    found = {x.review_id: x for x in score_reviews(rows, lexicon, keep=("asin",)).collect()}
    assert found[1].n == 100_000 and found[1].scores == [4, 3] * 50_000 and found[1].asin == "B1"
    assert found[2].n == 0 and found[2].scores == []
    assert found[3].scores == [3, 5] and found[3].asin is None
    assert time.perf_counter() - start < 30
