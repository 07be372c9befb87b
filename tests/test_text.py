"""Sentence splitting, tokens, lexicon cleaning and lexicon sentence scores."""

import re
import unicodedata

from pyspark.sql import functions as F

from revlens.functions.text import sentences, tokens
from revlens.operators.lexicon import clean_lexicon
from revlens.operators.text import misjudged_phrases, score_reviews, sentence_sentiment

# Made-up review bodies covering the splitting rules.
TEXTS = [
    "The box came today.  Sturdy and light!  The manual was thin.  Happy with it.",
    "Soft and warm! Goes with anything. I will order again.",
    'He said "great!" Then left. (Really.) [Yes.] Done',
    "Line one\nLine two\r\nLine three.\tNext",
    "Mr. Smith came... and went?! ok",
    "no end mark at all",
    "...!!!",
    "  \t trailing spaces only after.   ",
    "semi; colon; does not cut. Ends with mark.",
    "emoji 😀 only. 😀",
]


def py_sentences(text):
    marked = re.sub(r"""([.!?]+["')\]]*)[ \t\r\n]+""", lambda m: m.group(1) + "\n", text)
    pieces = [p.strip(" \t\r") for p in marked.split("\n")]
    return [p for p in pieces if p]


TOKEN = re.compile(r"[^\W_]+(?:'[^\W\d_]+)?")


def py_tokens(sentence):
    s = unicodedata.normalize("NFC", sentence).lower()
    return TOKEN.findall(s)


def test_sentences_match_rules(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r.s for r in df.select(sentences("t").alias("s")).collect()]
    assert got == [py_sentences(t) for t in TEXTS]
    assert got[0] == ["The box came today.", "Sturdy and light!", "The manual was thin.", "Happy with it."]
    assert got[2] == ['He said "great!"', "Then left.", "(Really.)", "[Yes.]", "Done"]


def test_null_and_blank_text(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",)], "t string")
    got = [r.s for r in df.select(sentences("t").alias("s")).collect()]
    assert got == [None, [], []]


def test_tokens_nfc_case_and_apostrophes(spark):
    composed = "Café DON'T rock'n'roll x2 \U0001F600 naïve"
    decomposed = unicodedata.normalize("NFD", composed)
    df = spark.createDataFrame([(composed,), (decomposed,)], "s string")
    got = [r.t for r in df.select(tokens("s").alias("t")).collect()]
    assert got[0] == got[1] == ["café", "don't", "rock'n", "roll", "x2", "naïve"]
    assert got[0] == py_tokens(composed)


def test_clean_lexicon_resolves_variants(spark):
    rows = [("good", 1), (" GOOD ", 2), ("Good", -2), ("bad", -1), ("bad", -1), ("café", 1),
            ("café", -1), ("two words", 2), ("", 1), ("nullweight", None), ("tie", -1), ("Tie", 1)]
    lex = spark.createDataFrame(rows, "token string, weight int")
    got = {r.token: r.weight for r in clean_lexicon(lex).collect()}
    assert got == {"good": 2, "bad": -1, "café": 1, "tie": 1}


def _py_scores(text, lex):
    out = []
    for s in py_sentences(text):
        total = sum(lex.get(t, 0) for t in py_tokens(s))
        out.append(max(1, min(5, 3 + total)))
    return out


def test_score_reviews_against_python(spark):
    lex_rows = [("best", 2), ("and", 1), ("with", 1), ("was", -1), ("that", -1), ("no", -1), ("stupid", -2)]
    lexicon = spark.createDataFrame(lex_rows, "token string, weight int")
    texts = TEXTS + ["best best best and with.", "stupid stupid that was no. fine", "🙂"]
    reviews = spark.createDataFrame([(i, "A", 5.0, t) for i, t in enumerate(texts)],
                                    "review_id long, asin string, overall double, reviewText string")
    got = {r.review_id: r.scores for r in score_reviews(reviews, lexicon).collect()}
    lex = dict(lex_rows)
    for i, t in enumerate(texts):
        assert got[i] == _py_scores(t, lex), t
    assert got[0] == [3, 4, 2, 4]
    assert got[1] == [4, 4, 3]


def test_sentence_sentiment_labels(spark):
    lexicon = spark.createDataFrame([("best", 2)], "token string, weight int")
    reviews = spark.createDataFrame([(1, "A", 5.0, "best. meh. ok")], "review_id long, asin string, overall double, reviewText string")
    rows = sentence_sentiment(score_reviews(reviews, lexicon, keep=())).orderBy("pos").collect()
    assert [(r.pos, r.n, r.score, r.label) for r in rows] == [(0, 3, 5, "Strongly Positive"), (1, 3, 3, "Neutral"),
                                                              (2, 3, 3, "Neutral")]


def test_misjudged_phrases_by_hand(spark):
    # Made-up reviews: pairs do not reach over a sentence's end and count once per review.
    cleaned = spark.createDataFrame([(1, 1.0, "Not good, NOT good! Bad."), (2, 2.0, "not... good"), (3, 5.0, "good. Not")],
                                    "review_id long, overall double, reviewText string")
    rated = spark.createDataFrame([(1, 4.0), (2, 5.0), (3, None)], "review_id long, predicted double")
    got = {r.phrase: tuple(r)[1:] for r in misjudged_phrases(cleaned, rated, min_reviews=2).collect()}
    assert got == {"not": (1, 3, 8 / 3, 4.5), "good": (1, 3, 8 / 3, 4.5)}
    pairs = {r.phrase: r.n_reviews for r in misjudged_phrases(cleaned, rated, min_reviews=1).collect() if r.n_words == 2}
    assert pairs == {"not good": 1, "good not": 1}
