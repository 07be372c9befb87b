"""Sentence, token and lexicon-sentiment operators over review text.

Generators here are the ``_outer`` variants followed by a NULL filter: for a
plain ``explode`` Catalyst infers a ``size(array) > 0`` filter and would
evaluate the (expensive) array expression twice.

The central operator is :func:`score_reviews`.  It works per review without
shuffling any text: the sentence and token arrays are built inside the
review row, and tokens are exploded and looked up in the lexicon.  One row per
sentence and one per further lexicon hit are then shuffled by review, summed
per sentence and folded into an ordered array of scores, which the rating
strategies read directly.  The work grows in proportion to the text, also for
reviews of very many sentences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import score_label
from revlens.functions.text import TOKEN_PATTERN, normalized_lower, sentences, tokens
from revlens.operators.lexicon import clean_lexicon, lexicon_for_lookup
from revlens.session import checkpoint_root


def review_sentences(cleaned: DataFrame, id_col: str = "review_id", text_col: str = "reviewText") -> DataFrame:
    """One row per sentence: review_id, pos (0-based), n (sentences in the review), sentence."""
    narrow = cleaned.select(F.col(id_col).alias("review_id"), F.col(text_col).alias("_text"))
    arr = narrow.select("review_id", sentences(F.col("_text")).alias("_s"))
    return (arr.select("review_id", F.posexplode_outer("_s").alias("pos", "sentence"), F.size("_s").alias("n"))
            .filter(F.col("pos").isNotNull()).select("review_id", "pos", "n", "sentence"))


def sentence_tokens(sentence_rows: DataFrame) -> DataFrame:
    """One row per token occurrence: review_id, pos, tpos (0-based within the sentence), token."""
    return (sentence_rows.select("review_id", "pos", F.posexplode_outer(tokens(F.col("sentence"))).alias("tpos", "token"))
            .filter(F.col("tpos").isNotNull()))


def lexicon_hits(reviews: DataFrame, lex: DataFrame, keep: Sequence[str] = (), id_col: str = "review_id",
                 text_col: str = "reviewText") -> DataFrame:
    """The first token of every sentence and all tokens that stand in ``lex`` (token, weight), dealt by review.

    Returns ``review_id, *keep, n, _begins, pos, token, weight``; only the
    first row of a review carries ``keep`` and its number of sentences.
    """
    narrow = reviews.select(F.col(id_col).alias("review_id"), *keep, F.col(text_col).alias("_text"))
    split = narrow.select("review_id", *keep, sentences(normalized_lower(F.col("_text"))).alias("_s"))
    by_sentence = split.select("review_id", *keep, F.size("_s").alias("n"),
                               F.posexplode_outer("_s").alias("pos", "_sentence"))
    by_token = by_sentence.select("review_id", *keep, "n", "pos",
                                  F.posexplode_outer(F.regexp_extract_all("_sentence", F.lit(TOKEN_PATTERN), 0))
                                  .alias("_k", "token"))
    begins = F.coalesce(F.col("_k") == 0, F.lit(True))  # the first token of a sentence, or its only row
    anchor = F.coalesce(F.col("pos") == 0, F.lit(True)) & begins
    rows = by_token.select("review_id", *[F.when(anchor, F.col(c)).alias(c) for c in keep],
                           F.when(anchor, F.col("n")).alias("n"), begins.alias("_begins"), "pos", "token")
    return (rows.join(lex, on="token", how="left").filter(F.col("_begins") | F.col("weight").isNotNull())
            .repartition("review_id"))  # serves the sums by sentence and by review


def score_reviews(reviews: DataFrame, lexicon: DataFrame, keep: Sequence[str] = ("asin", "overall"),
                  id_col: str = "review_id", text_col: str = "reviewText",
                  lookup: DataFrame | None = None) -> DataFrame:
    """Lexicon sentence scores of every review, as an ordered array.

    Returns ``review_id, *keep, n, scores`` with one row per input row (the
    ids must be unique).  A sentence scores ``clamp(3 + sum of the weights of
    its tokens, 1, 5)``; tokens missing from the lexicon add 0.  A review
    without sentences has ``n = 0`` and an empty array.  ``lookup`` may pass
    an already prepared lexicon (see ``lexicon_for_lookup``).

    The text is put in NFC and lower case once per review and split once;
    sentence boundaries are ASCII marks and white space, which neither step
    changes.  After the lookup only the lexicon hits and the first row of each
    sentence enter the aggregation; a review's first row carries the kept columns.
    """
    lex = lookup if lookup is not None else lexicon_for_lookup(lexicon)
    keep = list(keep)
    matched = lexicon_hits(reviews, lex, keep, id_col, text_col)
    kept = [F.first(c, ignorenulls=True).alias(c) for c in keep] + [F.max("n").alias("n")]
    summed = matched.groupBy("review_id", "pos").agg(*kept, F.coalesce(F.sum("weight"), F.lit(0)).alias("_total"))
    score = F.greatest(F.lit(1), F.least(F.lit(5), F.lit(3) + F.col("_total"))).cast("int")
    folded = summed.groupBy("review_id").agg(
        *kept, F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", score.alias("score"))))).alias("_s"))
    return folded.select("review_id", *keep, F.coalesce("n", F.lit(0)).alias("n"), F.col("_s.score").alias("scores"))


def sentence_sentiment(scored: DataFrame) -> DataFrame:
    """One row per sentence with its lexicon class: review_id, pos, n, score, label."""
    return (scored.select("review_id", "n", F.posexplode_outer("scores").alias("pos", "score"))
            .filter(F.col("pos").isNotNull())
            .select("review_id", "pos", "n", "score", score_label("score").alias("label")))


def review_score_vectors(scored: DataFrame) -> DataFrame:
    """review_id, asin, overall and the ordered array of lexicon sentence scores."""
    return scored.select("review_id", "asin", "overall", "scores")


def sentence_class_counts(sentiment: DataFrame) -> DataFrame:
    """Sentences and distinct reviews per lexicon class."""
    return (sentiment.groupBy("score")
            .agg(F.count(F.lit(1)).alias("n_sentences"), F.countDistinct("review_id").alias("n_reviews"))
            .select("score", score_label("score").alias("label"), "n_sentences", "n_reviews"))


def sentence_count_histogram(scored: DataFrame) -> DataFrame:
    """Reviews per sentence count; reads only n, so the scan needs no text beyond splitting."""
    return scored.groupBy("n").agg(F.count(F.lit(1)).alias("n_reviews"))


def position_score_profile(scored: DataFrame) -> DataFrame:
    """Mean lexicon sentence score at first, middle and last positions, by star level (n >= 3)."""
    long = (scored.filter(F.col("n") >= 3).select("overall", "n", F.posexplode_outer("scores").alias("pos", "score"))
            .filter(F.col("pos").isNotNull()))
    position = (F.when(F.col("pos") == 0, "first").when(F.col("pos") == F.col("n") - 1, "last")
                .otherwise("middle"))
    return (long.groupBy("overall", position.alias("position"))
            .agg(F.count(F.lit(1)).alias("n_sentences"), F.avg("score").alias("mean_score")))


def unknown_token_frequency(reviews: DataFrame, lexicon: DataFrame, k: int = 1000,
                            text_col: str = "reviewText") -> DataFrame:
    """The ``k`` most frequent tokens missing from the cleaned lexicon, with their review counts.

    The first of a token's occurrences in a review counts the review, so both counts are
    plain sums, partly aggregated before the shuffle, and only the ``k`` best
    rows per partition reach the final ordering.
    """
    lex = clean_lexicon(lexicon).select("token")
    narrow = reviews.select(F.col(text_col).alias("_text"))
    # No token reaches over a sentence's end, so the whole text can be cut at once.
    words = narrow.select(F.sort_array(tokens(F.col("_text"))).alias("_words"))
    toks = (words.select("_words", F.posexplode_outer("_words").alias("_k", "token")).filter(F.col("token").isNotNull())
            .select("token", F.coalesce(F.get("_words", F.col("_k") - 1) != F.col("token"), F.lit(True)).alias("_first")))
    unknown = toks.join(lex, on="token", how="left_anti")
    counts = unknown.groupBy("token").agg(F.count(F.lit(1)).alias("n_occurrences"), F.count_if("_first").alias("n_reviews"))
    top = counts.orderBy(F.desc("n_occurrences"), F.asc("token")).limit(k)
    # The window sees at most k rows, which the limit above already bounds.
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("n_occurrences"), F.asc("token"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "token", "n_occurrences", "n_reviews")


def product_aspect_sentiment(cleaned: DataFrame, lexicon: DataFrame, min_sentences: int = 20) -> DataFrame:
    """What buyers praise or criticise: the mean score of a product's sentences that mention a word.

    Words of the lexicon carry the sentiment themselves and are left out.  Each
    sentence is scored once and counts once per distinct word; products and
    words are summed up together, and pairs of fewer than ``min_sentences``
    sentences are dropped before anything is joined.  Returns asin, token,
    n_sentences, mean_score and product_score, the mean over all sentences of
    the product.  ``cleaned`` needs review_id (unique), asin and reviewText.
    """
    lex = clean_lexicon(lexicon)
    split = cleaned.select("review_id", "asin", sentences(normalized_lower(F.col("reviewText"))).alias("_s"))
    by_sentence = (split.select("review_id", "asin", F.posexplode_outer("_s").alias("pos", "_sentence")).filter("pos is not null")
                   .select("review_id", "asin", "pos", F.regexp_extract_all("_sentence", F.lit(TOKEN_PATTERN), 0).alias("_words")))
    by_token = by_sentence.select("*", F.posexplode_outer("_words").alias("_k", "token"))
    begins = F.coalesce(F.col("_k") == 0, F.lit(True))  # carries the sentence's words and its product
    rows = (by_token.select("review_id", "pos", begins.alias("_begins"), F.when(begins, F.col("asin")).alias("asin"),
                            F.when(begins, F.array_distinct("_words")).alias("_words"), "token")
            .join(lex, "token", "left").filter(F.col("_begins") | (F.col("weight") != 0)))
    scored = rows.groupBy("review_id", "pos").agg(
        F.first("asin", ignorenulls=True).alias("asin"), F.first("_words", ignorenulls=True).alias("_words"),
        F.greatest(F.lit(1), F.least(F.lit(5), F.lit(3) + F.coalesce(F.sum("weight"), F.lit(0)))).alias("score"))
    # The NULL word stands for the sentence itself, which makes the product's own mean.
    mentions = scored.select("asin", "score", F.explode_outer(F.array_append("_words", F.lit(None).cast("string"))).alias("token"))
    checkpoint_root(cleaned.sparkSession)
    counts = (mentions.groupBy("asin", "token").agg(F.count(F.lit(1)).alias("n_sentences"), F.sum("score").alias("_sum"))
              .filter((F.col("n_sentences") >= min_sentences) | F.col("token").isNull())).checkpoint()
    mean = F.col("_sum") / F.col("n_sentences")
    products = counts.filter("token is null").select("asin", mean.alias("product_score"))
    return (counts.filter("token is not null").join(lex.select("token"), "token", "left_anti").join(products, "asin")
            .select("asin", "token", "n_sentences", mean.alias("mean_score"), "product_score"))


def misjudged_phrases(cleaned: DataFrame, rated: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Mean stars and mean text rating of the reviews that hold a word or a pair of neighbouring words.

    Where the two means lie far apart, the lexicon misreads the phrase, as it
    does with "not good".  ``cleaned`` needs review_id (unique), overall and
    reviewText; ``rated`` has each review's text rating as ``predicted``.  A
    review counts once for each phrase.  Texts are shuffled once to meet their
    ratings, and phrases are summed up before they are shuffled.
    """
    def with_pairs(words: Column) -> Column:
        pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(words, F.array_compact(pairs))  # the last word has no neighbour

    words = F.transform(sentences(normalized_lower(F.col("reviewText"))),
                        lambda x: F.regexp_extract_all(x, F.lit(TOKEN_PATTERN), F.lit(0)))
    joined = cleaned.select("review_id", "overall", "reviewText").join(rated.select("review_id", "predicted"), "review_id", "left")
    found = (joined.select("overall", "predicted", words.alias("_words"))
             .select("overall", "predicted", F.explode_outer(F.array_distinct(F.flatten(F.transform("_words", with_pairs)))).alias("phrase"))
             .filter(F.col("phrase").isNotNull()))
    return (found.groupBy("phrase")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("mean_overall"), F.avg("predicted").alias("mean_predicted"))
            .filter(F.col("n_reviews") >= min_reviews)
            .select("phrase", F.when(F.contains("phrase", F.lit(" ")), 2).otherwise(1).alias("n_words"), "n_reviews",
                    "mean_overall", "mean_predicted"))
