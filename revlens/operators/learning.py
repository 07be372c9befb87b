"""Models learned from the stars: rating biases, a text star classifier and lexicon weights."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import sentences, tokens
from revlens.operators.lexicon import clean_lexicon
from revlens.session import new_work_dir


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def star_bias_baseline(spark: SparkSession, cleaned: DataFrame, work_dir: str, lam: float = 10.0,
                       tol: float = 1e-9, max_iter: int = 200) -> DataFrame:
    """Global mean plus product and reviewer biases, fitted by ridge least squares.

    Minimises sum (overall - mu - b_p - b_u)^2 + lam * (sum b_p^2 + sum b_u^2).
    The normal equations are solved by conjugate gradients with a diagonal
    preconditioner; each iteration is one pass over the (product, reviewer)
    pair table joined to the current direction, and the node table is written
    to ``work_dir`` every iteration so the lineage stays short.  The fit ends
    when the residual's norm is ``tol`` times that of the start, and raises if
    ``max_iter`` iterations do not get there.  Returns kind, id, n_reviews, bias.
    """
    mu = cleaned.agg(F.avg("overall")).first()[0]
    pairs = _stage(spark, cleaned.groupBy("asin", "reviewerID")
                   .agg(F.count(F.lit(1)).alias("c"), F.sum(F.col("overall") - F.lit(mu)).alias("s")),
                   f"{work_dir}/pairs")
    prod = pairs.groupBy(F.col("asin").alias("id")).agg(F.sum("c").alias("n"), F.sum("s").alias("b")) \
                .withColumn("kind", F.lit("product"))
    user = pairs.groupBy(F.col("reviewerID").alias("id")).agg(F.sum("c").alias("n"), F.sum("s").alias("b")) \
                .withColumn("kind", F.lit("reviewer"))
    diag = F.col("n").cast("double") + F.lit(lam)
    # x = 0, so r = b, z = r / diag, d = z.
    nodes = prod.unionByName(user).select("kind", "id", "n", diag.alias("diag"), F.lit(0.0).alias("x"),
                                          F.col("b").alias("r"), (F.col("b") / diag).alias("z"),
                                          (F.col("b") / diag).alias("d"))
    nodes = _stage(spark, nodes, f"{work_dir}/nodes_0")
    rz, start = (x or 0.0 for x in nodes.agg(F.sum(F.col("r") * F.col("z")), F.sqrt(F.sum(F.col("r") * F.col("r")))).first())
    for it in range(1, max_iter + 1):
        dp = nodes.filter(F.col("kind") == "product").select(F.col("id").alias("asin"), F.col("d").alias("dp"))
        du = nodes.filter(F.col("kind") == "reviewer").select(F.col("id").alias("reviewerID"), F.col("d").alias("du"))
        cross_p = pairs.join(du, "reviewerID").groupBy(F.col("asin").alias("id")) \
                       .agg(F.sum(F.col("c") * F.col("du")).alias("cross")).withColumn("kind", F.lit("product"))
        cross_u = pairs.join(dp, "asin").groupBy(F.col("reviewerID").alias("id")) \
                       .agg(F.sum(F.col("c") * F.col("dp")).alias("cross")).withColumn("kind", F.lit("reviewer"))
        with_q = nodes.join(cross_p.unionByName(cross_u), ["kind", "id"], "left") \
                      .withColumn("q", F.col("diag") * F.col("d") + F.coalesce("cross", F.lit(0.0))).drop("cross")
        with_q = _stage(spark, with_q, f"{work_dir}/q_{it}")
        dq = with_q.agg(F.sum(F.col("d") * F.col("q"))).first()[0]
        if not dq:
            break
        alpha = rz / dq
        r_new = F.col("r") - F.lit(alpha) * F.col("q")
        stepped = with_q.select("kind", "id", "n", "diag", (F.col("x") + F.lit(alpha) * F.col("d")).alias("x"),
                                r_new.alias("r"), F.col("d").alias("d_old"))
        stepped = stepped.withColumn("z", F.col("r") / F.col("diag"))
        stepped = _stage(spark, stepped, f"{work_dir}/step_{it}")
        stats = stepped.agg(F.sum(F.col("r") * F.col("z")).alias("rz"), F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("norm")).first()
        beta = stats.rz / rz if rz else 0.0
        rz = stats.rz
        # The new direction is a projection of the staged step, so the lineage stays one table deep.
        nodes = stepped.withColumn("d", F.col("z") + F.lit(beta) * F.col("d_old")).drop("d_old")
        if stats.norm <= tol * start:
            break
    else:
        raise RuntimeError(f"the bias fit did not converge in {max_iter} iterations")
    return nodes.select("kind", "id", F.col("n").cast("long").alias("n_reviews"), F.col("x").alias("bias"))


POSITIONS = ["first", "middle", "last"]


def learned_position_weights(scored: DataFrame, lam: float = 1.0) -> DataFrame:
    """How much a review's first, middle and last sentences should count, learned from the stars.

    Fits overall = intercept + the weighted scores of the first sentence, of the
    mean of the middle ones and of the last, by least squares with a penalty of
    ``lam`` on the squared weights.  ``scored`` holds overall and the ordered
    ``scores``; reviews of fewer than three sentences have no middle and are
    left out.  One aggregate sums up all products of the four values; only that
    row reaches Spark's driver.  Returns term, weight and n_reviews; nothing
    without reviews.
    """
    n = F.size("scores")
    total = F.aggregate("scores", F.lit(0).cast("long"), lambda a, x: a + x)
    first, last = F.get("scores", F.lit(0)), F.get("scores", n - 1)
    rows = scored.filter((n >= 3) & F.col("overall").isNotNull()).select(
        F.lit(1.0).alias("intercept"), first.cast("double").alias("first"), ((total - first - last) / (n - 2)).alias("middle"),
        last.cast("double").alias("last"), "overall")
    terms = ["intercept", *POSITIONS]
    sums = rows.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for i, a in enumerate(terms) for b in [*terms[i:], "overall"]]).first()
    spark, schema = scored.sparkSession, "term string, weight double, n_reviews long"
    if sums.intercept_intercept is None:
        return spark.createDataFrame([], schema)
    products = np.array([[sums[f"{min(a, b, key=terms.index)}_{max(a, b, key=terms.index)}"] for b in terms] for a in terms])
    weights = np.linalg.solve(products + np.diag([0.0, lam, lam, lam]), [sums[f"{a}_overall"] for a in terms])
    return spark.createDataFrame([(t, float(w), int(sums.intercept_intercept)) for t, w in zip(terms, weights)], schema)


def holdout_split(cleaned: DataFrame, id_col: str = "review_id") -> tuple[DataFrame, DataFrame]:
    """Training rows and test rows: the test rows are those whose id is 0 modulo 10."""
    test = F.pmod(F.col(id_col), F.lit(10)) == 0
    return cleaned.filter(~test), cleaned.filter(test)


def word_shares(reviews: DataFrame, num_features: int) -> DataFrame:
    """Add ``features``: each word's share of ``reviewText``, hashed into ``num_features`` places."""
    from pyspark.ml.feature import HashingTF, Normalizer
    words = reviews.withColumn("_words", tokens("reviewText"))
    counted = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=num_features).transform(words)
    return Normalizer(p=1.0, inputCol="_counts", outputCol="features").transform(counted).drop("_words", "_counts")


def _fit_line(rows: DataFrame, label: str, reg: float, max_iter: int):
    from pyspark.ml.regression import LinearRegression
    return LinearRegression(labelCol=label, regParam=reg, solver="l-bfgs", maxIter=max_iter).fit(rows)


def _text_features(df: DataFrame, lexicon: DataFrame | None) -> DataFrame:
    """Tokens of the text, plus lexicon sentence-score summaries when a lexicon is given."""
    from revlens.functions.strategies import strategy_column
    from revlens.operators.text import score_reviews
    label = (F.col("overall").cast("int") - 1).cast("double")
    base = df.select("review_id", tokens(F.col("reviewText")).alias("words"), label.alias("label"))
    if lexicon is None:
        return base
    scored = score_reviews(df, lexicon, keep=())
    s = F.col("scores")
    n = F.greatest(F.size(s), F.lit(1)).cast("double")
    share = lambda cond: F.size(F.filter(s, cond)).cast("double") / n
    lex = scored.select(
        "review_id",
        F.array(strategy_column("np", "scores"), strategy_column("ms", "scores"),
                strategy_column("fso", "scores"), strategy_column("fals", "scores"),
                F.array_min(s).cast("double"), share(lambda x: x >= 4), share(lambda x: x <= 2),
                share(lambda x: x == 5), share(lambda x: x == 1), F.log1p(n)).alias("lexf"))
    return base.join(lex, "review_id")


def star_classifier(train: DataFrame, test: DataFrame, lexicon: DataFrame | None = None,
                    num_features: int = 1 << 12, regs: tuple[float, ...] = (0.1, 0.3, 1.0),
                    max_iter: int = 50, work_dir: str | None = None) -> DataFrame:
    """Predict each test review's stars (1..5) from its text alone.

    Features are TF-IDF of the presence of the review's tokens, hashed into
    ``num_features`` buckets (a larger space suits a richer vocabulary but
    overfits small training sets) and, with a lexicon,
    summaries of its lexicon sentence scores.  A multinomial logistic regression is
    trained on the training rows' stars; its regularisation is chosen on a
    validation part of the training rows (ids 1 modulo 10) before the final
    fit on all of them.  The prediction is the median of the predicted class
    distribution, which minimises the expected absolute error.  Returns
    review_id, predicted_star.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, VectorAssembler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    def prepare(df: DataFrame) -> DataFrame:
        out = _text_features(df, lexicon)
        return out.withColumn("lexv", array_to_vector("lexf")) if lexicon is not None else out

    def pipeline(reg: float) -> Pipeline:
        stages = [HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features, binary=True),
                  IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2)]
        inputs = ["tfidf"] + (["lexv"] if lexicon is not None else [])
        stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
        stages.append(LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                                         regParam=reg, elasticNetParam=0.0, maxIter=max_iter))
        return Pipeline(stages=stages)

    def predict(model, df: DataFrame) -> DataFrame:
        probs = model.transform(df).select("review_id", "label", vector_to_array("probability").alias("p"))
        cumulative = F.transform(F.col("p"), lambda _, i: F.aggregate(F.slice(F.col("p"), 1, i + 1), F.lit(0.0),
                                                                      lambda a, x: a + x))
        median = F.array_position(F.transform(cumulative, lambda c: c >= F.lit(0.5)), F.lit(True))
        return probs.select("review_id", "label", median.cast("int").alias("predicted_star"))

    spark = train.sparkSession
    if work_dir is not None:
        # Features are computed once and read back by every fit.
        train_rows = _stage(spark, prepare(train), f"{work_dir}/train_features")
        test_rows = _stage(spark, prepare(test), f"{work_dir}/test_features")
    else:
        train_rows, test_rows = prepare(train), prepare(test)
    fit_rows = train_rows.filter(F.pmod(F.col("review_id"), F.lit(10)) != 1)
    validation = train_rows.filter(F.pmod(F.col("review_id"), F.lit(10)) == 1)
    best = None
    for reg in regs:
        pred = predict(pipeline(reg).fit(fit_rows), validation)
        mae = pred.agg(F.avg(F.abs(F.col("predicted_star") - F.col("label") - F.lit(1)))).first()[0]
        if mae is not None and (best is None or mae < best[0]):
            best = (mae, reg)
    model = pipeline(best[1] if best else regs[0]).fit(train_rows)
    return predict(model, test_rows).select("review_id", "predicted_star")


def _np_mae(reviews: DataFrame, lexicon_tokens: DataFrame) -> float:
    """Mean |np rating - stars| of ``reviews`` when scored with an already cleaned lexicon."""
    from revlens.functions.strategies import strategy_column
    from revlens.operators.text import score_reviews
    scored = score_reviews(reviews, None, keep=("overall",), lookup=lexicon_tokens.filter(F.col("weight") != 0))
    return scored.agg(F.avg(F.abs(strategy_column("np", "scores") - F.col("overall")))).first()[0]


def _np_errors(reviews: DataFrame, lookup: DataFrame, fold: Column, kinds: int) -> dict[int, list[float]]:
    """Mean |np rating - stars| of each fold's reviews under ``kinds`` lexicons at once.

    ``lookup`` holds token and weight, an array of each fold's weights, one per
    lexicon.  ``fold`` is a number from 0 that follows from ``review_id``.
    """
    from revlens.operators.text import lexicon_hits
    own = F.get("weight", fold)
    stars = F.first("overall", ignorenulls=True).alias("overall")
    totals = (lexicon_hits(reviews, lookup, keep=("overall",)).groupBy("review_id", "pos")
              .agg(stars, *(F.coalesce(F.sum(F.get(own, F.lit(k))), F.lit(0)).alias(f"_{k}") for k in range(kinds))))
    score = [F.greatest(F.lit(1), F.least(F.lit(5), F.lit(3) + F.col(f"_{k}"))) for k in range(kinds)]
    rated = totals.groupBy("review_id").agg(stars, *(F.avg(F.when(F.col("pos").isNotNull(), x)).alias(f"_{k}") for k, x in enumerate(score)))
    rows = rated.groupBy(fold.alias("fold")).agg(*(F.avg(F.abs(F.col(f"_{k}") - F.col("overall"))) for k in range(kinds))).collect()
    return {row[0]: [float("inf") if x is None else x for x in row[1:]] for row in rows}


def learn_lexicon_weights(train: DataFrame, given: DataFrame, min_reviews: int = 5, shrink: float = 20.0,
                          folds: int = 3) -> DataFrame:
    """Integer weights -2..2 per token from the training stars, replacing or extending the given lexicon.

    For every token the mean stars of the training reviews containing it is
    shrunk toward the overall mean (pseudo-count ``shrink``) and scaled to a
    weight; tokens of fewer than ``min_reviews`` reviews get none.  Candidates
    are the given lexicon, the learned weights, and the given lexicon extended
    by learned weights for tokens it lacks.  They are compared by
    cross-validation within the training rows: each fold is rated with weights
    learned from the others.  A learned kind is taken only if it beats the given
    lexicon in every fold, and is then learned again from all training rows.
    """
    spark = train.sparkSession
    work = new_work_dir(spark, "lexicon_weights")
    words = F.array_distinct(F.flatten(F.transform(sentences(F.col("reviewText")), lambda s: tokens(s))))
    fold = F.pmod(F.xxhash64("review_id"), F.lit(folds)).cast("int")
    # One pass over the texts serves all folds and candidates.
    counted = _stage(spark, train.select("overall", fold.alias("fold"), F.explode_outer(words).alias("token"))
                     .filter(F.col("token").isNotNull()).groupBy("token", "fold")
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s")), f"{work}/tokens")
    cleaned_given = clean_lexicon(given).withColumn("weight", F.greatest(F.lit(-2), F.least(F.lit(2), F.col("weight"))))

    stars = {row[0]: row[1:] for row in train.groupBy(fold).agg(F.sum("overall"), F.count("overall")).collect()}

    def candidate(kind: str, scale: float, left_out: int | None) -> DataFrame:
        if kind == "given":
            return cleaned_given
        seen = F.lit(True) if left_out is None else F.col("fold") != left_out
        total, n = (sum(x[j] or 0 for i, x in stars.items() if i != left_out) for j in (0, 1))
        mean = total / n if n else None
        totals = counted.filter(seen).groupBy("token").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).filter(F.col("n") >= min_reviews)
        shrunk = (F.col("s") + F.lit(shrink) * F.lit(mean)) / (F.col("n") + F.lit(shrink)) - F.lit(mean)
        weight = F.greatest(F.lit(-2), F.least(F.lit(2), F.round(shrunk * F.lit(scale)))).cast("int")
        learned = totals.select("token", weight.alias("weight")).filter(F.col("weight") != 0)
        if kind == "learned":
            return learned
        return cleaned_given.unionByName(learned.join(cleaned_given.select("token"), "token", "left_anti"))

    kinds = [("given", 0.0), *((kind, scale) for scale in (1.0, 2.0, 4.0) for kind in ("learned", "extended"))]
    # All candidates of all folds are looked up together, so that the texts are cut and scored once.
    every = reduce(DataFrame.unionByName, (
        candidate(*kind, i).select("token", F.lit(i * len(kinds) + k).alias("place"), "weight")
        for i in range(folds) for k, kind in enumerate(kinds))).filter(F.col("weight") != 0)
    placed = F.map_from_entries(F.collect_list(F.struct("place", F.col("weight").cast("int"))))
    at = lambda i, k: F.coalesce(F.try_element_at("placed", F.lit(i * len(kinds) + k)), F.lit(0))
    lookup = _stage(spark, every.groupBy("token").agg(placed.alias("placed")).select(
        "token", F.array(*(F.array(*(at(i, k) for k in range(len(kinds)))) for i in range(folds))).alias("weight")), f"{work}/candidates")
    found = _np_errors(train.select("review_id", "overall", "reviewText"), lookup, fold, len(kinds))
    errors = {kind: [found[i][k] if i in found else float("inf") for i in range(folds)] for k, kind in enumerate(kinds)}
    better = [kind for kind in kinds[1:] if all(a < b for a, b in zip(errors[kind], errors[kinds[0]]))]
    best = min(better, key=lambda kind: sum(errors[kind]), default=kinds[0])
    return candidate(*best, None).filter(F.col("weight") != 0).select("token", F.col("weight").cast("int"))


def extend_model_ratings(cleaned: DataFrame, rated: DataFrame, num_features: int = 1 << 15,
                         regs: tuple[float, ...] = (0.1, 0.3, 1.0), max_iter: int = 60) -> DataFrame:
    """Predict the external model's rating of every review that it did not score, from the text alone.

    ``rated`` holds review_id and rating of the reviews that it scored.  A
    rating is a mean over sentences, so a linear model reads each word's share
    of the text, hashed into ``num_features`` places; its penalty is chosen on a
    tenth of the training rows.  Reviews whose id is 0 modulo 10 are test rows
    and play no part in training.  Returns review_id, predicted (1 to 5) and
    is_test for the test rows and the unscored reviews.  Without training rows
    everything is predicted as 3.
    """
    known = rated.filter("rating is not null").select("review_id", "rating")
    texts = cleaned.select("review_id", "reviewText")
    scored_train, _ = holdout_split(known)
    train = _stage(cleaned.sparkSession, word_shares(texts.join(scored_train, "review_id"), num_features).select("review_id", "rating", "features"),
                   f"{new_work_dir(cleaned.sparkSession, 'model_ratings')}/train")
    is_test = F.pmod("review_id", F.lit(10)) == 0
    wanted = (texts.join(known.select("review_id", F.lit(True).alias("scored")), "review_id", "left")
              .select("review_id", "reviewText", (F.col("scored").isNotNull() & is_test).alias("is_test"), F.col("scored").isNull().alias("_open"))
              .filter(F.col("_open") | F.col("is_test")))
    if train.isEmpty():
        return wanted.select("review_id", F.lit(3.0).alias("predicted"), "is_test")

    held = F.pmod("review_id", F.lit(10)) == 1
    best = regs[0]
    if not train.filter(held).isEmpty() and not train.filter(~held).isEmpty():
        errors = {reg: _fit_line(train.filter(~held), "rating", reg, max_iter).transform(train.filter(held)).agg(F.avg(F.abs(F.col("prediction") - F.col("rating")))).first()[0]
                  for reg in regs}
        best = min(errors, key=errors.get)
    predicted = F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.col("prediction")))
    return _fit_line(train, "rating", best, max_iter).transform(word_shares(wanted, num_features)).select("review_id", predicted.alias("predicted"), "is_test")
