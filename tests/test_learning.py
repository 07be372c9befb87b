"""Learned models: the bias baseline is the ridge minimiser; learned weights are valid."""

import numpy as np
from pyspark.sql import functions as F

from revlens.operators import learning


def test_bias_baseline_is_the_minimiser(spark, scratch):
    rng = np.random.default_rng(7)
    # Made-up ratings with a hot product and a prolific reviewer.
    rows = [(int(i), f"P{int(rng.integers(0, 6)) if i % 3 else 0}", f"U{int(rng.integers(0, 9)) if i % 4 else 1}",
             float(rng.integers(1, 6))) for i in range(300)]
    df = spark.createDataFrame(rows, "review_id long, asin string, reviewerID string, overall double")
    got = learning.star_bias_baseline(spark, df, scratch, lam=10.0).collect()
    mu = np.mean([r[3] for r in rows])
    prods = sorted({r[1] for r in rows}); users = sorted({r[2] for r in rows})
    idx = {("product", p): i for i, p in enumerate(prods)}
    idx.update({("reviewer", u): len(prods) + i for i, u in enumerate(users)})
    a = np.eye(len(idx)) * 10.0
    b = np.zeros(len(idx))
    for _, p, u, r in rows:
        i, j = idx[("product", p)], idx[("reviewer", u)]
        a[i, i] += 1; a[j, j] += 1; a[i, j] += 1; a[j, i] += 1
        b[i] += r - mu; b[j] += r - mu
    x = np.linalg.solve(a, b)
    assert len(got) == len(idx)
    for r in got:
        assert abs(r.bias - x[idx[(r.kind, r.id)]]) < 1e-6


def test_holdout_split_is_by_id(spark):
    df = spark.range(100).withColumnRenamed("id", "review_id")
    train, test = learning.holdout_split(df)
    assert test.count() == 10 and train.count() == 90
    assert train.join(test, "review_id").count() == 0


def test_learned_lexicon_is_valid(spark, data_root):
    from revlens.plans import batch
    learned = batch.lexicon_weight_learning(spark, f"{data_root}/sf0.01")
    rows = learned.collect()
    assert rows and all(-2 <= r.weight <= 2 and r.weight != 0 for r in rows)
    assert learned.select("token").distinct().count() == len(rows)
    bad = learned.filter(F.col("token") != F.lower(F.trim("token"))).count()
    assert bad == 0


def test_star_classifier_beats_majority_star(spark, data_root):
    from revlens.plans import batch
    base = f"{data_root}/sf0.01"
    train, test = learning.holdout_split(batch.clean_reviews(spark, base))
    mode = train.groupBy("overall").count().orderBy(F.desc("count"), "overall").first().overall
    pred = batch.star_classifier(spark, base).join(test.select("review_id", "overall"), "review_id")
    assert pred.count() == test.count()
    row = pred.agg(F.avg(F.abs(F.col("predicted_star") - F.col("overall"))).alias("m"),
                   F.avg(F.abs(F.lit(mode) - F.col("overall"))).alias("b"),
                   F.min("predicted_star").alias("lo"), F.max("predicted_star").alias("hi")).first()
    assert 1 <= row.lo and row.hi <= 5
    assert row.m <= 0.9 * row.b


def test_learned_lexicon_is_no_worse_on_held_out_rows(spark, data_root):
    from revlens.operators.lexicon import clean_lexicon
    from revlens.plans import batch
    from revlens.sources import tables
    base = f"{data_root}/sf0.01"
    _, test = learning.holdout_split(batch.clean_reviews(spark, base))
    learned = batch.lexicon_weight_learning(spark, base)
    given = clean_lexicon(tables.read_lexicon(spark, base))
    assert learning._np_mae(test, learned) <= learning._np_mae(test, given)


def test_position_weights_equal_a_direct_solution(spark):
    rng = np.random.default_rng(2)
    # Made-up score vectors, some too short to have a middle.
    rows = [(float(rng.integers(1, 6)), [int(x) for x in rng.integers(1, 6, rng.integers(0, 9))]) for _ in range(400)]
    got = {r.term: r for r in learning.learned_position_weights(spark.createDataFrame(rows, "overall double, scores array<int>")).collect()}
    used = [(y, s) for y, s in rows if len(s) >= 3]
    x = np.array([[1.0, s[0], np.mean(s[1:-1]), s[-1]] for _, s in used] + [[0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]])
    want = np.linalg.lstsq(x, np.array([y for y, _ in used] + [0, 0, 0]), rcond=None)[0]
    for term, weight in zip(["intercept", "first", "middle", "last"], want):
        assert abs(got[term].weight - weight) < 1e-9 and got[term].n_reviews == len(used)
    assert learning.learned_position_weights(spark.createDataFrame(rows[:0], "overall double, scores array<int>")).collect() == []


def test_model_ratings_are_predicted_from_text(spark, data_root):
    from revlens.plans import batch
    base = f"{data_root}/sf0.1"
    rated = batch.rating_np(spark, base).filter("rating is not null").select("review_id", "rating")
    cleaned = batch.clean_reviews(spark, base).select("review_id", "reviewText")
    found = batch.extend_model_ratings(spark, base).join(cleaned, "review_id").persist()
    train, _ = learning.holdout_split(cleaned.join(rated, "review_id"))
    assert found.count() == cleaned.count() - train.count()
    assert found.filter("predicted is null or predicted < 1 or predicted > 5").isEmpty()
    assert found.groupBy("reviewText").agg((F.max("predicted") - F.min("predicted")).alias("gap")).filter("gap > 0").isEmpty()
    median = train.agg(F.median("rating")).first()[0]
    row = found.filter("is_test").join(rated, "review_id").agg(
        F.avg(F.abs(F.col("predicted") - F.col("rating"))).alias("error"), F.avg(F.abs(F.lit(median) - F.col("rating"))).alias("baseline")).first()
    assert row.error <= 0.7 * row.baseline


def test_lexicons_compared_together_err_as_they_do_alone(spark):
    # Made-up reviews; some have no word, one has no sentence.
    texts = ["good good. bad!", "bad. fine", "good", "... !", "", "fine bad bad bad. good good good"] * 5
    reviews = spark.createDataFrame([(i, float(i % 5 + 1), x) for i, x in enumerate(texts)], "review_id long, overall double, reviewText string")
    weights = {"good": [[1, 2], [0, 1]], "bad": [[-1, 0], [-2, -1]], "fine": [[0, 0], [0, 1]]}
    fold = F.pmod("review_id", F.lit(2)).cast("int")
    found = learning._np_errors(reviews, spark.createDataFrame(list(weights.items()), "token string, weight array<array<int>>"), fold, 2)
    for i in range(2):
        for k in range(2):
            alone = spark.createDataFrame([(word, x[i][k]) for word, x in weights.items()], "token string, weight int")
            assert abs(found[i][k] - learning._np_mae(reviews.filter(fold == i), alone)) < 1e-12
