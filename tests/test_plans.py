"""Plan shape: no Python evaluation, a broadcast lexicon, one text scan for all strategies, pushdown."""

from revlens.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_plan_stays_in_the_jvm(spark, data_root):
    plan = _plan(batch.compare_all_strategies(spark, f"{data_root}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_all_strategies_scan_reviews_once(spark, data_root):
    plan = _plan(batch.compare_all_strategies(spark, f"{data_root}/sf0.01"))
    assert plan.count("reviews.parquet") == 1


def test_cleaning_filters_reach_the_scan(spark, data_root):
    plan = _plan(batch.product_avg_stars(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(asin), IsNotNull(overall)" in plan
    assert "ReadSchema: struct<asin:string,overall:double,reviewText:string>" in plan
