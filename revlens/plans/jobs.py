"""End-to-end jobs that write their outputs in the legacy text layout.

``evaluate_and_write`` is the rating-evaluation job: given rated reviews
(asin, overall, predicted) it writes

  <out>/<code>_overall_output         '(stars,rating)' per review
  <out>/<code>_average_output         '(asin,(avg_overall,avg_predicted))' per product
  <out>/<code>_RMSE_output_<rmse>     '(asin,sq_error)' per product
  <out>/<code>_MAE_output_<mae>       '(asin,abs_error)' per product

and returns the metrics row.  The rated reviews and the product comparison
are each written once as parquet below ``<out>/_work`` and read back, so the
text is scored once for all outputs and each later step starts from a short
lineage.  All writes overwrite: a rerun replaces the outputs.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import epoch_date, review_year, round2_of_scaled, unscaled
from revlens.functions.strategies import resolve_code, strategy_column
from revlens.operators import cleaning, evaluation, labels, products, ratings, text, trends
from revlens.plans import batch, upkeep
from revlens.session import new_work_dir
from revlens.sinks import text as sinks
from revlens.sources import lines as line_ops
from revlens.sources import tables
from revlens.sources.keyed import KeyedTable

log = logging.getLogger(__name__)


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def evaluate_and_write(spark: SparkSession, rated: DataFrame, code: str, out_dir: str) -> DataFrame:
    """Write the four text outputs for rated reviews and return strategy, n_products, rmse, mae."""
    rated = _stage(spark, rated.select("asin", "overall", "predicted"), f"{out_dir}/_work/{code}_rated")
    sinks.write_lines(sinks.review_rating_lines(rated), f"{out_dir}/{code}_overall_output")
    comparison = _stage(spark, products.product_comparison(products.product_stats(rated)),
                        f"{out_dir}/_work/{code}_comparison")
    sinks.write_lines(sinks.product_average_lines(comparison), f"{out_dir}/{code}_average_output")
    return write_errors(spark, comparison, code, out_dir)


def write_errors(spark: SparkSession, comparison: DataFrame, code: str, out_dir: str) -> DataFrame:
    """Write both error outputs of a stored product comparison and return the metrics that name them."""
    metrics = evaluation.metrics(comparison, code)
    found = metrics.withColumns({f"{x}_name": F.coalesce(F.col(x).cast("string"), F.lit("null")) for x in ("rmse", "mae")}).first()
    errors = products.product_errors(comparison)
    sinks.write_lines(sinks.product_error_lines(errors, "sq_error"), f"{out_dir}/{code}_RMSE_output_{found.rmse_name}")
    sinks.write_lines(sinks.product_error_lines(errors, "abs_error"), f"{out_dir}/{code}_MAE_output_{found.mae_name}")
    return spark.createDataFrame([tuple(found[x] for x in metrics.columns)], metrics.schema)


def product_comparison(spark: SparkSession, base: str, code: str = "np", out_dir: str | None = None) -> DataFrame:
    """Each product's mean stars beside its mean text rating, also written to ``<code>_average_output``."""
    out = out_dir or new_work_dir(spark, "product_comparison")
    comparison = _stage(spark, batch.product_comparison(spark, base, code), f"{out}/_work/{code}_comparison")
    sinks.write_lines(sinks.product_average_lines(comparison), f"{out}/{code}_average_output")
    return comparison


def product_errors(spark: SparkSession, base: str, code: str = "np", out_dir: str | None = None) -> DataFrame:
    """Each product's squared and absolute error, also written to the outputs named by RMSE and MAE."""
    out = out_dir or new_work_dir(spark, "product_errors")
    comparison = _stage(spark, batch.product_comparison(spark, base, code), f"{out}/_work/{code}_comparison")
    write_errors(spark, comparison, code, out)
    return products.product_errors(comparison)


def review_line_rejects(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The delivered lines that cannot land, written to ``<out>/quarantine`` with the first rule they break."""
    out = out_dir or new_work_dir(spark, "review_line_rejects")
    return _stage(spark, batch.review_line_rejects(spark, base), f"{out}/quarantine")


def rate_with_lexicon(reviews: DataFrame, lexicon: DataFrame, code: str) -> DataFrame:
    """asin, overall and the strategy's rating of each review's text (unknown codes rate as np)."""
    run = resolve_code(code)
    scored = text.score_reviews(reviews, lexicon, keep=("asin", "overall"))
    return scored.select("asin", "overall", strategy_column(run, "scores").alias("predicted"))


def rate_and_evaluate(spark: SparkSession, base: str, code: str = "np", out_dir: str | None = None) -> DataFrame:
    """Rate cleaned reviews from their text and evaluate one strategy, writing the text outputs."""
    out = out_dir or new_work_dir(spark, "rate_and_evaluate")
    cleaned = cleaning.clean_reviews(tables.read_reviews(spark, base))
    return evaluate_and_write(spark, rate_with_lexicon(cleaned, tables.read_lexicon(spark, base), code), code, out)


def rate_and_evaluate_json(spark: SparkSession, base: str, code: str = "np", out_dir: str | None = None) -> DataFrame:
    """The same job run directly on a delivery of raw JSON review lines (invalid lines skipped)."""
    out = out_dir or new_work_dir(spark, "rate_and_evaluate_json")
    landed = line_ops.land_review_files(tables.read_review_lines(spark, base))
    return evaluate_and_write(spark, rate_with_lexicon(landed, tables.read_lexicon(spark, base), code), code, out)


def evaluate_review_folder(spark: SparkSession, folder: str, lexicon: DataFrame, code: str = "np",
                           out_dir: str | None = None) -> DataFrame:
    """Rating evaluation and yearly counts of a folder of JSON Lines review files.

    One scan parses the files with the explicit schema and rates the reviews
    that cleaning keeps; both jobs go on from one narrow row per line.
    Unreadable lines count as lines and harm no other; so do lines without a
    year in their date, which ``<out>/year_counts`` leaves out.  Besides it, the
    four outputs of ``evaluate_and_write`` are written.  Returns strategy,
    n_lines, n_kept, n_products, rmse and mae.
    """
    out = out_dir or new_work_dir(spark, "evaluate_review_folder")
    kept = F.coalesce(cleaning.keep_rule(), F.lit(False))
    read = tables.read_reviews_json(spark, folder).select(
        F.monotonically_increasing_id().alias("review_id"), "asin", "overall", review_year("reviewTime").alias("year"),
        kept.alias("kept"), F.when(kept, F.col("reviewText")).alias("reviewText"))
    scored = text.score_reviews(read, lexicon, keep=("asin", "overall", "year", "kept"))
    lines = _stage(spark, scored.select("asin", "overall", "year", "kept", strategy_column(resolve_code(code), "scores").alias("predicted")),
                   f"{out}/_work/{code}_lines")
    sinks.write_lines(sinks.year_count_lines(lines.filter("year is not null").groupBy("year").agg(F.count(F.lit(1)).alias("n_reviews"))),
                      f"{out}/year_counts")
    counts = lines.agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("kept").alias("n_kept")).first()
    return evaluate_and_write(spark, lines.filter("kept"), code, out).select(
        "strategy", F.lit(counts.n_lines).cast("long").alias("n_lines"), F.lit(counts.n_kept).cast("long").alias("n_kept"), "n_products", "rmse", "mae")


def rate_and_evaluate_labelled(spark: SparkSession, base: str, code: str = "np",
                               out_dir: str | None = None) -> DataFrame:
    """Evaluate one strategy on ratings from the external model's sentence labels.

    Cleaned reviews without labels, or with an unmapped label, keep their
    stars but have no rating.
    """
    out = out_dir or new_work_dir(spark, "rate_and_evaluate_labelled")
    run = resolve_code(code)
    reviews = tables.read_reviews(spark, base)
    latest = labels.latest_sentence_labels(tables.read_sentence_labels(spark, base))
    arrays = labels.score_arrays(labels.sentence_scores(latest, reviews))
    model = arrays.select("review_id", F.when(~F.col("has_null"), strategy_column(run, "scores")).alias("predicted"))
    rated = cleaning.clean_reviews(reviews).select("review_id", "asin", "overall").join(model, "review_id", "left")
    return evaluate_and_write(spark, rated, code, out)


def yearly_review_volume(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Reviews per text-date year through a SQL view, written as 'year=Y count=N' lines.

    Returns the chronological series (year, period_start, n_reviews) for
    charting.  Rows whose date gives no year are counted, logged and written
    to ``<out>/null_year_count``.
    """
    out = out_dir or new_work_dir(spark, "yearly_review_volume")
    view = f"reviews_{uuid.uuid4().hex[:8]}"
    per_year = _stage(spark, trends.reviews_per_year_sql(spark, tables.read_reviews(spark, base), view),
                      f"{out}/_work/per_year")
    spark.catalog.dropTempView(view)
    series = trends.yearly_series(per_year)
    sinks.write_lines(sinks.year_count_lines(series), f"{out}/year_counts")
    null_rows = per_year.filter(F.col("year").isNull()).agg(F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("n"))
    sinks.write_lines(null_rows.select(F.col("n").cast("string").alias("value")), f"{out}/null_year_count")
    log.info("reviews without a year in their text date: %s", null_rows.first().n)
    return series


def land_delivery(spark: SparkSession, delivered: DataFrame, reviews_dir: str, quarantine_dir: str) -> DataFrame:
    """Append the valid lines of a delivery to a reviews table once; quarantine the rest once.

    Both tables are partitioned by arrival day (UTC).  Lines already present in the
    target (by file_name, line_no) are skipped, so rerunning a delivery, or
    resuming after a stop, adds nothing twice; the check reads only the
    partitions of the days the delivery spans.  Landed ids are verified to be
    unique within the delivery.  Returns the delivery's rows as they stand in
    the target table.
    """
    keys = ["file_name", "line_no"]
    day = epoch_date(F.unix_seconds(F.col("arrived_at")))  # in UTC, whatever the session's time zone
    # Parsed once and reused by the id check, the landed rows and the rejects; a lost
    # executor only costs re-parsing its part of the delivery.
    parsed = line_ops.parse_review_lines(line_ops.distinct_lines(delivered)).drop("_v") \
        .withColumn("arrival_day", day).persist()
    landed = line_ops.landed_rows(parsed, extra=["arrival_day"])
    rejects = line_ops.rejected_rows(parsed).withColumn("arrival_day", day)
    clash = landed.groupBy("review_id").count().filter(F.col("count") > 1).limit(1).count()
    if clash:
        raise RuntimeError("two delivered lines hash to the same review_id; land them in separate deliveries")
    # The delivery spans few arrival days; naming them lets the scan skip every other partition.
    days = [r.arrival_day for r in parsed.select("arrival_day").distinct().collect()]
    for rows, target in ((landed, reviews_dir), (rejects, quarantine_dir)):
        done = tables.read_or_empty(spark, target, rows.schema).filter(F.col("arrival_day").isin(days)).select(*keys)
        rows.join(done, keys, "left_anti").write.mode("append").partitionBy("arrival_day").parquet(target)
    parsed.unpersist()
    target = tables.read_or_empty(spark, reviews_dir, landed.schema).filter(F.col("arrival_day").isin(days)).drop("arrival_day")
    return target.join(delivered.select(*keys).distinct(), keys, "left_semi")


def land_review_files(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Land the delivery in ``review_lines`` into a reviews table below ``out_dir``.

    Valid lines go to ``<out>/reviews``, rejected ones with their reason to
    ``<out>/quarantine``.
    """
    out = out_dir or new_work_dir(spark, "land_review_files")
    return land_delivery(spark, tables.read_review_lines(spark, base), f"{out}/reviews", f"{out}/quarantine")


def incremental_product_stats_merge(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build a table of star sums per product from the corpus, then merge the delivery in ``review_lines`` into it."""
    totals = upkeep.star_totals(spark, out_dir or new_work_dir(spark, "product_stats"))
    totals.start(cleaning.clean_reviews(tables.read_reviews(spark, base)))
    totals.merge(tables.read_review_lines(spark, base))
    return totals.read().select("asin", F.col("n_overall").alias("n_reviews"), unscaled("sum_overall").alias("sum_overall"),
                                round2_of_scaled("sum_overall", "n_overall").alias("avg_overall"))


def refresh_strategy_metrics(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Compare all seven strategies over the stored corpus and a new delivery, rating only what is new.

    The first run over an ``out_dir`` rates the corpus and keeps each product's
    exact sums there; every run then rates the lines of ``review_lines`` that
    it has not merged before and adds them.  Equal to rating everything at once.
    """
    lexicon = tables.read_lexicon(spark, base)
    totals = upkeep.strategy_totals(spark, out_dir or new_work_dir(spark, "strategy_metrics"), lexicon)
    if totals.table.version() < 0:
        totals.start(ratings.rate_cleaned_reviews(cleaning.clean_reviews(tables.read_reviews(spark, base)), lexicon))
    totals.merge(tables.read_review_lines(spark, base))
    return evaluation.metrics_of_totals(totals.read())


LABEL_SCHEMA = "review_id long, pos int, n int, label string, scored_at timestamp"


def label_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, LABEL_SCHEMA, "review_id")


def replace_older_runs(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge of a label table: a review's newest run replaces its older labels whole."""
    columns = ["review_id", "pos", "label", "scored_at"]
    return labels.latest_sentence_labels(current.select(*columns).unionByName(delivered.select(*columns)))


def latest_sentence_labels(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the scoring runs in ``sentence_labels`` into a table of each review's current labels, and return it."""
    table = label_table(spark, out_dir or new_work_dir(spark, "sentence_labels"))
    table.update(table.version() + 1, tables.read_sentence_labels(spark, base), replace_older_runs)
    return table.read()
