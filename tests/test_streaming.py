"""Streaming jobs over a file stream the test builds, stopped and restarted from their checkpoints."""

import datetime
import os

import pandas as pd
from pyspark.sql import functions as F

from revlens.schema import REVIEW_LINE_SCHEMA, SENTENCE_LABEL_SCHEMA
from revlens.sources import lines as line_ops
from revlens.operators import evaluation, labels, ratings
from revlens.plans import jobs, upkeep
from revlens.streaming import landing

GOOD = '{{"reviewerID": "A{i}", "asin": "B{p}", "overall": {s}, "reviewText": "best. ok{i}", "unixReviewTime": {u}, "reviewTime": "05 13, {y}"}}'


def _lines(n_files=6, per_file=5):
    """Made-up deliveries: one file per hour, some lines delivered twice and some broken."""
    base = datetime.datetime(2014, 8, 1)
    frames = []
    for f in range(n_files):
        rows = []
        for i in range(per_file):
            k = f * per_file + i
            line = GOOD.format(i=k, p=k % 3, s=1 + k % 5, u=1400000000 - k * 86400 * 40, y=2010 + k % 4)
            if k % 7 == 3:
                line = line[:30]
            rows.append((f"f{f}.json", i + 1, base + datetime.timedelta(hours=f), line))
        if f > 0:
            prev = frames[-1].iloc[0]
            rows.append((prev.file_name, int(prev.line_no), prev.arrived_at.tz_localize(None), prev.line))  # a copy, in the next file
        frame = pd.DataFrame(rows, columns=["file_name", "line_no", "arrived_at", "line"])
        frame["arrived_at"] = pd.to_datetime(frame["arrived_at"]).dt.tz_localize("UTC")
        frames.append(frame)
    return frames


def _run_in_two_parts(spark, work, frames, schema, start):
    source, checkpoint = os.path.join(work, "source"), os.path.join(work, "checkpoint")
    os.makedirs(source)
    half = len(frames) // 2
    numbered = list(enumerate(frames))
    for part in (numbered[:half], numbered[half:]):
        for i, frame in part:
            path = os.path.join(source, f"part-{i:04d}.parquet")
            frame.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        start(stream, checkpoint).awaitTermination()


def test_landing_equals_batch_and_survives_restart(spark, scratch):
    frames = _lines()
    out = os.path.join(scratch, "landed")
    _run_in_two_parts(spark, scratch, frames, REVIEW_LINE_SCHEMA,
                      lambda s, c: landing.start_landing(s, c, out, out + "_q", available_now=True))
    batch = spark.createDataFrame(pd.concat(frames), schema=REVIEW_LINE_SCHEMA)
    expected = sorted(line_ops.land_review_files(batch).collect())
    got = sorted(landing.read_landed(spark, out).select(*line_ops.land_review_files(batch).columns).collect())
    assert got == expected
    rejects = spark.read.parquet(out + "_q").count()
    assert rejects == line_ops.review_line_rejects(batch).count()


def test_totals_hold_every_line_once_however_late(spark, scratch):
    frames = _lines()
    late = frames[0].assign(arrived_at=frames[0].arrived_at - pd.Timedelta(days=9), file_name="late.json")
    frames = [*frames, late, frames[1]]
    lexicon = spark.createDataFrame([("best", 2)], "token string, weight int")
    years = upkeep.year_totals(spark, os.path.join(scratch, "years"))
    products_ = upkeep.strategy_totals(spark, os.path.join(scratch, "products"), lexicon)
    for name, totals in (("a", years), ("b", products_)):
        _run_in_two_parts(spark, os.path.join(scratch, name), frames, REVIEW_LINE_SCHEMA,
                          lambda s, c: landing.start_totals(s, c, totals, available_now=True))
    landed = line_ops.land_review_files(spark.createDataFrame(pd.concat(frames), schema=REVIEW_LINE_SCHEMA))
    want_years = sorted((r.year, r.n) for r in landed.groupBy(F.substring("reviewTime", -4, 4).cast("int").alias("year"))
                        .agg(F.count(F.lit(1)).alias("n")).collect())
    assert sorted((r.year, r.n_reviews) for r in years.read().collect()) == want_years
    want = {r.strategy: r for r in evaluation.compare_strategies(ratings.rate_cleaned_reviews(landed, lexicon)).collect()}
    for got in evaluation.metrics_of_totals(products_.read()).collect():
        assert (got.n_products, got.rmse, got.mae) == (want[got.strategy].n_products, want[got.strategy].rmse, want[got.strategy].mae)


def test_label_upsert_stream(spark, scratch):
    t1, t2 = datetime.datetime(2014, 8, 1), datetime.datetime(2014, 8, 2)
    rows = [(1, 0, "Positive", t1), (1, 1, "Negative", t1), (2, 0, "Neutral", t1),
            (1, 0, "Very positive", t2), (1, 0, "Very positive", t2), (3, 0, None, t2)]
    frames = [pd.DataFrame(rows[:3], columns=["review_id", "pos", "label", "scored_at"]),
              pd.DataFrame(rows[3:4], columns=["review_id", "pos", "label", "scored_at"]),
              pd.DataFrame(rows[4:], columns=["review_id", "pos", "label", "scored_at"])]
    for f in frames:
        f["pos"] = f["pos"].astype("int32")
        f["scored_at"] = pd.to_datetime(f["scored_at"]).dt.tz_localize("UTC")
    table = jobs.label_table(spark, os.path.join(scratch, "labels"))
    _run_in_two_parts(spark, scratch, frames, SENTENCE_LABEL_SCHEMA,
                      lambda s, c: landing.start_label_upsert(s, c, table, available_now=True))
    got = sorted((r.review_id, r.pos, r.n, r.label) for r in table.read().collect())
    batch = spark.createDataFrame(pd.concat(frames), schema=SENTENCE_LABEL_SCHEMA)
    want = sorted((r.review_id, r.pos, r.n, r.label) for r in labels.latest_sentence_labels(batch).collect())
    assert got == want == [(1, 0, 1, "Very positive"), (2, 0, 1, "Neutral"), (3, 0, 1, None)]


def test_daily_volume_drops_reviews_behind_the_watermark(spark, scratch):
    day = 86400
    t0 = 1_400_000_000 - 1_400_000_000 % day
    review = '{{"asin": "B1", "overall": 5, "reviewText": "ok", "unixReviewTime": {u}}}'
    arrival = datetime.datetime(2014, 8, 1)
    # Made-up deliveries: day 0, then day 10 (moves the watermark into day 3), then a late day-0 review
    # and an early one of day 3, which is still open.
    batches = [[review.format(u=t0 + 3600), review.format(u=t0 + 7200)],
               [review.format(u=t0 + 10 * day + day // 2)],
               [review.format(u=t0 + 60), review.format(u=t0 + 3 * day + 60)],
               [review.format(u=1_400_000_000_000_000), review.format(u=t0 + 9000 * day)],  # microseconds, and the far future
               [review.format(u=t0 + 20 * day)]]
    frames = []
    for b, lines in enumerate(batches):
        frame = pd.DataFrame([(f"f{b}.json", i + 1, arrival + datetime.timedelta(hours=b), line)
                              for i, line in enumerate(lines)], columns=["file_name", "line_no", "arrived_at", "line"])
        frame["arrived_at"] = pd.to_datetime(frame["arrived_at"]).dt.tz_localize("UTC")
        frames.append(frame)
    out = os.path.join(scratch, "days")
    _run_in_two_parts(spark, scratch, frames, REVIEW_LINE_SCHEMA,
                      lambda s, c: landing.start_daily_volume(s, c, out, available_now=True, delay="7 days"))
    got = {r.day: r.n_reviews for r in spark.read.parquet(out).collect()}
    first_day = datetime.datetime.fromtimestamp(t0, datetime.timezone.utc).date()
    assert got.get(first_day) == 2 and got.get(first_day + datetime.timedelta(days=3)) == 1


def test_a_line_that_arrives_days_out_of_order_still_lands(spark, scratch):
    frames = _lines()
    frames = [*frames[1:], frames[0].assign(arrived_at=frames[0].arrived_at - pd.Timedelta(days=9))]
    out = os.path.join(scratch, "landed")
    _run_in_two_parts(spark, scratch, frames[1:], REVIEW_LINE_SCHEMA,
                      lambda s, c: landing.start_landing(s, c, out, out + "_q", available_now=True))
    batch = spark.createDataFrame(pd.concat(frames[1:]), schema=REVIEW_LINE_SCHEMA)
    assert landing.read_landed(spark, out).count() == line_ops.land_review_files(batch).count()
