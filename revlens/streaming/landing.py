"""Streaming jobs over raw review lines and model label runs.

Landing and the tables of totals skip the lines that they already hold, so
each line counts exactly once: copies, lines that arrive days out of order and
micro-batches replayed after a restart change nothing else.  Label runs are
upserted by review.  Only the event-time windows drop late reviews, once the
watermark has closed their day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.columns import epoch_date, round2_of_scaled
from revlens.plans.jobs import land_delivery, replace_older_runs
from revlens.plans.upkeep import ReviewTotals
from revlens.sources import lines as line_ops
from revlens.sources.keyed import KeyedTable

LINE_KEYS = ["file_name", "line_no"]


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_landing(lines: DataFrame, checkpoint: str, landed_dir: str, quarantine_dir: str,
                  available_now: bool = False) -> StreamingQuery:
    """Land valid lines as review rows and quarantine the rest, each exactly once.

    Every micro-batch is landed like a delivery of its own: lines that either
    table already holds are skipped, so neither a replayed batch nor a copy
    lands twice, and a line that arrives out of order still lands.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        land_delivery(batch.sparkSession, batch, landed_dir, quarantine_dir)
    return _start(lines, handle, checkpoint, available_now, "land_review_lines")


def read_landed(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Everything landed so far, in the columns of the batch landing job."""
    return spark.read.parquet(landed_dir).drop("arrival_day")


# ----------------------------------------------------------------------------- totals kept current

def start_totals(lines: DataFrame, checkpoint: str, totals: ReviewTotals, available_now: bool = False) -> StreamingQuery:
    """Keep a table of totals current: each micro-batch adds the lines that no earlier one held.

    ``totals`` says what is counted, see ``revlens.plans.upkeep``.  Its table
    can be read after every batch.  A line updates its group however late it is.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        totals.merge(batch, batch_id)
    return _start(lines, handle, checkpoint, available_now, None)


def product_averages(totals: DataFrame, code: str = "np") -> DataFrame:
    """asin, n_reviews, avg_overall and avg_predicted (exact half-up rounding) from totals of one or more strategies."""
    return totals.select("asin", F.col("n_overall").alias("n_reviews"), round2_of_scaled("sum_overall", "n_overall").alias("avg_overall"),
                         round2_of_scaled(f"sum_{code}", f"n_{code}").alias("avg_predicted"))


def start_label_upsert(label_rows: DataFrame, checkpoint: str, table: KeyedTable, available_now: bool = False) -> StreamingQuery:
    """Keep a table of current labels (``jobs.label_table``): a review's newest run replaces its older labels whole.

    The rows of one run may be split across micro-batches; those of the run
    that the table holds are added to it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.update(batch_id, batch, replace_older_runs)
    return _start(label_rows, handle, checkpoint, available_now, None)


# ----------------------------------------------------------------------------- event-time windows

def daily_volume_stream(lines: DataFrame, delay: str = "7 days") -> DataFrame:
    """Valid reviews per review day in event-time windows, as an append-mode streaming aggregate.

    A review counts towards the last second of its UTC day, so it is dropped
    only once the watermark has passed that whole day.  The watermark stays at
    least ``delay`` behind the newest review time seen; a day's row is emitted
    when the watermark passes the day's end.  Reviews dated after the day they
    arrived, or before 1970, have no usable time (an epoch in microseconds,
    say) and are left out, so that none of them closes days still to come.
    """
    parsed = line_ops.parse_review_lines(lines)
    last_second = F.floor(F.col("unixReviewTime") / 86400) * 86400 + 86399
    valid = (parsed.filter(F.col("reason").isNull() & F.col("unixReviewTime").between(0, F.unix_seconds("arrived_at") + 86400))
             .select("file_name", "line_no", F.timestamp_seconds(last_second).alias("day_end")))
    deduped = valid.withWatermark("day_end", f"{delay} 1 day").dropDuplicatesWithinWatermark(LINE_KEYS)
    return (deduped.groupBy(F.window("day_end", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_reviews"))
            .select(epoch_date(F.unix_seconds("w.start")).alias("day"), "n_reviews"))


def start_daily_volume(lines: DataFrame, checkpoint: str, out_dir: str, available_now: bool = False,
                       delay: str = "7 days") -> StreamingQuery:
    """Write closed daily windows to a parquet folder; the file sink commits each batch exactly once."""
    writer = (daily_volume_stream(lines, delay).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
