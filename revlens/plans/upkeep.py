"""Totals over all delivered reviews, kept current delivery by delivery.

A delivery's new lines are measured once and recorded by arrival day; their
totals are then added to a table of totals by key.  Lines recorded before are
skipped, however late their copies come, so a delivery merged twice, split
up, or replayed after a stop gives the same totals as all lines at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import epoch_date, review_year, scaled_decimal
from revlens.functions.strategies import STRATEGY_CODES
from revlens.operators import ratings
from revlens.sources import lines as line_ops
from revlens.sources.keyed import KeyedTable, add_totals
from revlens.sources.tables import read_or_empty

LINE_KEYS = ["file_name", "line_no"]
RECORDED = "file_name string, line_no long, version long, arrival_day date"


@dataclass(frozen=True)
class ReviewTotals:
    """A table of totals below ``path`` and the record of the lines it holds.

    ``measure`` turns new review rows into narrow rows that keep ``file_name``,
    ``line_no`` and ``arrival_day``; ``total`` sums such rows up by key.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    measure: Callable[[DataFrame], DataFrame]
    total: Callable[[DataFrame], DataFrame]

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/totals", self.schema, self.key)

    def read(self) -> DataFrame:
        return self.table.read()

    def start(self, measured: DataFrame) -> None:
        """Let the totals of a stored corpus be the first version; ``measured`` holds its narrow rows."""
        path = f"{self.path}/corpus"
        self.total(measured).write.mode("overwrite").parquet(path)
        self.table.update(0, self.spark.read.schema(self.schema).parquet(path), add_totals(self.key))

    def merge(self, delivered: DataFrame, version: int | None = None) -> None:
        """Add the valid lines of a delivery that no earlier version holds.

        ``version`` numbers the merge (by default the next number); one that
        is already committed adds nothing.
        """
        newest = self.table.version()
        version = newest + 1 if version is None else version
        if version <= newest:
            return
        day = epoch_date(F.unix_seconds("arrived_at"))  # in UTC, whatever the session's time zone
        days = [row.day for row in delivered.select(day.alias("day")).distinct().collect()]
        known = (read_or_empty(self.spark, f"{self.path}/lines", RECORDED)
                 .filter((F.col("version") < version) & F.col("arrival_day").isin(days)).select(*LINE_KEYS))
        fresh = line_ops.distinct_lines(delivered).join(known, LINE_KEYS, "left_anti")
        parsed = line_ops.parse_review_lines(fresh).withColumn("arrival_day", day)
        measured = self.measure(line_ops.landed_rows(parsed, extra=["arrival_day"]))
        target = f"{self.path}/lines/version={version}"
        measured.write.mode("overwrite").partitionBy("arrival_day").parquet(target)
        self.table.update(version, self.total(self.spark.read.schema(measured.schema).parquet(target)), add_totals(self.key))


def _sums(name: str, value: str) -> list[Column]:
    """Count and exact sum of the non-NULL values of a column."""
    return [F.count(value).alias(f"n_{name}"),
            F.coalesce(F.sum(scaled_decimal(value)), F.lit(0).cast("decimal(38,0)")).alias(f"sum_{name}")]


def year_totals(spark: SparkSession, path: str) -> ReviewTotals:
    """Reviews per text-date year; reviews without one form the NULL year."""
    def measure(reviews: DataFrame) -> DataFrame:
        return reviews.select(*LINE_KEYS, "arrival_day", review_year("reviewTime").alias("year"))

    def total(measured: DataFrame) -> DataFrame:
        return measured.groupBy("year").agg(F.count(F.lit(1)).alias("n_reviews"))
    return ReviewTotals(spark, path, "year int, n_reviews long", "year", measure, total)


def star_totals(spark: SparkSession, path: str) -> ReviewTotals:
    """Reviews and exact sum of stars per product."""
    def measure(reviews: DataFrame) -> DataFrame:
        return reviews.select(*LINE_KEYS, "arrival_day", "asin", "overall")

    def total(measured: DataFrame) -> DataFrame:
        return measured.groupBy("asin").agg(*_sums("overall", "overall"))
    return ReviewTotals(spark, path, "asin string, n_overall long, sum_overall decimal(38,0)", "asin", measure, total)


def strategy_totals(spark: SparkSession, path: str, lexicon: DataFrame, codes: list[str] = STRATEGY_CODES) -> ReviewTotals:
    """Exact sums per product of the stars and of the ratings by each strategy of ``codes``."""
    def measure(reviews: DataFrame) -> DataFrame:
        keep = (*LINE_KEYS, "arrival_day", "asin", "overall")
        return ratings.rate_cleaned_reviews(reviews, lexicon, keep=keep).select(*keep, *codes)

    def total(measured: DataFrame) -> DataFrame:
        return measured.groupBy("asin").agg(*[x for c in ("overall", *codes) for x in _sums(c, c)])
    schema = ", ".join(["asin string", *[f"n_{c} long, sum_{c} decimal(38,0)" for c in ("overall", *codes)]])
    return ReviewTotals(spark, path, schema, "asin", measure, total)
