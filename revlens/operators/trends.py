"""Review volume over time, from the text date and the epoch timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import epoch_year, review_year

# Text-date year inside SQL: the last four characters when they are ASCII digits ending the string.
REVIEW_YEAR_SQL_EXPR = "CASE WHEN reviewTime RLIKE '[0-9]{4}\\\\z' THEN CAST(substring(reviewTime, -4, 4) AS INT) END"


def review_years(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "asin", review_year("reviewTime").alias("year"))


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Reviews per text-date year, NULL year forming one row; partially aggregated, tiny shuffle."""
    return reviews.groupBy(review_year("reviewTime").alias("year")).agg(F.count(F.lit(1)).alias("n_reviews"))


def reviews_per_year_sql(spark: SparkSession, reviews: DataFrame, view: str = "reviews") -> DataFrame:
    """The same count through a registered SQL view, as the charting job queries it."""
    reviews.createOrReplaceTempView(view)
    return spark.sql(f"SELECT {REVIEW_YEAR_SQL_EXPR} AS year, count(*) AS n_reviews FROM {view} GROUP BY 1")


def yearly_series(per_year: DataFrame) -> DataFrame:
    """Chronological series for charting: non-NULL years with their January 1; no gap filling."""
    return (per_year.filter(F.col("year").isNotNull())
            .select(F.col("year").cast("int").alias("year"),
                    F.make_date(F.col("year"), F.lit(1), F.lit(1)).alias("period_start"),
                    F.col("n_reviews").cast("long").alias("n_reviews"))
            .orderBy("year"))


def epoch_year_volume(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy(epoch_year("unixReviewTime").alias("year")).agg(F.count(F.lit(1)).alias("n_reviews"))


def product_year_volume(reviews: DataFrame) -> DataFrame:
    return (reviews.groupBy("asin", review_year("reviewTime").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_reviews")))


def year_disagreement(reviews: DataFrame) -> DataFrame:
    ty, ey = review_year("reviewTime"), epoch_year("unixReviewTime")
    return (reviews.select("review_id", "asin", ty.alias("text_year"), ey.alias("epoch_year"))
            .filter(F.col("text_year").isNotNull() & F.col("epoch_year").isNotNull()
                    & (F.col("text_year") != F.col("epoch_year"))))
