"""Operators over landed deliveries of review lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import epoch_date


def late_arrivals(landed: DataFrame, limit_days: int = 30) -> DataFrame:
    """Landed lines (with ``arrived_at``) that arrived more than ``limit_days`` whole days after their review date."""
    days = F.floor((F.unix_seconds(F.col("arrived_at")) - F.col("unixReviewTime")) / F.lit(86400)).cast("long")
    return (landed.filter(F.col("unixReviewTime").isNotNull())
            .select("file_name", "line_no", "asin", epoch_date("unixReviewTime").alias("review_date"),
                    "arrived_at", days.alias("days_late"))
            .filter(F.col("days_late") > limit_days))
