"""Writers of the text outputs of the rating and yearly-volume jobs.

Lines render values in the legacy tuple format: doubles in Java's
shortest form (``4.0``, ``3.6666666666666665``, ``1.0E-4``), nested pairs in
parentheses.  Every writer overwrites its folder, so a rerun after a stop
replaces the output instead of appending to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _s(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def write_lines(lines: DataFrame, path: str) -> None:
    lines.write.mode("overwrite").text(path)


def review_rating_lines(rated: DataFrame) -> DataFrame:
    """'(stars,rating)' per review."""
    return rated.select(F.format_string("(%s,%s)", _s("overall"), _s("predicted")).alias("value"))


def product_average_lines(comparison: DataFrame) -> DataFrame:
    """'(asin,(avg_overall,avg_predicted))' per compared product."""
    return comparison.select(
        F.format_string("(%s,(%s,%s))", _s("asin"), _s("avg_overall"), _s("avg_predicted")).alias("value"))


def product_error_lines(errors: DataFrame, column: str) -> DataFrame:
    """'(asin,error)' per product for ``column`` (sq_error or abs_error)."""
    return errors.select(F.format_string("(%s,%s)", _s("asin"), _s(column)).alias("value"))


def year_count_lines(per_year: DataFrame) -> DataFrame:
    """'year=Y count=N' per year."""
    return per_year.select(F.format_string("year=%s count=%s", _s("year"), _s("n_reviews")).alias("value"))
