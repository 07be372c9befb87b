"""Scalar column builders for dates, rounding, text checks and label mapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment class names, indexed by score 1..5.
SCORE_LABELS = ["Strongly Negative", "Negative", "Neutral", "Positive", "Strongly Positive"]

# Lower-cased model label -> score; both naming schemes of the extreme classes are accepted.
LABEL_SCORES = {
    "very positive": 5,
    "strongly positive": 5,
    "positive": 4,
    "neutral": 3,
    "negative": 2,
    "very negative": 1,
    "strongly negative": 1,
}

# The legacy literal mapping: anything unlisted scores 1.
COMPAT_LABEL_SCORES = {
    "Strongly Positive": 5,
    "Positive": 4,
    "Neutral": 3,
    "Negative": 2,
}

# White space as Unicode defines it (Java regex with UNICODE_CHARACTER_CLASS).
_UNICODE_SPACE = r"(?U)\s"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: str | Column) -> Column:
    """Round half up to two places after scaling in binary: floor(x*100 + 0.5) / 100.

    This differs from Spark's decimal ``round`` on values such as 1.025, which
    are stored slightly below the half and therefore round down here.
    """
    x = col_of(x)
    return F.floor(x * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def review_year(review_time: str | Column = "reviewTime") -> Column:
    """Year from the text date: the last four characters when they are ASCII digits ending the string."""
    s = col_of(review_time)
    return F.when(s.rlike(r"[0-9]{4}\z"), F.substring(s, -4, 4).cast("int"))


def epoch_year(unix_time: str | Column = "unixReviewTime") -> Column:
    """UTC calendar year of an epoch-seconds column, independent of the session time zone; NULL where no date can hold it."""
    t = col_of(unix_time)
    days = F.floor(t / F.lit(86400)).try_cast("int")
    return F.year(F.date_from_unix_date(days))


def epoch_date(unix_time: str | Column = "unixReviewTime") -> Column:
    """UTC date of an epoch-seconds column."""
    t = col_of(unix_time)
    return F.date_from_unix_date(F.floor(t / F.lit(86400)).try_cast("int"))


def has_visible_text(text: str | Column) -> Column:
    """True when the string has a character other than ASCII white space; NULL stays NULL."""
    return col_of(text).rlike(r"[^ \t\n\r\f\x0B]")


def strip_unicode_space(s: str | Column) -> Column:
    # The space at the end is tried only from where its run begins, so long inner runs take linear time.
    return F.regexp_replace(col_of(s), r"(?U)^\s++|(?<!\s)\s++\z", "")


def contains_unicode_space(s: str | Column) -> Column:
    return col_of(s).rlike(_UNICODE_SPACE)


def nfc(s: str | Column) -> Column:
    """Unicode NFC normalisation, evaluated in the JVM.

    Uses ICU4J, which ships with Spark, through the built-in ``reflect``
    function.  Pure-ASCII strings are already in NFC and skip the call.
    """
    s = col_of(s)
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), s, F.lit(False))
    return F.when(s.rlike(r"[^\x00-\x7F]"), composed).otherwise(s)


def label_score(label: str | Column = "label") -> Column:
    """Model label -> score 1..5, ignoring case and surrounding white space; unknown -> NULL."""
    key = F.lower(strip_unicode_space(col_of(label)))
    expr = None
    for name, score in LABEL_SCORES.items():
        expr = F.when(key == name, F.lit(score)) if expr is None else expr.when(key == name, F.lit(score))
    return expr.cast("int")


def compat_label_score(label: str | Column = "label") -> Column:
    """Legacy literal label mapping: exact names, anything else (NULL too) scores 1."""
    lab = col_of(label)
    expr = None
    for name, score in COMPAT_LABEL_SCORES.items():
        expr = F.when(lab == name, F.lit(score)) if expr is None else expr.when(lab == name, F.lit(score))
    return expr.otherwise(F.lit(1)).cast("int")


def score_label(score: str | Column = "score") -> Column:
    """Score 1..5 -> class name."""
    s = col_of(score)
    expr = None
    for i, name in enumerate(SCORE_LABELS, start=1):
        expr = F.when(s == i, F.lit(name)) if expr is None else expr.when(s == i, F.lit(name))
    return expr


_SCALE = 10 ** 18


def scaled_decimal(x: str | Column, nan_as_zero: bool = False) -> Column:
    """A double as an exact integer: its shortest decimal form times 10**18, as decimal(38,0)."""
    v = col_of(x)
    if nan_as_zero:
        v = F.when(F.isnan(v), F.lit(0.0)).otherwise(v)
    return (v.cast("decimal(38,18)") * F.lit(_SCALE).cast("decimal(19,0)")).cast("decimal(38,0)")


def unscaled(total: str | Column) -> Column:
    """A sum of ``scaled_decimal`` values as a double."""
    scale = F.lit(_SCALE).cast("decimal(19,0)")
    return F.call_function("div", col_of(total), scale) + (col_of(total) % scale).cast("double") / F.lit(float(_SCALE))


def round2_of_scaled(total: str | Column, count: str | Column) -> Column:
    """round2(total / count / 10**18) computed exactly: half-up by integer division."""
    n = col_of(count).cast("decimal(38,0)")
    numerator = col_of(total) * F.lit(100).cast("decimal(3,0)") + n * F.lit(_SCALE // 2).cast("decimal(18,0)")
    quotient = F.call_function("div", numerator, n * F.lit(_SCALE).cast("decimal(19,0)"))
    return F.when(n > 0, quotient / F.lit(100.0))


def round2_mean(x: str | Column, nan_as_zero: bool = False) -> Column:
    """Aggregate: round2 of the mean of the non-NULL values, independent of summation order.

    Each double enters the sum as its shortest decimal form at 18 places, the
    sum is an exact decimal integer, and the half-up rounding to two places is
    an exact integer division.  The result therefore does not depend on how
    Spark partitions or orders the rows, which a floating-point ``avg`` does
    for means that sit on a rounding tie.  ``nan_as_zero`` counts NaN as 0
    (the caller decides what a NaN means for the group).
    """
    v = col_of(x)
    return round2_of_scaled(F.sum(scaled_decimal(v, nan_as_zero)), F.count(v))
