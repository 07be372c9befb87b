"""The seven review-rating strategies, as expressions over an ordered score array.

Each strategy folds the sentence scores s[0..n-1] of one review (ordered by
sentence position) into a double.  The formulas are kept exactly as the
strategies define them, including their arithmetic order and double
literals, because the formula *is* the strategy:

  np     mean of all scores
  fso    first score
  fals   mean of first and last score
  mo     mean of the middle scores (without first and last); NULL for n <= 2
  sflam  (0.65*(first+last) + 0.35*middle_sum) / n, rounded half up to 2 places;
         a lone sentence counts twice and nothing is clamped
  ms     highest score
  mss    0.8*max + 0.2*rest/n, where rest sums s[0..n-2] without the first
         occurrence of the maximum (the last sentence never counts in rest)

An empty array gives NULL for every strategy.  ``compat=True`` reproduces the
legacy values that earlier versions produced by accident: ``mo`` gives -0.0 for n < 2 and
NaN for n = 2, and ``np`` gives NaN for an empty review.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.columns import col_of, round2

STRATEGY_CODES = ["np", "fso", "fals", "mo", "sflam", "ms", "mss"]


def resolve_code(code: str) -> str:
    """Map a strategy code to the strategy that runs; unknown codes run ``np`` with a warning.

    Codes are case-sensitive, so ``FSO`` is unknown.
    """
    if code in STRATEGY_CODES:
        return code
    warnings.warn(f"unknown rating strategy code {code!r}; rating with 'np'", stacklevel=2)
    return "np"


def _parts(scores: Column) -> dict[str, Column]:
    n = F.size(scores)
    total = F.aggregate(scores, F.lit(0).cast("long"), lambda acc, x: acc + x)
    first = F.try_element_at(scores, F.lit(1))
    last = F.try_element_at(scores, F.lit(-1))
    mx = F.array_max(scores)
    head_mx = F.array_max(F.slice(scores, 1, F.greatest(n - 1, F.lit(0))))
    mid = F.when(n >= 2, total - first - last).otherwise(F.lit(0))
    return {"n": n, "total": total, "first": first, "last": last, "mx": mx, "head_mx": head_mx, "mid": mid}


def strategy_column(code: str, scores: str | Column = "scores", compat: bool = False) -> Column:
    """Rating of one review under strategy ``code`` from its ordered score array."""
    s = col_of(scores)
    p = _parts(s)
    n, total, first, last, mx, head_mx, mid = (p[k] for k in ("n", "total", "first", "last", "mx", "head_mx", "mid"))
    nd = n.cast("double")
    if code == "np":
        value = total.cast("double") / nd
        if compat:
            return F.when(n > 0, value).otherwise(F.lit(float("nan")))
    elif code == "fso":
        value = first.cast("double")
    elif code == "fals":
        value = (first + last) / F.lit(2.0)
    elif code == "mo":
        middle = mid.cast("double") / (n - 2).cast("double")
        if compat:
            return (F.when(n >= 3, middle)
                    .when(n == 2, F.lit(float("nan")))
                    .otherwise(F.lit(-0.0)))
        return F.when(n >= 3, middle)
    elif code == "sflam":
        x = (F.lit(0.65) * (first + last) + F.lit(0.35) * mid.cast("double")) / nd
        value = round2(x)
    elif code == "ms":
        value = mx.cast("double")
    elif code == "mss":
        rest = total - last - F.when(head_mx == mx, mx).otherwise(F.lit(0))
        value = F.lit(0.8) * mx + F.lit(0.2) * rest.cast("double") / nd
    else:
        raise ValueError(f"unknown strategy {code!r}")
    return F.when(n > 0, value)


def all_strategy_columns(scores: str | Column = "scores", compat: bool = False) -> list[Column]:
    """The seven strategy ratings, aliased by code."""
    return [strategy_column(c, scores, compat).alias(c) for c in STRATEGY_CODES]
