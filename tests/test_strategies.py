"""The seven strategies against golden vectors and a plain-Python reading of the formulas."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from revlens.functions.strategies import STRATEGY_CODES, all_strategy_columns, resolve_code

# Golden vectors: scores and the expected np, fso, fals, mo, sflam, ms, mss.
GOLDEN = [
    ([5], [5, 5, 5, None, 6.5, 5, 4]),
    ([4, 2], [3, 4, 3, None, 1.95, 4, 3.2]),
    ([2, 4], [3, 2, 3, None, 1.95, 4, 3.4]),
    ([4, 4, 3], [3.666667, 4, 3.5, 4, 1.98, 4, 3.466667]),
    ([5, 1, 5], [3.666667, 5, 5, 1, 2.28, 5, 4.066667]),
    ([3, 4, 2, 4], [3.25, 3, 3.5, 3, 1.66, 4, 3.45]),
    ([1, 3, 5, 1], [2.5, 1, 1, 4, 1.02, 5, 4.2]),
    ([3, 3, 3, 3, 3, 3], [3, 3, 3, 3, 1.35, 3, 2.8]),
]


def python_model(s, compat=False):
    """Direct reading of the formulas, in double arithmetic and their written order."""
    n = len(s)
    if n == 0:
        return {"np": float("nan") if compat else None, "fso": None, "fals": None,
                "mo": -0.0 if compat else None, "sflam": None, "ms": None, "mss": None}
    total = 0.0
    for x in s:
        total += x
    mid = 0.0
    for i in range(1, n - 1):
        mid += s[i]
    if n >= 3:
        mo = mid / (n - 2)
    elif compat:
        mo = float("nan") if n == 2 else -0.0
    else:
        mo = None
    sflam_raw = ((0.65 * (s[0] + s[-1])) + (0.35 * mid)) / n
    mx = max(s)
    i_max = s.index(mx)
    rest = 0.0
    for j in range(0, n - 1):
        if j != i_max:
            rest += s[j]
    return {"np": total / n, "fso": float(s[0]), "fals": (s[0] + s[-1]) / 2.0, "mo": mo,
            "sflam": math.floor(sflam_raw * 100.0 + 0.5) / 100.0, "ms": float(mx),
            "mss": 0.8 * mx + 0.2 * rest / n}


def _rate(spark, vectors, compat):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, scores array<int>")
    return {r.id: r for r in df.select("id", *all_strategy_columns("scores", compat)).collect()}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b and math.copysign(1, a) == math.copysign(1, b)


def test_golden_vectors(spark):
    got = _rate(spark, [v for v, _ in GOLDEN], compat=False)
    for i, (_, expected) in enumerate(GOLDEN):
        for code, want in zip(STRATEGY_CODES, expected):
            value = got[i][code]
            if want is None:
                assert value is None, (GOLDEN[i][0], code)
            else:
                assert value == pytest.approx(want, abs=5e-7), (GOLDEN[i][0], code, value)


@pytest.mark.parametrize("compat", [False, True])
def test_every_vector_up_to_length_six(spark, compat):
    vectors = [[]] + [list(v) for k in range(1, 7) for v in itertools.product(range(1, 6), repeat=k)]
    assert len(vectors) == 19531
    got = _rate(spark, vectors, compat)
    for i, v in enumerate(vectors):
        want = python_model(v, compat)
        for code in STRATEGY_CODES:
            assert _same(got[i][code], want[code]), (v, code, got[i][code], want[code])


def test_unknown_code_warns_and_runs_np():
    with pytest.warns(UserWarning):
        assert resolve_code("FSO") == "np"
    assert resolve_code("mss") == "mss"


def test_sflam_binary_rounding_differs_from_decimal_round(spark):
    # 41/40 = 1.025 is stored just below the half; the formula gives 1.02, decimal round 1.03.
    row = spark.createDataFrame([([1, 3, 5, 1],)], "scores array<int>") \
               .select(*all_strategy_columns("scores")).first()
    assert row.sflam == 1.02
