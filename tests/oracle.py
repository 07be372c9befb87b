"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["reviews", "lexicon", "sentence_labels", "review_lines"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) if not isinstance(x, (list, tuple))
                 else (False, "list", str(x)) for x in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, duck_rows, columns, ordered: bool = False, tol: float = 1e-9, round2_tol: bool = False):
    """Return a list of human-readable differences (empty when equal)."""
    s = [tuple(_norm(r[c]) for c in columns) for r in spark_rows]
    d = [tuple(_norm(x) for x in r) for r in duck_rows]
    if not ordered:
        s.sort(key=_key)
        d.sort(key=_key)
    diffs = []
    if len(s) != len(d):
        diffs.append(f"row count spark={len(s)} duckdb={len(d)}")
    for a, b in zip(s, d):
        if not _close(a, b, tol):
            diffs.append(f"spark={a} duckdb={b}")
            if len(diffs) > 5:
                break
    return diffs
