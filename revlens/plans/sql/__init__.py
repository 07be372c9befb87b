"""DuckDB SQL that states what a batch job returns, used to test the Spark jobs.

Each ``<job>.sql`` is one query over views named after the tables
(``reviews``, ``lexicon``, ``sentence_labels``, ``review_lines``).  Shared
building blocks live in ``common/`` and are spliced in as subqueries wherever
``{{name}}`` appears.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
_ROUND2_MEAN = re.compile(r"ROUND2_MEAN\((\w+)\)")
# Exact half-up rounding of a mean to two places: shortest decimal form of each
# double, summed as integers at 18 places, then divided with integer division.
_ROUND2_MEAN_SQL = ("(CAST((sum(CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)) * 1000000000000000000 AS HUGEINT)) * 100"
                    " + CAST(count({x}) AS HUGEINT) * 500000000000000000)"
                    " // (CAST(count({x}) AS HUGEINT) * 1000000000000000000) AS DOUBLE) / 100.0)")


def _read(rel: str) -> str:
    return resources.files(__name__).joinpath(rel).read_text(encoding="utf-8")


def _expand(text: str) -> str:
    return _INCLUDE.sub(lambda m: "(" + _expand(_read(f"common/{m.group(1)}.sql").strip().rstrip(";")) + ")", text)


def load(name: str) -> str:
    """The complete DuckDB query for job ``name``."""
    text = _expand(_read(f"{name}.sql")).strip().rstrip(";")
    return _ROUND2_MEAN.sub(lambda m: _ROUND2_MEAN_SQL.format(x=m.group(1)), text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
