"""Every batch job against the DuckDB SQL that states its result."""

import pytest

from revlens.plans import batch, jobs, sql
from tests import oracle

# Job functions by the name of their expected SQL.
JOBS = {name: getattr(batch, name) for name in sql.available() if hasattr(batch, name)}
JOBS.update({
    "review_year": batch.review_year_job,
    "land_review_files": batch.land_review_files_rows,
    "product_comparison": jobs.product_comparison,
    "product_errors": jobs.product_errors,
    "review_line_rejects": jobs.review_line_rejects,
    "rate_and_evaluate": jobs.rate_and_evaluate,
    "rate_and_evaluate_labelled": jobs.rate_and_evaluate_labelled,
    "latest_sentence_labels": jobs.latest_sentence_labels,
    "refresh_strategy_metrics": jobs.refresh_strategy_metrics,
    "yearly_review_volume": jobs.yearly_review_volume,
    "incremental_product_stats_merge": jobs.incremental_product_stats_merge,
})
ORDERED = {"yearly_review_volume"}
CORE = ["clean_reviews", "review_sentences", "sentence_tokens", "sentence_sentiment", "review_ratings_all",
        "compare_all_strategies", "rate_and_evaluate", "compare_all_strategies_compat", "land_review_files",
        "review_line_rejects", "reviews_per_year", "latest_sentence_labels", "refresh_strategy_metrics",
        "strategy_significance", "scoring_backlog", "copied_text_rings", "product_aspect_sentiment",
        "reception_shifts", "misjudged_phrases"]


def _check(spark, base, name):
    df = JOBS[name](spark, base)
    rows = df.collect()
    expected = oracle.duck(base).execute(sql.load(name)).fetchall()
    columns = [c for c in df.columns if not (name == "land_review_files" and c == "review_id")]
    diffs = oracle.compare(rows, expected, columns, ordered=name in ORDERED)
    assert not diffs, f"{name}: " + "; ".join(diffs)


def test_every_sql_has_a_job():
    assert set(sql.available()) <= set(JOBS)
