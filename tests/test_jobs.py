"""Jobs with side outputs: JSON scan, yearly volume lines, incremental statistics merge."""

import glob
import os

from pyspark.sql import functions as F

from revlens.operators import cleaning
from revlens.plans import jobs, upkeep
from revlens.sources import lines as line_ops
from revlens.sources import tables
from revlens.sources.keyed import KeyedTable, add_totals


def test_json_scan_uses_explicit_schema(spark, tmp_path):
    path = tmp_path / "r.json"
    # Made-up records: integer stars, a corrupt line, a missing field.
    path.write_text('{"asin": "0001", "overall": 4, "reviewText": "a"}\n'
                    '{"asin": "0002", "overall": \n'
                    '{"overall": 2.5, "reviewText": "b", "unixReviewTime": 5}\n')
    df = tables.read_reviews_json(spark, str(path), with_corrupt=True)
    rows = df.collect()
    assert [r.asin for r in rows] == ["0001", None, None]
    assert rows[0].overall == 4.0 and rows[2].unixReviewTime == 5
    assert rows[1]._corrupt_record is not None


def test_yearly_volume_lines(spark, data_root, scratch):
    series = jobs.yearly_review_volume(spark, f"{data_root}/sf0.01", scratch)
    rows = series.collect()
    assert [r.year for r in rows] == sorted(r.year for r in rows)
    lines = []
    for p in glob.glob(os.path.join(scratch, "year_counts", "part-*")):
        lines += open(p).read().splitlines()
    assert sorted(lines) == sorted(f"year={r.year} count={r.n_reviews}" for r in rows)
    null_count = int("".join(open(p).read() for p in glob.glob(os.path.join(scratch, "null_year_count", "part-*"))))
    total = tables.read_reviews(spark, f"{data_root}/sf0.01").count()
    assert null_count + sum(r.n_reviews for r in rows) == total


def test_merging_deliveries_gives_the_same_totals_in_any_split(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    delivered = tables.read_review_lines(spark, base)
    corpus = cleaning.clean_reviews(tables.read_reviews(spark, base))

    def totals(name, *parts):
        kept = upkeep.star_totals(spark, f"{scratch}/{name}")
        kept.start(corpus)
        for part in parts:
            kept.merge(part)
        return kept
    at_once = totals("whole", delivered)
    first = sorted(at_once.read().collect())
    at_once.merge(delivered)
    assert sorted(at_once.read().collect()) == first
    odd = F.pmod(F.hash("line_no"), F.lit(2)) == 1
    assert sorted(totals("parts", delivered.filter(odd), delivered.filter(~odd)).read().collect()) == first
    both = corpus.select("asin", "overall").unionByName(line_ops.land_review_files(delivered).select("asin", "overall"))
    assert {r.asin: (r.n_overall, r.sum_overall / 10 ** 18) for r in first} == {
        r.asin: (r.n, r.s) for r in both.groupBy("asin").agg(F.count("*").alias("n"), F.sum("overall").alias("s")).collect()}


def test_a_second_refresh_rates_nothing_anew(spark, data_root, scratch):
    base = f"{data_root}/odd"
    first = jobs.refresh_strategy_metrics(spark, base, scratch).collect()
    again = jobs.refresh_strategy_metrics(spark, base, scratch).collect()
    assert again == first
    recorded = spark.read.parquet(f"{scratch}/lines")
    assert recorded.count() == recorded.select("file_name", "line_no").distinct().count()


def test_an_update_stopped_before_its_commit_changes_nothing(spark, scratch):
    table = KeyedTable(spark, scratch, "k string, n long", "k", buckets=4)
    rows = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, n long")
    table.update(0, rows, add_totals("k"))
    assert sorted(table.read().collect(), key=str) == sorted(rows.collect(), key=str)
    rows.write.parquet(f"{scratch}/version=1/bucket=0")  # made up: files of an update that never committed
    table.update(1, rows.filter("k = 'a'"), add_totals("k"))
    table.update(1, rows, add_totals("k"))
    assert {r.k: r.n for r in table.read().collect()} == {None: 1, "a": 4, "b": 3}
    table.update(2, rows, lambda current, _: current.filter("k = 'b'"))
    assert [tuple(r) for r in table.read().collect()] == [("b", 3)]
