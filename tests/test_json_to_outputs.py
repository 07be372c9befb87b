"""A small delivery from JSON Lines to the text outputs, with values worked out by hand."""

import glob
import json

import pytest

from revlens.plans import jobs

# Made-up reviews: (asin, stars, text).
REVIEWS = [("KETTLE0001", 5, "Great kettle. Boils fast."), ("KETTLE0001", 2, "Awful lid"),
           ("LAMP000002", 3.0, "Good light\nBad switch\nGood shade"), ("ROPE000003", 1, "Strong rope!")]
WEIGHTS = [("great", 2), ("good", 1), ("bad", -1), ("awful", -2)]
# The sentences score 5 3 | 1 | 4 2 4 | 3; the mean stars are 3.5, 3 and 1.
EXPECTED = {  # strategy: mean ratings of kettle, lamp and rope, squared and absolute error over the products
    "np": ((2.5, 3.33, 3.0), (1.0 + 0.1089 + 4.0) / 3, (1.0 + 0.33 + 2.0) / 3),
    "fso": ((3.0, 4.0, 3.0), (0.25 + 1.0 + 4.0) / 3, (0.5 + 1.0 + 2.0) / 3),
    "ms": ((3.0, 4.0, 3.0), (0.25 + 1.0 + 4.0) / 3, (0.5 + 1.0 + 2.0) / 3)}


@pytest.mark.parametrize("code", EXPECTED)
def test_outputs(spark, tmp_path, scratch, code):
    (tmp_path / "part.json").write_text("\n".join(json.dumps(
        {"reviewerID": f"A{i}", "asin": asin, "reviewText": text, "overall": stars, "reviewTime": "03 5, 2011"})
        for i, (asin, stars, text) in enumerate(REVIEWS)))
    lexicon = spark.createDataFrame(WEIGHTS, "token string, weight int")
    result = jobs.evaluate_review_folder(spark, str(tmp_path), lexicon, code, scratch).first()
    ratings, squared, absolute = EXPECTED[code]
    assert result.rmse == pytest.approx(squared ** 0.5, abs=1e-9)
    assert result.mae == pytest.approx(absolute, abs=1e-9)
    lines = [x for path in glob.glob(f"{scratch}/{code}_average_output/part-*") for x in open(path).read().splitlines()]
    assert sorted(lines) == [f"({asin},({stars},{rating}))" for asin, stars, rating in
                             zip(("KETTLE0001", "LAMP000002", "ROPE000003"), (3.5, 3.0, 1.0), ratings)]


def test_broken_lines_harm_no_others(spark, tmp_path, scratch):
    good = [json.dumps({"asin": asin, "reviewText": text, "overall": stars, "reviewTime": f"03 5, {2009 + i}"})
            for i, (asin, stars, text) in enumerate(REVIEWS)]
    # Made-up damage: a line cut off, an error page, text instead of stars; a repeated line is a review of its own.
    broken = [good[0][:40], "<html>", '{"asin": "LAMP000002", "overall": "many", "reviewText": "Bad", "reviewTime": "1 1, 2009"}']
    (tmp_path / "a.json").write_text("\ufeff" + "\n".join([good[0], broken[0], good[1], broken[1]]), encoding="utf-8")
    (tmp_path / "b.json").write_text("\r\n".join([good[2], broken[2], good[3], good[3]]))
    lexicon = spark.createDataFrame(WEIGHTS, "token string, weight int")
    row = jobs.evaluate_review_folder(spark, str(tmp_path), lexicon, "np", scratch).first()
    assert (row.n_lines, row.n_kept, row.n_products) == (8, 5, 3)
    assert row.mae == pytest.approx(EXPECTED["np"][2], abs=1e-9)
    years = [x for path in glob.glob(f"{scratch}/year_counts/part-*") for x in open(path).read().splitlines()]
    assert sorted(years) == ["year=2009 count=2", "year=2010 count=1", "year=2011 count=1", "year=2012 count=2"]
