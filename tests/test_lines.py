"""Validation, landing and quarantine of raw JSON review lines."""

import datetime

from revlens.plans import jobs
from revlens.sources import lines as line_ops

T0 = datetime.datetime(2014, 8, 1, 12, 0, 0)
GOOD = '{"reviewerID": "A1", "asin": "B01", "overall": 4, "reviewText": "Nice.", "helpful": [1, 2], "unixReviewTime": 1400000000, "reviewTime": "05 13, 2014"}'
# Made-up delivery lines, valid and broken in every way the rules name.
CASES = [
    (1, GOOD, None),
    (2, "\ufeff" + GOOD.replace('"A1"', '"A2"') + "\r", None),
    (3, GOOD.replace('"overall": 4', '"overall": "4.0"'), "bad_stars"),
    (4, GOOD.replace('"overall": 4', '"overall": 6'), "bad_stars"),
    (5, GOOD.replace('"overall": 4, ', ''), "bad_stars"),
    (6, GOOD.replace('"asin": "B01"', '"asin": null'), "missing_asin"),
    (7, GOOD.replace('"asin": "B01"', '"asin": ""'), "missing_asin"),
    (8, GOOD.replace('"asin": "B01"', '"asin": 101'), "missing_asin"),
    (9, GOOD.replace('"Nice."', '"  \\n "'), "blank_text"),
    (10, GOOD[:40], "not_json"),
    (11, "<html><body>502 Bad Gateway</body></html>", "not_json"),
    (12, "", "not_json"),
    (13, GOOD.replace('"asin": "B01"', '"asin": "B01", "vote": "3", "style": {"k": 1}'), None),
    (14, GOOD.replace('[1, 2]', '[1, "2"]').replace('1400000000', '1400000000.5'), None),
    (15, GOOD.replace('"Nice."', '"caf\\u00e9 \\"quoted\\""'), None),
    (16, "[1, 2]", "not_json"),
    (17, GOOD + " trailing", "not_json"),
    (18, GOOD + GOOD, "not_json"),
    (19, GOOD + ", " + GOOD, "not_json"),
    (20, GOOD + " junk }", "not_json"),
    (21, GOOD + "] {}", "not_json"),
    (22, GOOD.replace('"asin": "B01"', '"asin": "B00", "asin": "B01"'), None),
]


def _delivery(spark):
    rows = [("f1.json", n, T0, line) for n, line, _ in CASES]
    rows.append(("f1.json", 1, T0, GOOD))  # delivered twice
    return spark.createDataFrame(rows, "file_name string, line_no long, arrived_at timestamp, line string")


def test_reasons_and_values(spark):
    delivery = _delivery(spark)
    parsed = {r.line_no: r for r in line_ops.parse_review_lines(line_ops.distinct_lines(delivery)).collect()}
    for n, _, reason in CASES:
        assert parsed[n].reason == reason, n
    assert parsed[1].overall == 4.0 and parsed[1].helpful == [1, 2]
    assert parsed[14].helpful is None and parsed[14].unixReviewTime is None
    assert parsed[15].reviewText == 'café "quoted"'
    landed = line_ops.land_review_files(delivery).collect()
    rejects = line_ops.review_line_rejects(delivery).collect()
    assert sorted(r.line_no for r in landed) == [1, 2, 13, 14, 15, 22]
    assert len(rejects) == sum(1 for _, _, r in CASES if r)
    ids = [r.review_id for r in landed]
    assert len(set(ids)) == len(ids) and all(i < 0 for i in ids)


def test_ids_are_stable(spark):
    a = {(r.file_name, r.line_no): r.review_id for r in line_ops.land_review_files(_delivery(spark)).collect()}
    b = {(r.file_name, r.line_no): r.review_id for r in line_ops.land_review_files(_delivery(spark).repartition(3)).collect()}
    assert a == b


def test_landing_twice_adds_nothing(spark, scratch):
    delivery = _delivery(spark)
    first = jobs.land_delivery(spark, delivery, f"{scratch}/reviews", f"{scratch}/quarantine").count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")  # a rerun elsewhere finds the same lines
    second = jobs.land_delivery(spark, delivery, f"{scratch}/reviews", f"{scratch}/quarantine").count()
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert first == second == 6
    assert spark.read.parquet(f"{scratch}/reviews").count() == 6
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 16


def test_field_report(spark):
    report = {r.field: r for r in line_ops.line_field_report(_delivery(spark)).collect()}
    assert report["vote"].known is False and report["vote"].n_wrong_type is None
    assert report["asin"].n_null == 1 and report["asin"].n_wrong_type == 1
    assert report["overall"].n_wrong_type == 1
    assert report["helpful"].n_wrong_type == 1 and report["unixReviewTime"].n_wrong_type == 1
