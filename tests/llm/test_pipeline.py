"""The stages of the corpus pipeline on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import packing
from tests.llm.test_operators import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(n):
    rows = [(i, prose(i, 30 + i % 50), "en", f"s{i % 3}") for i in range(n)]
    rows += [(n + i, rows[i][1], "en", None) for i in range(0, n, 2)] + [(None, None, None, None), (5, "", "en", "s1"), rows[7]]
    return [(*row, len(row[1] or "")) for row in rows]


def test_near_duplicates_keep_one_of_each_group_however_the_table_is_split(spark, scratch):
    rows = documents(200)
    spark.createDataFrame(rows, COLUMNS).repartition(4).write.parquet(scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(scratch), "")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")  # as if executors had come or gone between two jobs
        found = kept.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert kept.columns == [x.split()[0] for x in COLUMNS.split(", ")]
    texts = [row.text for row in found if row.text]
    assert sorted(texts) == sorted({row[1] for row in rows if row[1]})
    assert sum(not row.text for row in found) == 2


def test_packing_follows_the_order_of_writing(spark, scratch):
    draw = random.Random(1)
    # Files of very different sizes, which Spark reads in another order.
    rows = [(i, prose(i, draw.choice([3, 400])), "en", "s", 1) for i in range(300)]
    docs = spark.createDataFrame(rows, COLUMNS).repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id")
    docs.write.parquet(scratch)
    pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(scratch), "").filter("start = 0")
    order = [row.doc_id for row in pieces.orderBy("sequence_id", "offset").collect()]
    assert order == list(range(300))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[1:])
def test_stages_accept_an_empty_table(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], COLUMNS), "").count() == 0


def test_whole_pipeline(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
