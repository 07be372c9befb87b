"""Turn a corpus of documents into packed token sequences for training a language model.

Each stage works on all that the one before it kept, and its result is stored
before the next one starts.  All stages but the last return the columns of
``documents`` (doc_id, text, lang, source, n_chars, and any others it has).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import jaccard_join, jobs, mixing, packing, toxicity
from revlens.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that score as toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~jobs.held_out())
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.where(F.col("score") < jobs.TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of those that share four fifths of their five-word shingles."""
    # Ids may repeat or be null, so rows get a number.  It depends on how a table is split for reading, which may
    # change from one job to the next, and is therefore stored before it is used.
    placed = stored(docs.withColumn("__place", F.monotonically_increasing_id()), "numbered")
    classes = jaccard_join.join_similar(placed.select(F.col("__place").alias("doc_id"), "text"), words=5, percent=80)
    extra = stored(classes.where("doc_id <> component_id").select(F.col("doc_id").alias("__place")), "near-duplicates")
    return placed.join(extra, "__place", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Read small sources up to twice as often as the largest, and order all readings by mixed blocks."""
    tokens = mixing.estimated_tokens(F.col("text"))
    plan = mixing.source_plan(docs, tokens, max_repeats=jobs.MAX_REPEATS)
    mixed = mixing.mix(docs, plan, tokens)
    return mixed.repartitionByRange("block", "turn").sortWithinPartitions("block", "turn").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents into sequences of 2048 tokens, one row per piece."""
    return packing.pack(docs, jobs.vocabulary("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
