"""Ready jobs over a folder of tables, each applying one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (alignment, jaccard_join, languages, licences, lm_scoring, mixing, neighbours, packing, phrases, sharding, token_blocks,
                         toxicity)

SHARDS = 40
TOXIC = 0.7  # score from which a document counts as toxic
MAX_REPEATS = 2.0  # how often the smallest source may be read while the largest is read once


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training order of all documents, with small sources read up to twice as often as the largest."""
    docs = documents(spark, sf_dir).select("doc_id", "source", mixing.estimated_tokens(F.col("text")).alias("tokens"))
    plan = mixing.source_plan(docs, F.col("tokens"), max_repeats=MAX_REPEATS)
    return mixing.mix(docs, plan, F.col("tokens"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt to 40 equal shards by their id, and where each would lie with one shard more."""
    text = F.coalesce("text", F.lit(""))
    records = documents(spark, sf_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    dealt = sharding.deal_to_shards(records, "doc_id", [1.0] * SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of all documents, written in order of doc_id, read back and summed up per document."""
    return (token_blocks.round_trip(documents(spark, sf_dir), vocabulary("byte_bpe_50k.json"), end_id=0)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names or quotes, with the sentences that show it."""
    return licences.scan(documents(spark, sf_dir)).select("doc_id", "licences", "licence_sentences")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return packing.pack(documents(spark, sf_dir), vocabulary("word_bpe_49k.json"), end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.Model:
    """A model of the labelled documents whose id does not belong to the held-out third."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return toxicity.train(documents(spark, sf_dir), labels)


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out third of the labels."""
    scored = toxicity.score(documents(spark, sf_dir).select("doc_id", "text"), toxicity_model(spark, sf_dir))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.join_similar(documents(spark, sf_dir), words=3, percent=90)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more every document reads like those labelled as good than like the whole corpus."""
    good = (spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id").distinct()
            .withColumn("target", F.lit(True)))
    texts = lm_scoring.gathered(documents(spark, sf_dir).select("doc_id", "text").join(good, "doc_id", "left"))
    return lm_scoring.score(texts, lm_scoring.train(texts))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = (spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(neighbours.usable(F.col("embedding")))
               .select("vec_id", F.col("embedding").alias("vector")))
    queries = vectors.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"), "vector")
    return neighbours.nearest(neighbours.build_index(vectors, top=20), queries, top=20)


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language, among phrases of two to five words that stand 100 times."""
    return phrases.collocations(documents(spark, sf_dir), support=100, top=2000)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the stated languages of all but a held-out quarter."""
    docs = documents(spark, sf_dir)
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = languages.identify(docs.select("doc_id", "text", apart.alias("held_out")), languages.train(docs.where(~apart)))
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary overlap in every document."""
    return alignment.align_corpus(documents(spark, sf_dir), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
