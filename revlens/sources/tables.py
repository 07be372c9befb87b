"""Table readers.

Parquet tables are read by name from a folder of ``<name>.parquet`` files; the
source's JSON Lines format is read with its explicit schema, never inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.schema import REVIEW_SCHEMA, REVIEW_SOURCE_SCHEMA


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The landed review corpus, columns in their canonical order."""
    return read_table(spark, base, "reviews").select(*[f.name for f in REVIEW_SCHEMA.fields])


def read_review_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "review_lines").select("file_name", "line_no", "arrived_at", "line")


def read_sentence_labels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sentence_labels").select("review_id", "pos", "label", "scored_at")


def read_lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lexicon").select("token", "weight")


def read_reviews_json(spark: SparkSession, path: str, with_corrupt: bool = False) -> DataFrame:
    """Scan JSON Lines review files with the explicit source schema.

    Integer stars (``4``) are read as 4.0.  A corrupt line yields a row of
    NULLs instead of shifting any field; with ``with_corrupt=True`` the raw
    text of such lines is kept in ``_corrupt_record``.
    """
    schema = REVIEW_SOURCE_SCHEMA
    reader = spark.read.option("mode", "PERMISSIVE")
    if with_corrupt:
        schema = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    return reader.schema(schema).json(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The parquet table at ``path``, or an empty one if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
