"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# Source review record, in the order Spark would infer it (fields sorted by name).
REVIEW_SOURCE_FIELDS = [
    T.StructField("asin", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.LongType())),
    T.StructField("overall", T.DoubleType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
]

# JSON Lines review record as delivered by the source, applied explicitly (no inference).
REVIEW_SOURCE_SCHEMA = T.StructType(REVIEW_SOURCE_FIELDS)

# The landed review corpus: the source record plus a landing id.
REVIEW_SCHEMA = T.StructType([T.StructField("review_id", T.LongType())] + REVIEW_SOURCE_FIELDS)

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]

# Source fields by the JSON type they must carry.
STRING_FIELDS = ["asin", "reviewText", "reviewTime", "reviewerID", "reviewerName", "summary"]
SOURCE_FIELD_NAMES = [f.name for f in REVIEW_SOURCE_FIELDS]

REVIEW_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SENTENCE_LABEL_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

# Landed review line: its delivery key followed by the review columns.
LANDED_LINE_COLUMNS = ["file_name", "line_no"] + REVIEW_COLUMNS
