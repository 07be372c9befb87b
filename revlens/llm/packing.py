"""Pack documents into fixed windows of tokens: put all ids end to end, then cut.

The first pass tokenises each partition and stores its ids with their place
inside the partition.  The partitions' totals, summed one after the other, give
every document its place in the whole stream, and the second pass cuts each
document where a window ends.  Only the last window can need padding, and no
text or id is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import offsets, stored
from revlens.llm.tokens import encoder

TEXTS_AT_ONCE = 256  # texts tokenised together; bounds a task's memory


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def in_file_order(docs: DataFrame) -> DataFrame:
    """Add ``file`` and ``block``: where a table's file part begins from which Spark reads a row.

    Spark reads large files in parts and small ones together, in no fixed
    order.  By these two the parts can be put back into the order of writing.
    A table that comes from no file has one empty name.
    """
    return docs.select("doc_id", "text", F.input_file_name().alias("file"), F.input_file_block_start().alias("block"))


def encode_partitions(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Token ids of each document with ``end_id`` after them, and their place in the partition.

    Columns: doc_id, part int, start long (ids before it in the partition), ``file`` and ``block`` if ``docs`` has them,
    n_tokens long, ids binary (little-endian, of two bytes if the vocabulary
    allows).  A null text counts as empty.
    """
    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        tokens = encoder(vocabulary)
        end = np.array([end_id], tokens.dtype).tobytes()
        for batch in text_slices(batches):
            ids = [x + end for x in tokens.encode(batch.column(1).to_pylist())]
            sizes = np.array([len(x) for x in ids], np.int64) // tokens.dtype.itemsize
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(sizes),
                 pa.array(ids, pa.binary()), *batch.columns[2:]], ["doc_id", "part", "start", "n_tokens", "ids", *places])

    places = [x for x in ("file", "block") if x in docs.columns]
    return docs.select(F.col("doc_id").cast("long"), "text", *places).mapInArrow(
        encode, "doc_id long, part int, start long, n_tokens long, ids binary" + ", file string, block long" * bool(places))


def place_in_stream(encoded: DataFrame) -> DataFrame:
    """Add ``position``: the ids before each document over all file parts, in order of file, block and partition.

    The joined table has one row per file part of the input, which bounds the broadcast.
    """
    keys = ["file", "block", "part"]
    totals = encoded.groupBy(*keys).agg(F.sum("n_tokens").alias("total"), F.min("start").alias("first"))
    before = offsets(totals.withColumn("piece", F.struct(*keys)), [], "piece", "total", "before")
    places = totals.select(*keys, "first").join(before.select("piece.*", "before"), keys)
    return encoded.join(F.broadcast(places), keys).withColumn("position", F.col("start") - F.col("first") + F.col("before"))


def pack(docs: DataFrame, vocabulary: str, end_id: int, window: int = 2048) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are ignored) into windows of ``window`` tokens.

    Documents follow each other in the order in which their table was written.
    Returns one row per piece of a document: doc_id, start (ids of its document
    before it), length, ids (binary, little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset (place in that window).  Repeated rows
    and null ids are packed like any other row; an empty or null text is one
    piece with the end id alone; an empty table gives no pieces.
    """
    wide = encoder(vocabulary).dtype

    def cut(batches):
        for batch in text_slices(batches):
            rows = []
            for doc_id, position, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                ids, start = np.frombuffer(ids, wide).astype("<u4"), 0
                while start < len(ids):
                    sequence, offset = divmod(position + start, window)
                    piece = ids[start:start + window - offset]
                    rows.append((doc_id, start, len(piece), piece.tobytes(), len(ids), sequence, offset))
                    start += len(piece)
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), pa.binary() if i == 3 else pa.int64()) for i, x in enumerate(columns)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    encoded = stored(encode_partitions(in_file_order(docs), vocabulary, end_id), "packing")
    return place_in_stream(encoded).select("doc_id", "position", "ids").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


