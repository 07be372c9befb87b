"""Store token ids as patched frame-of-reference blocks.

A document's ids are cut into blocks.  A block keeps its smallest id, the other
ids as differences from it in a bit width that fits most of them, and an
exception list with the differences that need more bits.  The byte offset of
every block start is indexed, so a reader can open a long document anywhere.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import offsets
from revlens.llm.packing import encode_partitions, text_slices
from revlens.llm.tokens import encoder
from revlens.session import new_work_dir

BLOCK = 1024  # ids in a block
FITS = 0.95  # share of a block's ids that its bit width must hold
HEADER = struct.Struct("<IHHB")  # smallest id, ids, exceptions, bit width


def pack_block(ids: np.ndarray) -> bytes:
    """One block: header, packed low bits, exception places (2 bytes each) and values (4 bytes each)."""
    least = int(ids.min())
    gaps = (ids - least).astype(">u4")
    width = int(np.partition(gaps, int(FITS * (len(gaps) - 1)))[int(FITS * (len(gaps) - 1))]).bit_length()
    odd = np.flatnonzero(gaps >> width)
    low = np.unpackbits(gaps.view(np.uint8)).reshape(-1, 32)[:, 32 - width:]
    return (HEADER.pack(least, len(ids), len(odd), width) + np.packbits(low).tobytes()
            + odd.astype("<u2").tobytes() + gaps[odd].astype("<u4").tobytes())


def unpack_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    least, count, exceptions, width = HEADER.unpack_from(data, at)
    at += HEADER.size
    size = (count * width + 7) // 8
    bits = np.zeros((count, 32), np.uint8)
    bits[:, 32 - width:] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width).reshape(count, width)
    gaps = np.packbits(bits).view(">u4").astype(np.uint32)
    places = np.frombuffer(data, "<u2", exceptions, at + size)
    gaps[places] = np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions)
    return gaps + np.uint32(least)


def pack_ids(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """All blocks of a document and the byte offset at which each starts."""
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    return b"".join(blocks), starts.tolist()


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str) -> None:
    """Tokenise ``docs`` (doc_id, text) and write block files in ascending order of doc_id.

    File ``part`` holds (doc_id, part, start, n_tokens, blocks, block_starts);
    ``start`` counts the ids before the document in its part, and parts follow
    one another.  Null ids come first; documents with the same id are ordered by
    their text's hash.  A null text counts as empty and holds the end id alone.
    """
    wide = encoder(vocabulary).dtype

    def to_blocks(batches):
        for batch in text_slices(batches):
            packed = [pack_ids(np.frombuffer(x, wide).astype(np.int64)) for x in batch.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([x for x, _ in packed], pa.binary()),
                 pa.array([x for _, x in packed], pa.list_(pa.int32()))],
                ["doc_id", "part", "start", "n_tokens", "blocks", "block_starts"])

    # The last key parts identical rows, so that they too can be dealt to several tasks.
    order = ["doc_id", "__text", "__row"]
    ranged = (docs.select("doc_id", "text", F.xxhash64("text").alias("__text"),
                          F.monotonically_increasing_id().alias("__row"))
              .repartitionByRange(*order).sortWithinPartitions(*order))
    encode_partitions(ranged, vocabulary, end_id).mapInArrow(
        to_blocks, "doc_id long, part int, start long, n_tokens long, blocks binary, block_starts array<int>"
    ).write.option("compression", "none").parquet(folder)


def read_token_files(spark, folder: str) -> DataFrame:
    """Read block files back: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    def decode(batches):
        for batch in text_slices(batches):
            ids = [b"".join(unpack_block(data, at).astype("<u4").tobytes() for at in starts)
                   for data, starts in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())],
                                             ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.parquet(folder)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    return (files.join(F.broadcast(offsets(totals, [], "part", "total", "before")), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "blocks", "block_starts")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


def round_trip(docs: DataFrame, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Write block files of ``docs`` below the shared checkpoint folder and read them back."""
    folder = new_work_dir(docs.sparkSession, "token-blocks")
    write_token_files(docs, vocabulary, end_id, folder)
    return read_token_files(docs.sparkSession, folder)
