"""Link the tokens of two tokenizers that cover the same bytes of a text.

Every token covers some bytes, which makes one sparse token-by-byte matrix per
tokenizer.  Multiplying one by the other's transpose, row by row, links each
token to those that it overlaps.  Where tokens of both end together, the text
is cut into groups; multiplying the token-by-group matrices links all tokens of
a group.  How often two ids are linked in the whole corpus then tells which
link is the usual one.

Texts are worked on in blocks.  A block sends each pair of ids once to be
counted and gets the corpus-wide counts back, so the shuffles carry the pairs of
blocks, not those of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tokens import Encoder
from revlens.session import new_work_dir

SLICE_BYTES = 1 << 20  # text aligned together; bounds a task's memory
BLOCKS_IN_TASK = 8  # about; bounds what a task holds when the counts come back
BLOCK_LINKS = 1 << 20  # links after which a block ends
ROW_GROUP = 8 << 20  # bytes of blocks that are read together
PRODUCTS_AT_ONCE = 1 << 20  # pairs of tokens made together
B_IDS = 1 << 20  # more than any vocabulary holds; a pair of ids is a * B_IDS + b
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_shared"]


@dataclass(frozen=True)
class Rows:
    """A sparse matrix of ones in compressed rows: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)


def product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gustavson's row products: the rows, columns and values other than 0 of ``a`` times ``b``, in order.

    Row i is the sum of those rows of ``b`` that row i of ``a`` names.
    """
    sizes = b.sizes()[a.columns]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), a.sizes()), sizes)
    columns = b.columns[np.arange(sizes.sum()) + np.repeat(b.starts[a.columns] - np.cumsum(sizes) + sizes, sizes)]
    keys = rows << 32 | columns
    if np.any(keys[1:] < keys[:-1]):
        keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.diff(np.append(first, len(keys)))


def transposed(sizes: np.ndarray) -> Rows:
    """Of tokens that cover ``sizes`` bytes one after the other: the byte-by-token matrix."""
    return Rows(np.arange(sizes.sum() + 1), np.repeat(np.arange(len(sizes)), sizes))


@dataclass(frozen=True)
class Alignment:
    """Links (places of tokens in ``a`` and in ``b``), each token's group, and how many tokens of ``b`` share the group
    of each token of ``a``, for texts put end to end."""

    links: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]
    group_ends: np.ndarray
    shared: np.ndarray


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Align two series of tokens over the same bytes, given the bytes that each token covers."""
    starts = np.concatenate([[0], np.cumsum(a_sizes)])
    own, other, _ = product(Rows(starts, np.arange(starts[-1])), transposed(b_sizes))
    ends = starts[1:], np.cumsum(b_sizes)
    common = np.intersect1d(*ends, assume_unique=True)
    groups = tuple(np.searchsorted(common, x) for x in ends)
    shared = np.zeros(len(a_sizes), np.int64)
    for rows, _ in group_links(*groups, len(common)):
        shared += np.bincount(rows, minlength=len(shared))
    return Alignment((own, other), groups, common, shared)


def group_links(a_groups: np.ndarray, b_groups: np.ndarray, n_groups: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of tokens in one group: the token-by-group matrix of ``a`` times the group-by-token matrix of ``b``.

    The pairs of a group grow with its square, so the product is made some rows at a time.
    """
    left, right = group_matrix(a_groups, n_groups)[0], group_matrix(b_groups, n_groups)[1]
    made = np.concatenate([[0], np.cumsum(right.sizes()[a_groups])])
    start = 0
    while start < len(a_groups):
        end = max(start + 1, int(np.searchsorted(made, made[start] + PRODUCTS_AT_ONCE, "right")) - 1)
        rows, columns, _ = product(Rows(left.starts[start:end + 1] - start, left.columns[start:end]), right)
        yield rows + start, columns
        start = end


def group_matrix(groups: np.ndarray, n_groups: int) -> tuple[Rows, Rows]:
    """The token-by-group matrix of ordered tokens, and its transpose."""
    return (Rows(np.arange(len(groups) + 1), groups),
            Rows(np.searchsorted(groups, np.arange(n_groups + 1)), np.arange(len(groups))))


class Pair:
    """Both tokenizers of a worker process, with the bytes of every id."""

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece

        self.a = Encoder(a_path)
        self.a.tokenizer.encode_special_tokens = True  # their strings are plain text here
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        # The printable letters that byte-level vocabularies write bytes as: themselves, or from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [x for x in range(256) if x not in plain]
        byte_of = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(rest)}
        size = self.a.tokenizer.get_vocab_size()
        names = [self.a.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.a_bytes = [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode() for name in names]
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size())]
        self.sizes = [np.array([len(x) for x in own]) for own in (self.a_bytes, self.b_bytes)]
        self.offset = 3 * size  # names of b's ids follow those of a's, each with the three marks that can follow it
        self.names = [f"{i}{mark}".encode() for own in (self.a_bytes, self.b_bytes) for mark in ",|;" for i in range(len(own))]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by either tokenizer; none where they do not give back a space and the text."""
        spaced = [f" {text}" if text else "" for text in texts]
        a = [np.frombuffer(x, self.a.dtype).astype(np.int64) for x in self.a.encode(spaced)]
        b = self.b.encode([text or "" for text in texts], num_threads=1)
        none = np.zeros(0, np.int64)
        for i, text in enumerate(spaced):
            whole = text.encode()
            # Byte-level ids stand for the very bytes of the text, so their sizes tell whether any are missing.
            if whole and self.sizes[0][a[i]].sum() == len(whole) and b"".join(map(self.b_bytes.__getitem__, b[i])) == whole:
                b[i] = np.array(b[i], np.int64)
            else:
                a[i] = b[i] = none
        return a, b

    def written(self, a: np.ndarray, b: np.ndarray, found: Alignment) -> np.ndarray:
        """Both series of ids by group, a's before b's, as places in ``names``."""
        out = np.zeros(len(a) + len(b), np.int64)
        (a_group, b_group), sizes = found.groups, [len(self.a_bytes), len(self.b_bytes)]
        for ids, own, other, side, mark, base, size in ((a, a_group, b_group, "left", 1, 0, sizes[0]), (b, b_group, a_group, "right", 2, self.offset, sizes[1])):
            last = np.append(own[1:] != own[:-1], True)
            out[np.arange(len(ids)) + np.searchsorted(other, own, side)] = base + np.where(last, mark, 0) * size + ids
        return out


@lru_cache(maxsize=2)
def pair(a_path: str, b_path: str) -> Pair:
    return Pair(a_path, b_path)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        half = batch.num_rows // 2
        yield from slices(batch.slice(0, half))
        yield from slices(batch.slice(half))
    elif batch.num_rows:
        yield batch


def per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between the given ends."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


def align_texts(tokenizers: Pair, texts: list[str | None]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray]:
    """Per text the counts and the hash of its groups, and the id pairs of all links, text by text."""
    a, b = tokenizers.encode(texts)
    ends = [np.cumsum([len(x) for x in own]) for own in (a, b)]
    a, b = np.concatenate(a), np.concatenate(b)
    found = align(tokenizers.sizes[0][a], tokenizers.sizes[1][b])
    bytes_before = np.concatenate([[0], np.cumsum(tokenizers.sizes[0][a])])[ends[0]]
    group_ends = np.searchsorted(found.group_ends, bytes_before, "right")
    counts = {"n_a": np.diff(ends[0], prepend=0), "n_b": np.diff(ends[1], prepend=0), "n_groups": np.diff(group_ends, prepend=0),
              "n_links": np.diff(np.searchsorted(found.links[0], ends[0]), prepend=0), "n_shared": per_text(found.shared, ends[0])}
    names, place = tokenizers.written(a, b, found).tolist(), tokenizers.names.__getitem__
    borders = [0, *(ends[0] + ends[1]).tolist()]
    hashes = [sha256(b"".join(map(place, names[start:end]))[:-1]).hexdigest() if end > start else "" for start, end in zip(borders, borders[1:])]
    return counts, hashes, a[found.links[0]] * B_IDS + b[found.links[1]]


def aligned_blocks(docs: DataFrame, a_path: str, b_path: str, block_links: int) -> DataFrame:
    """One row per block of documents: their counts and hashes, the distinct id pairs with the documents that hold
    them, and each link's place among these pairs (binary, 32 bits each)."""
    def to_blocks(batches):
        tokenizers, part, number = pair(a_path, b_path), TaskContext.get().partitionId(), 0
        ids, counts, hashes, links = [], [], [], []

        def block() -> pa.RecordBatch:
            joined = np.concatenate(links)
            sizes = np.concatenate([x["n_links"] for x in counts])
            pairs, place = np.unique(joined, return_inverse=True)
            once = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(pairs) + place) % max(len(pairs), 1)
            lists = {"doc_id": pa.array([[x for own in ids for x in own]], pa.list_(pa.int64())),
                     **{name: pa.array([np.concatenate([x[name] for x in counts])], pa.list_(pa.int64())) for name in COUNTS},
                     "groups_sha256": pa.array([hashes], pa.list_(pa.string())), "pairs": pa.array([pairs], pa.list_(pa.int64())),
                     "n_docs": pa.array([np.bincount(once, minlength=len(pairs))], pa.list_(pa.int64())),
                     "links": pa.array([place.astype("<i4").tobytes()], pa.binary())}
            return pa.RecordBatch.from_arrays([pa.array([part << 32 | number], pa.int64()), *lists.values()], ["block", *lists])

        for batch in batches:
            for piece in slices(batch):
                found, named, pairs = align_texts(tokenizers, piece.column(1).to_pylist())
                ids.append(piece.column(0).to_pylist())
                counts.append(found)
                hashes += named
                links.append(pairs)
                if sum(map(len, links)) >= block_links:
                    yield block()
                    number += 1
                    ids, counts, hashes, links = [], [], [], []
        if ids:
            yield block()

    lists = ", ".join(f"{name} array<long>" for name in ["doc_id", *COUNTS])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        to_blocks, f"block long, {lists}, groups_sha256 array<string>, pairs array<long>, n_docs array<long>, links binary")


def align_corpus(docs: DataFrame, a_path: str, b_path: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Align the tokens of each document (doc_id, text) by a byte-level and a piece vocabulary file.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links that
    are the corpus-wide most common one of their a id, ties included), count_sum
    (over links: in how many documents their ids are linked), groups_sha256 (of
    the ids as ``a1,a2|b1;a3|b2,b3``) and n_shared (pairs of tokens in one group).  The
    first tokenizer reads a space before the text, as the second adds one.
    Texts that are null or empty, or that a tokenizer does not give back byte by
    byte, have no tokens: zeros and an empty hash.  Repeated rows and null ids
    count like any other row.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "alignment")
    found = aligned_blocks(docs, a_path, b_path, block_links)
    found.write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP).parquet(folder)
    blocks = spark.read.schema(found.schema).parquet(folder)

    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "n_docs")).alias("x")).select("block", "x.pairs", "x.n_docs")
    counts = held.groupBy("pairs").agg(F.sum("n_docs").alias("count")).withColumn("a", F.floor(F.col("pairs") / B_IDS))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))  # no more rows than the vocabulary has ids
    known = counts.join(F.broadcast(most), "a").select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    # The tasks grow in number with the blocks, not in size: each holds its blocks' pairs as lists.
    tasks = -(-blocks.count() // BLOCKS_IN_TASK) or 1
    back = (held.select("block", "pairs").join(known, "pairs").repartition(tasks, "block").groupBy("block")
            .agg(F.sort_array(F.collect_list(F.struct("pairs", "count", "best"))).alias("known")))
    wide = blocks.drop("pairs", "n_docs").repartition(tasks, "block").join(back.select("block", F.col("known.count").alias("count"), F.col("known.best").alias("best")), "block", "left")

    def to_documents(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name).slice(i, 1) for name in batch.schema.names}
                own = {name: row[name].flatten() for name in ["doc_id", *COUNTS, "groups_sha256"]}
                ends = np.cumsum(own["n_links"].to_numpy())
                place = np.frombuffer(row["links"][0].as_buffer(), "<i4")
                count, best = (row[x].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in ("count", "best"))
                sums = {"n_best": per_text(best[place], ends), "count_sum": per_text(count[place], ends)}
                yield pa.RecordBatch.from_arrays(
                    [own[x] if x in own else pa.array(sums[x]) for x in RESULT], list(RESULT))

    return wide.mapInArrow(to_documents, ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'long'}" for name in RESULT))


RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared"]
