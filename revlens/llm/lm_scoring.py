"""Score documents by cross-entropy difference between two n-gram models.

A target model learns from chosen documents, a background model from all.  Both
are word-pair models over one vocabulary with the same smoothing, so that their
losses on a text differ only by what they have read.  The lower the difference,
the more a text is like the target.

The counts of words and of pairs are exact and stay in tables, which grow with
the input.  Words are told apart by 64-bit hashes.

Nearly every pair of a corpus is rare, so a row for each pair of each text would
take many times the room of the texts.  Texts are therefore gathered in groups.
A group sends each of its distinct words and pairs once, as sorted hashes in one
piece for each range of hashes, and gets their counts back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import stored
from revlens.llm.wordhash import MIXER, mixed, word_hashes

TEXTS_AT_ONCE = 512
GROUP_WORDS = 1 << 20  # words from which a group of texts is closed; bounds a task's memory
KNOWN = 2  # occurrences from which a word is in the vocabulary; all others count as one unknown word
UNKNOWN = 0
SMOOTHING = 4.0  # occurrences that the single-word model is worth after each word
MODELS = ("target", "background")
COUNTS = (*MODELS, *(f"{x}_next" for x in MODELS))
PIECE = "range int, group long, hashes binary, counts binary"
TURNS = 2  # in which pairs are looked up, each for its share of the ranges; fewer of them then lie on disk at once


@dataclass(frozen=True)
class Models:
    """Both models' counts: of each word and of what follows it (word, target, background, target_next,
    background_next), and of each pair, by its hash (pair, target, background)."""

    words: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class Texts:
    """Texts gathered in groups, to be read more than once."""

    groups: DataFrame
    bits: int  # hashes are dealt out by so many leading bits, which makes about as many ranges as there are groups


def packed(x: np.ndarray) -> bytes:
    """Numbers compressed, after their length in bytes: all first bytes before all second ones, as leading zeros take no room then."""
    data = np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T).view(kind).ravel()


def gathered(docs: DataFrame) -> Texts:
    """Gather ``docs`` (doc_id, text, target; the first and last may be missing) for ``train`` and ``score``.

    A group holds doc_id, target and n_words of each text, the distinct words of all and each word's place there.
    """
    def joined(parts):
        ids, target, words, sizes = zip(*parts)
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        row = [pa.concat_arrays(ids), pa.concat_arrays(target), pa.array(np.concatenate(sizes))]
        return pa.RecordBatch.from_arrays(
            [*(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in row),
             *(pa.array([packed(x)], pa.binary()) for x in (distinct, place.astype(np.int32)))], ["doc_id", "target", "n_words", "words", "places"])

    def gather(batches):
        parts = []
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, target, texts = batch.slice(start, TEXTS_AT_ONCE).columns
                words, at = word_hashes(texts)
                parts.append((ids, target, words, np.diff(at)))
                if sum(len(x[2]) for x in parts) >= GROUP_WORDS:
                    yield joined(parts)
                    parts = []
        if parts:
            yield joined(parts)

    ids, target = (F.col(x) if x in docs.columns else F.lit(None) for x in ("doc_id", "target"))
    docs = docs.select(ids.cast("long").alias("doc_id"), F.coalesce(target, F.lit(False)).alias("target"), "text")
    rows = docs.mapInArrow(gather, "doc_id array<long>, target array<boolean>, n_words array<long>, words binary, places binary")
    groups = stored(rows.withColumn("group", F.monotonically_increasing_id()), "text-groups")
    return Texts(groups, max(4, groups.count().bit_length()))


def pieces(group: int | None, hashes: np.ndarray, counts: np.ndarray | None, bits: int) -> pa.RecordBatch:
    """Sorted hashes, with a row of ``counts`` for each, cut into ranges."""
    ranges, first = np.unique(hashes >> np.uint64(64 - bits), return_index=True)
    cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(hashes)]))
    return pa.RecordBatch.from_arrays(
        [pa.array(ranges.astype(np.int32)), pa.array([group] * len(cuts), pa.int64()),
         pa.array([packed(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
         pa.array([None if counts is None else packed(counts[a:b].ravel()) for a, b in cuts], pa.binary())], ["range", "group", "hashes", "counts"])


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def hashes_of(piece: bytes) -> np.ndarray:
    return np.cumsum(unpacked(piece, np.uint64), dtype=np.uint64)


def summed(parts: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The total counts of each hash in some pieces, as one row with a column for each of ``names``."""
    def add(group: pa.Table) -> pa.Table:
        hashes = np.concatenate([hashes_of(x.as_py()) for x in group.column("hashes")])
        counts = np.concatenate([unpacked(x.as_py(), np.int64) for x in group.column("counts")]).reshape(-1, len(names))
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        counts = np.add.reduceat(counts[order], first, axis=0)
        return pa.table([pa.array(hashes[first].view(np.int64)), *map(pa.array, counts.T.copy())], ["hash", *names])

    return parts.groupBy("range").applyInArrow(add, ", ".join(f"{x} long" for x in ("hash", *names)))


def looked_up(asked: DataFrame, table: DataFrame, bits: int) -> DataFrame:
    """The counts that ``table`` (hash, then counts) holds for the hashes in some pieces: group, range, found.

    Hashes that the table does not hold have counts of -1.
    """
    width = len(table.columns) - 1

    def hold(batches):
        for batch in batches:
            hashes = batch.column(0).to_numpy().view(np.uint64)
            order = np.argsort(hashes)
            yield pieces(None, hashes[order], np.stack([x.to_numpy() for x in batch.columns[1:]], axis=1)[order], bits)

    def answer(rows: pa.Table) -> pa.Table:
        asked, held = rows.filter(rows.column("group").is_valid()), rows.filter(rows.column("group").is_null())
        hashes = np.concatenate([np.zeros(0, np.uint64), *(hashes_of(x.as_py()) for x in held.column("hashes"))])
        counts = counts_in(held.column("counts").to_pylist(), width)
        order = np.argsort(hashes, kind="stable")
        hashes, counts = np.append(hashes[order], np.uint64(0)), np.concatenate([counts[order], np.full((1, width), -1)])
        found = []
        for piece in asked.column("hashes"):
            wanted = hashes_of(piece.as_py())
            place = np.searchsorted(hashes[:-1], wanted)
            found.append(packed(counts[np.where(hashes[place] == wanted, place, -1)].ravel()))
        return pa.table([asked.column("group"), asked.column("range"), pa.array(found, pa.binary())], ["group", "range", "found"])

    return asked.unionAll(table.mapInArrow(hold, PIECE)).groupBy("range").applyInArrow(answer, "group long, range int, found binary")


def by_group(found: DataFrame, name: str) -> DataFrame:
    """All that was found for each group, in order of ranges, as ``name``."""
    return found.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("range", "found"))).getField("found").alias(name))


def ask_words(texts: Texts, words: DataFrame) -> DataFrame:
    """The groups with what ``words`` holds on the distinct words of each, as ``known``."""
    def ask(batches):
        for row in each_row(batches):
            yield pieces(row["group"], unpacked(row["words"], np.uint64), None, bits)

    bits = texts.bits
    asked = texts.groups.select("group", "words").mapInArrow(ask, PIECE)
    found = looked_up(asked, words.where(F.col("word") != UNKNOWN).withColumnRenamed("word", "hash"), bits)
    return texts.groups.join(stored(by_group(found, "known"), "known-words"), "group", "left")


def counts_in(found: list[bytes] | None, width: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(unpacked(x, np.int64) for x in found or [])]).reshape(-1, width)


def starts(sizes: np.ndarray) -> np.ndarray:
    """Where the texts that have words begin."""
    return (np.cumsum(sizes) - sizes)[sizes > 0]


def pair_hashes(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all words of a group: a hash of each with the word before it; and both words' places in ``known``, or -1.

    The first word of a text follows the unknown word.
    """
    known = counts_in(row["known"], len(COUNTS))[:, 0] >= 0
    place = unpacked(row["places"], np.int32)
    place = np.where(known[place], place, -1)
    before = np.concatenate([[-1], place[:-1]])[:len(place)]
    before[starts(np.array(row["n_words"], np.int64))] = -1
    names = np.append(unpacked(row["words"], np.uint64), np.uint64(UNKNOWN))
    return mixed(names[before] * MIXER + names[place]), before, place


def train(docs: DataFrame | Texts) -> Models:
    """Learn both models from ``docs`` (text, target boolean); null texts and flags count as empty and false."""
    texts = docs if isinstance(docs, Texts) else gathered(docs.select("text", "target"))
    bits = texts.bits

    def rows(batches):
        for row in each_row(batches):
            sizes = np.array(row["n_words"], np.int64)
            yield row, sizes, np.repeat(np.array(row["target"], bool), sizes)

    def count_words(batches):
        for row, sizes, target in rows(batches):
            words, place = unpacked(row["words"], np.uint64), unpacked(row["places"], np.int32)
            first = np.zeros(len(place), bool)
            first[starts(sizes)] = True
            followed = ~np.append(first[1:], True)
            counts = [np.bincount(place[x], minlength=len(words)) for x in (target, slice(None), target & followed, followed)]
            yield pieces(row["group"], words, np.stack(counts, axis=1), bits)
            yield pieces(row["group"], np.array([UNKNOWN], np.uint64), np.array([[0, 0, (first & target).sum(), first.sum()]]), bits)

    def count_pairs(batches):
        for row, _, target in rows(batches):
            pairs, place = np.unique(pair_hashes(row)[0], return_inverse=True)
            counts = [np.bincount(place[x], minlength=len(pairs)) for x in (target, slice(None))]
            yield pieces(row["group"], pairs, np.stack(counts, axis=1), bits)

    name = F.when(F.col("background") >= KNOWN, F.col("hash")).otherwise(UNKNOWN).cast("long").alias("word")
    words = stored(summed(texts.groups.mapInArrow(count_words, PIECE), COUNTS).groupBy(name).agg(*(F.sum(x).alias(x) for x in COUNTS)), "word-counts")
    pairs = summed(ask_words(texts, words).mapInArrow(count_pairs, PIECE), MODELS)
    return Models(words, stored(pairs.withColumnRenamed("hash", "pair"), "pair-counts"))


def score(docs: DataFrame | Texts, models: Models) -> DataFrame:
    """Per document (doc_id, text): n_words, target_loss and background_loss per word, and their difference ``score``.

    Texts without words have losses and a score of 0.  Each row is scored for itself.
    """
    size, *totals = models.words.agg(F.count("*"), *(F.coalesce(F.sum(x), F.lit(0)) for x in MODELS)).first()
    unknown = [list(x)[1:] for x in models.words.where(F.col("word") == UNKNOWN).collect()] or [[0] * len(COUNTS)]  # one row at most
    texts = docs if isinstance(docs, Texts) else gathered(docs.select("doc_id", "text"))
    bits, groups = texts.bits, ask_words(texts, models.words)

    def ask_pairs(turn):
        def ask(batches):
            for row in each_row(batches):
                pairs = pair_hashes(row)[0]
                yield pieces(row["group"], np.unique(pairs[(pairs >> np.uint64(64 - bits)) % np.uint64(TURNS) == turn]), None, bits)

        held = models.pairs.withColumnRenamed("pair", "hash").where(F.shiftrightunsigned("hash", 64 - bits) % TURNS == turn)
        return stored(looked_up(groups.mapInArrow(ask, PIECE), held, bits), "known-pairs")

    def losses(batches):
        for row in each_row(batches):
            hashes, before, place = pair_hashes(row)
            pairs = np.maximum(counts_in(row["pairs"], len(MODELS)), 0)[np.unique(hashes, return_inverse=True)[1]]
            words = np.concatenate([counts_in(row["known"], len(COUNTS)), unknown])
            sizes = np.array(row["n_words"], np.int64)
            text = np.repeat(np.arange(len(sizes)), sizes)
            means = []
            for i, total in enumerate(totals):
                alone = (words[place, i] + 1.0) / (total + max(size, 1))
                loss = -np.log((pairs[:, i] + SMOOTHING * alone) / (words[before, i + len(MODELS)] + SMOOTHING))
                means.append(np.bincount(text, loss, len(sizes)) / np.maximum(sizes, 1))
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_id"], pa.int64()), *map(pa.array, (sizes, *means, means[0] - means[1]))],
                                             ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    found = by_group(reduce(DataFrame.unionAll, map(ask_pairs, range(TURNS))), "pairs")
    return groups.join(found, "group", "left").mapInArrow(losses, "doc_id long, n_words long, target_loss double, background_loss double, score double")
