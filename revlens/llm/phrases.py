"""Mine the collocations of a corpus: phrases whose words stand together more often than chance allows.

Phrases are found shard by shard.  One that is frequent in the whole corpus is
frequent in at least one shard, measured by the shard's share of the words.
Each shard is therefore mined completely at that lowered support, the phrases
found are united, and a second pass counts all of them exactly everywhere.
This is done for pairs first; longer phrases then only need to be looked for
where all their pairs are frequent.

The more shards there are, the lower their support, down to a single occurrence.
Before the shards are mined, all phrases are therefore counted by a short hash:
where a hash's phrases together miss the support, none of them can reach it.

What one pass tells the next is a filter of fixed size.  It may let too much
through, never too little, so it changes the work but not the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import stored
from revlens.llm.wordhash import BASE, LETTERS, mixed, powers

LONGEST = 5  # words in a phrase
SHARD_WORDS = 1 << 21  # words mined together by default; bounds a task's memory
SLICE_BYTES = 1 << 21  # text hashed together
FILTER_SLOTS = 1 << 20  # of 64 bits each
SEGMENTS = 1 << 10  # parts in which filters are sent
NO_LANGUAGE = "und"

MARK = np.zeros(256, bool)
MARK[[*b".,;:!?", *range(10, 14)]] = True
LETTER = ~MARK
LETTER[[9, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words in order: hash (of language and word), number of the piece and of the language, and UTF-8 text."""

    ids: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    texts: pa.Array | None


def cut(texts: pa.Array, langs: np.ndarray, seeds: np.ndarray, with_text: bool) -> Words:
    """All words of some texts; a mark or a text's end ends a piece."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32), pa.array([], pa.string()))
    letter = LETTER[data]
    border = np.zeros(len(data) + 1, bool)
    border[ends] = True
    first = np.flatnonzero(letter & np.concatenate([[True], ~letter[:-1] | border[1:-1]]))
    last = np.flatnonzero(letter & np.concatenate([~letter[1:] | border[1:-1], [True]]))
    sums = np.cumsum(np.where(letter, LETTERS[data], np.uint64(0)) * powers(BASE, len(data)), dtype=np.uint64)
    hashes = (sums[last] - np.where(first > 0, sums[first - 1], np.uint64(0))) * powers(pow(BASE, -1, 1 << 64), len(data))[first]
    lang = langs[np.searchsorted(ends, first, "right") - 1]
    found = None
    if with_text:
        sizes = np.concatenate([[0], np.cumsum(last + 1 - first)])
        places = np.arange(sizes[-1]) + np.repeat(first - sizes[:-1], last + 1 - first)
        found = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(LOWER[data[places]]))
    return Words(mixed(hashes + seeds[lang]), np.cumsum(MARK[data] | border[:-1], dtype=np.int32)[first], lang, found)


def shards(batches: Iterator[pa.RecordBatch], size: int, with_text: bool = False) -> Iterator[tuple[Words, list[str]]]:
    """Join the (lang, text) rows of a task to shards of about ``size`` words, with the names of their languages."""
    names: dict[str, int] = {}
    seeds: list[int] = []
    parts: list[Words] = []

    def joined() -> tuple[Words, list[str]]:
        pieces = np.cumsum([0, *(x.piece[-1] for x in parts)]).astype(np.int32)
        shard = Words(np.concatenate([x.ids for x in parts]), np.concatenate([x.piece + p for x, p in zip(parts, pieces)]),
                      np.concatenate([x.lang for x in parts]), pa.concat_arrays([x.texts for x in parts]) if with_text else None)
        parts.clear()  # before the shard is worked on, so that its words are held once
        return shard, list(names)

    def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
            half = batch.num_rows // 2
            yield from slices(batch.slice(0, half))
            yield from slices(batch.slice(half))
        elif batch.num_rows:
            yield batch

    for batch in batches:
        for part in slices(batch):
            langs = part.column(0).to_pylist()
            for name in langs:
                if name not in names:
                    names[name] = len(names)
                    seeds.append(int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little"))
            words = cut(part.column(1), np.array([names[x] for x in langs], np.int32), np.array(seeds, np.uint64), with_text)
            if len(words.ids):
                parts.append(words)
            if sum(len(x.ids) for x in parts) >= size:
                yield joined()
    if parts:
        yield joined()


def each_shard(work: Callable[[Words, list[str]], Iterator], batches: Iterator[pa.RecordBatch], size: int, with_text: bool = False) -> Iterator:
    """What ``work`` yields for one shard after the other; nothing of a shard is held while the next one is gathered."""
    return chain.from_iterable(starmap(work, shards(batches, size, with_text)))


def passes(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bits[(keys >> np.uint64(6)) & np.uint64(FILTER_SLOTS - 1)] >> (keys & np.uint64(63))) & np.uint64(1) != 0


def filter_of(keys: DataFrame) -> np.ndarray:
    """A filter that lets all keys (``key``) pass; always 8 MB."""
    slot = F.shiftrightunsigned("key", 6).bitwiseAND(F.lit(FILTER_SLOTS - 1)).cast("int")
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    rows = keys.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_SLOTS, np.uint64)
    bits[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def phrase_keys(words: Words, below: np.ndarray, known: int, lengths: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the places where a phrase may begin, and the phrases' keys.

    A phrase lies within one piece, and all its parts of ``known`` words pass ``below``.
    The caller may send back which of the phrases can be part of longer ones.
    """
    keys, n = words.ids, len(words.ids)
    for length in range(1, lengths.stop):
        if length > 1:
            keys = mixed(keys[:-1] * np.uint64(BASE) + words.ids[length - 1:])
        if length == known:
            open_ = passes(keys, below) & (words.piece[:len(keys)] == words.piece[length - 1:])
        elif length > known:
            open_ = open_[:-1] & open_[1:] & (words.piece[:len(keys)] == words.piece[length - 1:])
        if length in lengths:
            places = np.flatnonzero(open_)
            frequent = yield length, places, keys[places]
            if frequent is not None:
                open_ = np.zeros(max(n - length + 1, 0), bool)
                open_[places[frequent]] = True


def word_counts(docs: DataFrame, shard_words: int) -> DataFrame:
    """How often each word stands in each language: key, lang, word, n; the row without a word holds the language's total."""
    def count(words, names):
        keys, first, n = np.unique(words.ids, return_index=True, return_counts=True)
        totals = np.bincount(words.lang, minlength=len(names))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([keys.view(np.int64), np.zeros(len(names), np.int64)])),
             pa.array([names[i] for i in words.lang[first]] + names),
             pa.concat_arrays([words.texts.take(pa.array(first)).cast(pa.string()), pa.nulls(len(names), pa.string())]),
             pa.array(np.concatenate([n, totals]))], ["key", "lang", "word", "n"])

    return docs.mapInArrow(lambda batches: each_shard(count, batches, shard_words, with_text=True), "key long, lang string, word string, n long").groupBy(
        "key", "lang", "word").agg(F.sum("n").alias("n"))


def crowded(docs: DataFrame, below: np.ndarray, known: int, lengths: range, support: int, shard_words: int) -> DataFrame:
    """Places in a filter whose phrases together stand ``support`` times in the corpus, as ``key``.

    Only there can a frequent phrase lie.  There are no more places than a filter has bits.
    """
    def count(words, _):
        for _, _, keys in phrase_keys(words, below, known, lengths):
            places, n = np.unique((keys & np.uint64(64 * FILTER_SLOTS - 1)).astype(np.int32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(n)], ["place", "n"])

    return (docs.mapInArrow(lambda batches: each_shard(count, batches, shard_words), "place int, n long")
            .groupBy("place").agg(F.sum("n").alias("n")).filter(F.col("n") >= support).select(F.col("place").cast("long").alias("key")))


def locally_frequent(docs: DataFrame, below: np.ndarray, known: int, lengths: range, crowds: np.ndarray, totals: dict[str, int],
                     support: int, shard_words: int) -> np.ndarray:
    """A filter that lets all phrases pass which pass ``crowds`` and reach the lowered support in some shard.

    A task sends its own filter in segments, so that a phrase found in all its shards is not sent for each of them.
    """
    def frequent_keys(words, names):
        own = np.bincount(words.lang, minlength=len(names))
        least = np.array([-(-support * int(own[i]) // totals[name]) for i, name in enumerate(names)])
        steps, frequent = phrase_keys(words, below, known, lengths), None
        while True:
            try:
                _, places, keys = steps.send(frequent)
            except StopIteration:
                break
            open_ = np.flatnonzero(passes(keys, crowds))
            found, first, back, n = np.unique(keys[open_], return_index=True, return_inverse=True, return_counts=True)
            enough = n >= least[words.lang[places[open_[first]]]]
            frequent = open_[enough[back]]
            yield found[enough]

    def mine(batches):
        bits = np.zeros(FILTER_SLOTS, np.uint64)
        for keys in each_shard(frequent_keys, batches, shard_words):
            np.bitwise_or.at(bits, (keys >> np.uint64(6)) & np.uint64(FILTER_SLOTS - 1), np.uint64(1) << (keys & np.uint64(63)))
        parts = bits.reshape(SEGMENTS, -1)
        some = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([parts[i].tobytes() for i in some], pa.binary())], ["segment", "bits"])

    def unite(group: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(x, np.uint64) for x in group.column("bits").to_pylist()])
        return pa.table({"segment": group.column("segment")[:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    schema, out = "segment int, bits binary", np.zeros((SEGMENTS, FILTER_SLOTS // SEGMENTS), np.uint64)
    rows = docs.mapInArrow(mine, schema).groupBy("segment").applyInArrow(unite, schema).toArrow()
    for segment, bits in zip(*(x.to_pylist() for x in rows.columns)):
        out[segment] = np.frombuffer(bits, np.uint64)
    return out.ravel()


def counted(docs: DataFrame, below: np.ndarray, known: int, lengths: range, wanted: np.ndarray, shard_words: int) -> DataFrame:
    """Exact number of occurrences of all phrases that pass ``wanted``: key, words (hashes), a."""
    def count(words, _):
        for length, places, keys in phrase_keys(words, below, known, lengths):
            keep = passes(keys, wanted)
            found, first, n = np.unique(keys[keep], return_index=True, return_counts=True)
            own = words.ids[places[keep][first][:, None] + np.arange(length)].view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * length), pa.array(own.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), lists, pa.array(n)], ["key", "words", "a"])

    return docs.mapInArrow(lambda batches: each_shard(count, batches, shard_words), "key long, words array<long>, a long").groupBy(
        "key", "words").agg(F.sum("a").alias("a"))


def collocations(docs: DataFrame, support: int = 100, top: int = 2000, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` collocations of each language in ``docs`` (lang, text; other columns are ignored).

    A-Z are lower-cased; pieces end at ``.,;:!?`` and line ends, words at spaces
    and tabs.  A phrase of 2 to 5 words counts if it stands at least ``support``
    times (``a``).  Cut in two parts that stand ``l`` and ``r`` times in ``n``
    words, it scores floor(1000 * a * n / (l * r)), at its lowest cut.  Phrases
    that always stand in the same longer one are left out.  Returns lang, rank,
    phrase, a, l, r, n, score; ties go to the higher ``a``, then to the smaller
    phrase.  A null language is ``und``, a null text is empty, repeated rows
    count each time, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").filter("text is not null")
    seen = stored(word_counts(texts, shard_words).filter((F.col("n") >= support) | F.col("word").isNull()), "phrase-words")
    totals = {row.lang: row.n for row in seen.filter("word is null").collect()}  # one row per language
    words = seen.filter("word is not null")
    below, known, found = filter_of(words), 1, []
    for lengths in (range(2, 3), range(3, LONGEST + 1)):
        crowds = filter_of(crowded(texts, below, known, lengths, support, shard_words))
        wanted = locally_frequent(texts, below, known, lengths, crowds, totals, support, shard_words)
        found.append(stored(counted(texts, below, known, lengths, wanted, shard_words).filter(F.col("a") >= support), "phrases"))
        below, known = filter_of(found[-1]), lengths.start
    phrases = found[0].unionByName(found[1]).select("words", "a")
    return ranked(phrases, words, seen.filter("word is null").select("lang", "n"), top)


def ranked(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score frequent phrases and keep each language's best; all their parts are among ``phrases`` and ``words``."""
    size = F.size("words")
    longer = phrases.filter(size > 2).select("a", F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"))
    covered = longer.groupBy("words").agg(F.max("a").alias("around"))
    alone = phrases.join(covered, "words", "left").filter(F.col("around").isNull() | (F.col("around") < F.col("a"))).drop("around")
    counts = phrases.unionByName(words.select(F.array("key").alias("words"), F.col("n").alias("a")))
    cuts = (alone.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, size - F.col("k")))
            .join(counts.select(F.col("words").alias("left"), F.col("a").alias("l")), "left")
            .join(counts.select(F.col("words").alias("right"), F.col("a").alias("r")), "right"))
    named = (alone.select("words", F.posexplode("words").alias("pos", "key")).join(words.select("key", "lang", "word"), "key")
             .groupBy("words").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("names"))
             .select("words", "lang", F.array_join("names.word", " ").alias("phrase")))
    # Products pass 64 bits: 16 digits a count (and 4 for the factor) stay within the 38 of a decimal.
    a, n, l, r = (F.col(x).cast("decimal(16,0)") for x in "anlr")
    score = F.call_function("div", a * n * F.lit(1000).cast("decimal(4,0)"), l * r)
    best = (cuts.join(named, "words").join(totals, "lang").withColumn("score", score)
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
