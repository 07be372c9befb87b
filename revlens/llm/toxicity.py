"""Score texts for toxicity by compression distance.

Two zstandard dictionaries are trained on labelled texts: one on the word
beginnings that toxic texts have more often than ordinary ones, one on those of
ordinary texts.  Each word of a text is a window.  It is compressed after the
same short lead-in with either dictionary, and the bytes that the toxic one
saves are its gain.  A logistic curve, fitted on labelled texts that the
dictionaries have not seen, turns a text's gains into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

WORD = re.compile(r"\w+")
LEAD_IN = b"0123456789abcdefghijklmnopqrstuv "  # stands in both dictionaries, so that each window compresses
START = b"\x01\x02\x03"  # stands before each word, so that a word's beginning weighs more than letters inside it
TAIL = b"0123456789ab"  # stands behind each window, since zstandard finds no match in the last eight bytes of its input
STEMS = range(4, 11)  # lengths of the word beginnings compared
CERTAIN = 5.0  # least standard deviations between a toxic stem's rates in toxic and in ordinary texts
ORDINARY_STEMS = 4000
LEVEL = 3  # of compression
GAINS = np.arange(2, 10)
KNOWN_WORDS = 1_000_000
TEXTS_AT_ONCE = 512


@dataclass(frozen=True)
class Model:
    toxic: bytes
    ordinary: bytes
    curve: tuple[float, ...]


def stems(text: str) -> set[str]:
    """Beginnings of a text's words and, with a space after them, the words themselves."""
    words = {x for x in WORD.findall(text.lower()) if len(x) >= STEMS.start}
    return {x[:k] for x in words for k in STEMS if k <= len(x)} | {f"{x} " for x in words}


def train_dictionaries(rows: Iterable[tuple[str, int]]) -> tuple[bytes, bytes]:
    """Contents of the toxic and of the ordinary dictionary from texts and labels.

    Of texts with the same three longest words only the first counts, so that
    the words of a much copied text do not pass for toxic ones.
    """
    counts, texts, seen = (Counter(), Counter()), [0, 0], set()
    for text, toxic in rows:
        longest = tuple(nlargest(3, set(WORD.findall(text.lower())), key=lambda x: (len(x), x)))
        if longest in seen:
            continue
        seen.add(longest)
        texts[toxic] += 1
        counts[toxic].update(stems(text))

    def apart(stem: str) -> float:
        ordinary, toxic = ((counts[i][stem] + 0.5) / (texts[i] + 1) for i in (0, 1))
        both = (counts[0][stem] + counts[1][stem] + 0.5) / (sum(texts) + 1)
        return (toxic - ordinary) / (both * (1 - both) * sum(1 / max(x, 1) for x in texts)) ** 0.5

    toxic = sorted((x for x, n in counts[1].items() if n >= 3 and apart(x) > CERTAIN), key=lambda x: (apart(x), x))
    common = sorted((x for x, _ in counts[0].most_common(2 * ORDINARY_STEMS) if apart(x) <= 1), key=lambda x: (counts[0][x], x))
    return tuple(b"".join(START + stem.encode() for stem in x) + LEAD_IN for x in (toxic, common[-ORDINARY_STEMS:]))


class Windows:
    """Gains of words under a pair of dictionaries; each distinct word is compressed once per worker."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        import zstandard

        self.compressors = []
        for content in (toxic, ordinary):
            plain = zstandard.ZstdCompressionParameters.from_level(  # tables no larger than a short window needs
                LEVEL, source_size=64, dict_size=len(content), write_content_size=0, write_dict_id=0,
                format=zstandard.FORMAT_ZSTD1_MAGICLESS)
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(compression_params=plain)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=plain))
        self.known: dict[str, int] = {}

    def gains(self, text: str) -> np.ndarray:
        words = [x for x in WORD.findall(text.lower()) if len(x) >= STEMS.start]  # shorter ones are in neither dictionary
        toxic, ordinary = self.compressors
        for word in set(words).difference(self.known):
            window = LEAD_IN + START + word.encode() + b" " + TAIL
            self.known[word] = len(ordinary.compress(window)) - len(toxic.compress(window))
        return np.fromiter(map(self.known.__getitem__, words), np.int16, len(words))

    def features(self, text: str | None) -> tuple[float, ...]:
        """One, then how many and which share of the words gain at least 2, 3, .. 7 bytes."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        gains = self.gains(text or "")
        counts = (gains[:, None] >= GAINS).sum(axis=0)
        return 1.0, *np.log1p(counts), *np.log1p(100.0 * counts / max(len(gains), 1))


@lru_cache(maxsize=2)
def windows(toxic: bytes, ordinary: bytes) -> Windows:
    return Windows(toxic, ordinary)


def fit_curve(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a light ridge that keeps separable data finite."""
    weights = np.zeros(features.shape[1])
    ridge = np.diag([1e-6, *[0.1] * (len(weights) - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - ridge @ weights
        weights = weights + np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge, slope)
    return tuple(map(float, weights))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, seed: int = 5) -> list[tuple[str, int, int]]:
    """About ``rows`` labelled texts at most, chosen by hash: (text, toxic, quarter)."""
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, rows / max(known.count(), 1))
    drawn = F.xxhash64("doc_id", F.lit(seed))
    chosen = known.withColumn("quarter", F.pmod(drawn, F.lit(4)).cast("int")).where(
        F.pmod(F.shiftright(drawn, 2), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return [tuple(x) for x in found.select("text", "toxic", "quarter").orderBy("quarter", "doc_id", F.xxhash64("text")).collect()]


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> Model:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    About ``sample_rows`` labelled texts are read, which bounds what reaches
    Spark's driver: three quarters train the dictionaries, one the curve.  Labels other
    than 0 and 1 and null ids and texts are left out; of contradicting labels
    the toxic one counts.  Without labelled texts every score is one half.
    """
    sample = labelled_sample(docs, labels, sample_rows)
    toxic, ordinary = train_dictionaries((text, label) for text, label, quarter in sample if quarter)
    seen = windows(toxic, ordinary)
    rest = [(seen.features(text), label) for text, label, quarter in sample if not quarter]
    if not rest:
        return Model(toxic, ordinary, (0.0,) * (1 + 2 * len(GAINS)))
    return Model(toxic, ordinary, fit_curve(np.array([x for x, _ in rest]), np.array([x for _, x in rest])))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that ``text`` is toxic; a column of that name is replaced.

    Empty and null texts get the score of a text without any toxic word.
    """
    docs = docs.drop("score")

    def add(batches):
        own = windows(model.toxic, model.ordinary)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            seen = [np.array([own.features(x) for x in texts.slice(i, TEXTS_AT_ONCE).to_pylist()]) @ model.curve
                    for i in range(0, len(texts), TEXTS_AT_ONCE)]
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(seen or [np.zeros(0)]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
