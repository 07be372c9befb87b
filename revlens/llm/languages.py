"""Tell the language of texts with character models, one per language.

Each model is an interpolated Kneser-Ney model of the letters of words: a
letter's probability mixes what followed the last four letters, the last
three, and so on.  All models lie side by side in one sorted array of n-gram
hashes per order, so one search serves every language.  A text belongs to the
language whose model needs the least information per letter.  How sure that
is, and which texts are too unlike all known languages, is calibrated on
labelled texts that the models have not seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.toxicity import fit_curve
from revlens.llm.wordhash import BASE, mixed

ORDER = 5  # letters in an n-gram
DISCOUNT = 0.75
NO_LANGUAGE = "und"
WORD = re.compile(r"[^\W\d_]+")
KNOWN_WORDS = 500_000
TEXTS_AT_ONCE = 512
KEPT = 0.995  # share of known-language texts that the rejection limit lets pass


@dataclass(frozen=True)
class Model:
    """``grams[n]``: sorted hashes and, per language, the n-gram's own share of its probability.
    ``backoff[n]``: sorted hashes of contexts and, per language, the weight of the next shorter context.
    """

    languages: tuple[str, ...]
    grams: tuple[tuple[np.ndarray, np.ndarray], ...]
    backoff: tuple[tuple[np.ndarray, np.ndarray], ...]
    letters: int
    curve: tuple[float, ...] = (0.0, 0.0)
    limits: tuple[float, ...] = ()


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words with spaces around them, the places to predict, and the word of each."""
    pad = " " * (ORDER - 1)
    text = "".join(f"{pad}{word} " for word in words) if words else ""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(sizes + ORDER - 1) - sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    return codes, np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes), owner


def gram_hashes(codes: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` letters up to and including each end."""
    out = np.zeros(len(ends), np.uint64)
    for back in range(n - 1, -1, -1):
        out = mixed(out * np.uint64(BASE) + codes[ends - back])
    return out


def look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    hashes, values = table
    if not len(hashes):
        return np.full((len(keys), values.shape[1]), missing)
    at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return np.where((hashes[at] == keys)[:, None], values[at], missing)


def side_by_side(tables: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """Join one table per language to a single sorted one with a column per language."""
    hashes = np.unique(np.concatenate([keys for keys, _ in tables]))
    values = np.full((len(hashes), len(tables)), missing)
    for i, (keys, own) in enumerate(tables):
        values[np.searchsorted(hashes, keys), i] = own
    return hashes, values


def build(counts: dict[str, dict[str, int]]) -> Model:
    """Models of all languages from how often each of their words occurs."""
    grams, backoff, letters = [[] for _ in range(ORDER + 1)], [[] for _ in range(ORDER + 1)], set(" ")
    for words in counts.values():
        letters.update(*words)
        codes, ends, owner = letter_codes(list(words))
        weight = np.array(list(words.values()), np.float64)[owner]
        for n in range(ORDER, 0, -1):
            keys, contexts = gram_hashes(codes, ends, n), gram_hashes(codes, ends - 1, n - 1)
            if n == ORDER:
                found, first, back = np.unique(keys, return_index=True, return_inverse=True)
                seen = np.bincount(back, weight)
            else:  # shorter n-grams count by the number of letters seen before them
                _, once = np.unique(gram_hashes(codes, ends, n + 1), return_index=True)
                found, first, seen = np.unique(keys[once], return_index=True, return_counts=True)
                first = once[first]
            around, group = np.unique(contexts[first], return_inverse=True)
            total = np.bincount(group, seen)
            grams[n].append((found, np.maximum(seen - DISCOUNT, 0) / total[group]))
            backoff[n].append((around, DISCOUNT * np.bincount(group) / total))
    return Model(tuple(counts), tuple(side_by_side(x, 0.0) for x in grams[1:]), tuple(side_by_side(x, 1.0) for x in backoff[1:]),
                 len(letters) + 1)


def word_losses(words: list[str], model: Model) -> np.ndarray:
    """Per word and language: the negative log probability of its letters and its end."""
    codes, ends, owner = letter_codes(words)
    p = np.full((len(ends), len(model.languages)), 1.0 / model.letters)
    for n in range(1, ORDER + 1):
        p = look_up(model.grams[n - 1], gram_hashes(codes, ends, n), 0.0) + p * look_up(model.backoff[n - 1], gram_hashes(codes, ends - 1, n - 1), 1.0)
    first = np.flatnonzero(np.diff(owner, prepend=-1))  # every word has an end to predict, so none is without a place
    return -np.add.reduceat(np.log(p), first)


class Reader:
    """Losses of whole texts; each distinct word is looked up once per worker."""

    def __init__(self, model: Model):
        self.model = model
        self.places: dict[str, int] = {}
        self.losses = np.zeros((0, len(model.languages) + 1))

    def read(self, texts: list[str | None]) -> np.ndarray:
        """Per text: its letters (and word ends), then its loss per letter in each language."""
        if len(self.places) > KNOWN_WORDS:
            self.__init__(self.model)
        found = [WORD.findall((text or "").lower()) for text in texts]
        new = list(set().union(*found).difference(self.places))
        if new:
            plain = ["".join(filter(str.isalpha, word)) for word in new]  # numbers such as one half are no letters
            sizes = np.array([len(word) + 1 if word else 0 for word in plain])
            losses = np.concatenate([sizes[:, None], word_losses(plain, self.model) * (sizes > 0)[:, None]], axis=1)
            self.places.update(zip(new, range(len(self.losses), len(self.losses) + len(new))))
            self.losses = np.concatenate([self.losses, losses])
        sums = np.array([self.losses[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))].sum(axis=0) for words in found])
        return np.concatenate([sums[:, :1], sums[:, 1:] / np.maximum(sums[:, :1], 1)], axis=1)


def judged(read: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best language of each text, its loss, and how much the next best one loses in all."""
    order = np.sort(read[:, 1:], axis=1)
    lead = order[:, 1] - order[:, 0] if order.shape[1] > 1 else np.ones(len(read))
    return read[:, 1:].argmin(axis=1), order[:, 0], np.log1p(lead * read[:, 0])


def train(docs: DataFrame, rows_per_language: int = 4000, seed: int = 3) -> Model:
    """Learn from ``docs`` (doc_id, lang, text); rows without a language or a text are left out.

    About ``rows_per_language`` texts of each language are read, chosen by hash,
    which bounds what reaches Spark's driver: three quarters give the words that the
    models count, the rest calibrates.  Without any labelled text there is no
    language to tell, and every text gets ``und``.
    """
    known = docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return Model((), (), (), 1)
    shares = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, int(min(1.0, rows_per_language / n) * (1 << 30)))])
    drawn = F.xxhash64("doc_id", F.lit(seed))
    sample = known.filter(F.pmod(F.shiftright(drawn, 2), F.lit(1 << 30)) < F.element_at(shares, F.col("lang")))
    quarter = F.pmod(drawn, F.lit(4))

    def words(batches):
        for batch in batches:
            for lang, text in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                own = WORD.findall(text.lower())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(own, pa.string())], ["lang", "word"])

    counts: dict[str, dict[str, int]] = {lang: {} for lang in sorted(sizes)}
    seen = sample.filter(quarter > 0).select("lang", "text").mapInArrow(words, "lang string, word string").groupBy("lang", "word").count()
    for batch in seen.toArrow().to_batches(max_chunksize=TEXTS_AT_ONCE):  # a row object for each word would take many times the memory
        for lang, word, n in zip(*(x.to_pylist() for x in batch.columns)):
            counts[lang][word] = n
    model = build({lang: own for lang, own in counts.items() if own} or {lang: {"": 1} for lang in counts})
    rest = sample.filter(quarter == 0).withColumn("true_lang", F.col("lang"))
    seen = identify(rest, model).filter("letters > 0").select("true_lang", "lang_pred", "loss", "lead").collect()
    if not seen:
        return model
    right = np.array([row.true_lang == row.lang_pred for row in seen])
    curve = fit_curve(np.array([(1.0, row.lead) for row in seen]), right)
    losses = {lang: [row.loss for row in seen if row.true_lang == row.lang_pred == lang] for lang in model.languages}
    limits = tuple(float(np.quantile(losses[lang], KEPT)) if losses[lang] else float("inf") for lang in model.languages)
    return Model(model.languages, model.grams, model.backoff, model.letters, curve, limits)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``accepted``, ``letters``, ``loss`` and ``lead`` to ``docs``; such columns are replaced.

    ``score`` is the probability that the language is right.  ``accepted`` is
    false for texts that their best language explains worse than nearly all of
    its own texts: they may be in none of the known ones.  A text without a
    letter, or null, is ``und`` with a score of 0 and not accepted.
    """
    added = {"lang_pred": "string", "score": "double", "accepted": "boolean", "letters": "long", "loss": "double", "lead": "double"}
    docs = docs.drop(*added)

    def add(batches):
        reader = Reader(model)
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                read = reader.read(batch.column(batch.schema.get_field_index("text")).to_pylist())
                best, loss, lead = judged(read)
                some = read[:, 0] > 0
                score = some / (1 + np.exp(-np.clip(model.curve[0] + model.curve[1] * lead, -30, 30)))
                limits = np.array(model.limits or [np.inf] * len(model.languages))
                names = np.where(some, np.array(model.languages, object)[best], NO_LANGUAGE)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names, pa.string()), pa.array(score), pa.array(some & (loss <= limits[best])),
                     pa.array(read[:, 0].astype(np.int64)), pa.array(loss), pa.array(lead)], [*batch.schema.names, *added])

    if not model.languages:
        return docs.select("*", F.lit(NO_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"),
                           *[F.lit(0).cast(added[x]).alias(x) for x in ("letters", "loss", "lead")])
    schema = docs.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in added.items()]).schema
    return docs.mapInArrow(add, schema)
