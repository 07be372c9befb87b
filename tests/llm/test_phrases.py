"""Collocations against a plain count of every phrase, on small made-up texts."""

import random
import re
import weakref
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from revlens.llm import phrases


def brute_force(rows, support, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inside = {part for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  for part in [p[i:i + k]] if a >= found[part]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                n = totals[lang]
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r, n))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r, n) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("support,top,shard", [(4, 60, 1 << 22), (3, 5000, 40), (12, 5000, 300)])
def test_collocations_match_brute_force(spark, support, top, shard):
    draw = random.Random(support)
    vocabulary = ["The", "old", "mill", "été", "a", "b's", "x y", "\x00", "river", "ÀB", "zz"]
    rows = [(draw.choice(["en", "fr", None, "und"]), "".join(
        draw.choice(vocabulary) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(draw.randrange(60)))) for _ in range(120)]
    passage = "down by the old mill stream where i first met you"
    rows += [("en", passage)] * 15 + [("fr", f"{passage} again")] * 3 + [("en", None), ("en", ""), (None, " \n"), ("de", "one")]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, support, top, shard).collect())) == brute_force(rows, support, top)


def test_empty_table_has_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_rare_phrases_are_not_mined_however_small_the_shards(spark):
    # Made-up texts: frequent words in ever new order, so that nearly all pairs are rare, and one frequent pair.
    draw = random.Random(8)
    rows = [("en", " ".join(f"w{draw.randrange(300)}" for _ in range(50)) + ". old mill") for _ in range(200)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    words = phrases.word_counts(docs, 100).filter("n >= 20")
    below, totals = phrases.filter_of(words.filter("word is not null")), {"en": 200 * 52}
    crowds = phrases.filter_of(phrases.crowded(docs, below, 1, range(2, 3), 20, 100))
    wanted = phrases.locally_frequent(docs, below, 1, range(2, 3), crowds, totals, 20, 100)
    assert sum(map(int.bit_count, wanted.tolist())) == 1


def test_a_shard_is_freed_before_the_next_one_is_gathered():
    seen = []

    def work(words, _):
        seen.append(weakref.ref(words))
        yield len(words.ids)

    def batches():
        for text in ("old mill", "river", "by the stream"):
            assert all(x() is None for x in seen)
            yield pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], ["lang", "text"])

    assert list(phrases.each_shard(work, batches(), size=1)) == [2, 1, 3]
