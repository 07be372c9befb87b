"""Language models: exact probabilities on a tiny vocabulary, held-out accuracy, and odd rows."""

import random

import numpy as np
import pytest

from revlens.llm import languages

# Made-up languages: words put together from different syllables, with some in common.
SYLLABLES = {"aa": "ka lo mi ru té so".split(), "bb": "ka strö nd ich ve so".split(), "cc": "lo qui os ción ra ve".split()}


def text(lang, words, seed):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_probabilities_of_all_letters_add_up_to_one():
    model = languages.build({"aa": {"kalo": 5, "kami": 2, "lo": 9}, "bb": {"ich": 3, "loka": 1}})
    letters = sorted(set("kalomich "))
    assert model.letters == len(letters) + 1  # and one for all letters never seen
    for start in ("", "k", "ka", "lo", "kal", "kalo", "zz"):
        # Letters after a start: the loss of a word's end is that of the space.
        with_next = languages.word_losses([start + x for x in letters if x != " "], model)
        own = languages.word_losses([start], model)
        prefix = own - end_loss(model, start)
        total = np.exp(-(own - prefix)) + sum(np.exp(-(row - end_loss(model, start + x) - prefix)) for x, row in
                                              zip([x for x in letters if x != " "], with_next))
        unseen = languages.word_losses([start + "ÿ"], model) - end_loss(model, start + "ÿ") - prefix
        assert total + np.exp(-unseen) == pytest.approx(np.ones((1, 2)))


def end_loss(model, word):
    codes, ends, _ = languages.letter_codes([word])
    p = np.full((1, 2), 1.0 / model.letters)
    for n in range(1, languages.ORDER + 1):
        p = (languages.look_up(model.grams[n - 1], languages.gram_hashes(codes, ends[-1:], n), 0.0)
             + p * languages.look_up(model.backoff[n - 1], languages.gram_hashes(codes, ends[-1:] - 1, n - 1), 1.0))
    return -np.log(p)


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, lang, text(lang, 3 + i % 40, i), 0.5) for i, lang in enumerate(list(SYLLABLES) * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, score double")
    model = languages.train(docs.filter("doc_id % 5 > 0"))
    found = languages.identify(docs.filter("doc_id % 5 = 0"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert np.mean([r.accepted for r in found]) > 0.9
    assert all(0 <= r.score <= 1 for r in found) and np.mean([r.score for r in found]) > 0.8
    odd = [None, "", " 12 ½ !?_", text("bb", 3000, 1).upper(), "ghx wpfz " * 20, text("aa", 9, 2)]
    odd = languages.identify(spark.createDataFrame([(x,) for x in odd] * 2, "text string").coalesce(1), model).collect()
    assert [r.lang_pred for r in odd][:4] == ["und", "und", "und", "bb"] and odd[:6] == odd[6:]
    assert [r.accepted for r in odd][:6] == [False, False, False, True, False, True]


def test_without_labels_nothing_is_known(spark):
    empty = spark.createDataFrame([(1, None, "some text"), (2, "aa", None)], "doc_id long, lang string, text string")
    model = languages.train(empty)
    assert [(r.lang_pred, r.score) for r in languages.identify(empty, model).collect()] == [("und", 0.0)] * 2
    assert languages.identify(empty.limit(0), languages.build({"aa": {"ka": 1}})).collect() == []
