"""Random texts built from the characters that matter to splitting and tokenising."""

from hypothesis import given, settings
from hypothesis import strategies as st

from revlens.functions.text import sentences, tokens
from tests.test_text import py_sentences, py_tokens

ALPHABET = list("ab Z9.!?\"')]\t\n\r;,-") + ["é", "é", " ", "\U0001F600", "ß", "İ"]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=60).map("".join), min_size=40, max_size=40))
def test_split_and_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", sentences("t").alias("s")).collect()
    for r in rows:
        assert r.s == py_sentences(texts[r.i]), repr(texts[r.i])
    flat = [(i, s) for i, t in enumerate(texts) for s in py_sentences(t)]
    if flat:
        got = spark.createDataFrame(flat, "i int, s string").select("s", tokens("s").alias("k")).collect()
        for r in got:
            assert r.k == py_tokens(r.s), repr(r.s)
