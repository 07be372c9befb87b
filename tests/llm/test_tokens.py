"""The encoder that keeps known words against the tokenizers library on whole texts."""

import os
import random

import numpy as np
import pytest

from revlens.llm.tokens import Encoder

# Pieces of made-up texts: letters that change when lower-cased or composed, marks, white space and names of vocabulary entries.
PIECES = ["a", "Word", "é", "é", "İ", " ", " ", " ", " ", "\n", "\t", "\r\n", " ", " ", ".", ",", "..", "'s", "don't",
          "12", "²", "\x01", "漢字", "क़", "ß", "\U0001f600", "_", "</w>", "Ġ"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_library(name):
    draw = random.Random(5)
    texts = ["".join(draw.choices(PIECES, k=draw.randrange(14))) for _ in range(5000)] + [None, "", " ", "  ", "\n"]
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    whole = encoder.tokenizer.encode_batch([x or "" for x in texts], add_special_tokens=False)
    for start in range(0, len(texts), 100):
        for text, ids, expected in zip(texts[start:start + 100], encoder.encode(texts[start:start + 100]), whole[start:]):
            assert [int(x) for x in memoryview(ids).cast(encoder.dtype.char)] == expected.ids, ascii(text)


def test_every_run_is_merged_once(monkeypatch):
    """Words that differ in their marks alone share the merges of their letters."""
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        merged, merge = [], encoder.merge
        monkeypatch.setattr(encoder, "merge", lambda run: merged.append(run) or merge(run))
        texts = ["so harvest, harvest. harvest! (harvest)", "a harvest;\nthe harvest: it's 12 harvest...", "an harvest?"]
        whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts)] == [x.ids for x in whole]
        assert len(merged) == len(set(merged)) and sum("harvest" in x for x in merged) <= 2
