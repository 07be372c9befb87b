"""Tokenise many texts exactly and quickly with a vocabulary file of the ``tokenizers`` library.

Byte-pair vocabularies first cut a text into runs of letters, digits, marks or
white space, and merge nothing across their borders, so a text's ids are those
of its runs put one after the other.  A worker process has the library merge
each run once and then looks it up, which matters because most runs of a corpus
are repeats and the library encodes about a megabyte a second.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np

# Latin and Cyrillic letters that no mark can join; the dotted capital I is left out, as it turns into two characters.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ"
# Regular-expression engines agree on what these characters are.  Texts with any other go to the library whole.
PLAIN = re.compile(rf"[\t\n\r -~{LETTERS}‐-‧₠-₿\U0001f300-\U0001f64f]*")
SHORT = "'s|'t|'re|'ve|'m|'ll|'d"
SPACED_RUNS = re.compile(rf"{SHORT}| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")
BARE_RUNS = re.compile(rf"{SHORT}|[{LETTERS}]+|[0-9]|[^\s{LETTERS}0-9]+")
ODD_SPACE = re.compile(r" \s")  # where a space does not belong to the word after it
KEPT = 500_000  # words, and runs
FIRST = "\0"  # before a text's first word, which follows no space

# Vocabularies write each byte as a printable letter: itself, or one from 256 on.  Zero stands between runs here.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = np.arange(256, dtype="<u2")
BYTE_LETTERS[sorted({*range(256)} - PRINTABLE)] = np.arange(256, 512 - len(PRINTABLE))
BYTE_LETTERS[0] = 0


class Encoder:
    """Encodes texts to packed little-endian ids, keeping the ids of runs seen before."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.spaced = len(self._whole(" \n")) > 0  # else the vocabulary drops white space and lower-cases
        self.merge = self.tokenizer.model.tokenize
        self.runs: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _cut(self, text: str) -> list[str] | None:
        """The words of a text, or None if only the library can tell its runs."""
        if not PLAIN.fullmatch(text) or any(x in text for x in self.special):
            return None
        if not self.spaced:
            return text.lower().split()
        return None if ODD_SPACE.search(text) else (FIRST + text).split(" ")

    def _merge_runs(self, runs: list[str]) -> None:
        """Have the library merge new runs."""
        names = BYTE_LETTERS[np.frombuffer("\0".join(runs).encode(), np.uint8)].tobytes().decode("utf-16-le").split("\0")
        ids, ends = [], []  # flat, as many small lists would keep Python's garbage collector busy
        for name in names:
            ids += [x.id for x in self.merge(name)]
            ends.append(len(ids))
        packed, size, start = np.array(ids, self.dtype).tobytes(), self.dtype.itemsize, 0
        for run, end in zip(runs, ends):
            self.runs[run] = packed[start * size:end * size]
            start = end

    def _learn(self, words: list[str]) -> None:
        """Put new words together from their runs."""
        runs, ends = [], []
        for word in words:
            runs += BARE_RUNS.findall(word) if not self.spaced else SPACED_RUNS.findall(word[1:] if word[:1] == FIRST else " " + word)
            ends.append(len(runs))
        new = list(set(runs).difference(self.runs))
        if new:
            self._merge_runs(new)
        ids, start = list(map(self.runs.__getitem__, runs)), 0
        for word, end in zip(words, ends):
            self.words[word] = ids[start] if end == start + 1 else b"".join(ids[start:end])
            start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes of ``self.dtype``; a null text has none."""
        if len(self.words) > KEPT:
            self.words = {}
        if len(self.runs) > KEPT:
            self.runs = {}
        cut = [self._cut(text or "") for text in texts]
        words = list(chain.from_iterable(x for x in cut if x))
        ids = list(map(self.words.get, words))
        new = [i for i, x in enumerate(ids) if x is None]
        if new:
            self._learn(list({words[i] for i in new}))
            for i in new:
                ids[i] = self.words[words[i]]
        out, start = [], 0
        for text, found in zip(texts, cut):
            if found is None:
                out.append(self._whole(text))
            else:
                out.append(b"".join(ids[start:start + len(found)]))
                start += len(found)
        return out


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The worker process's encoder of a vocabulary file."""
    return Encoder(path)
