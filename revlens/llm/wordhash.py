"""Hash the words of many texts at once, straight from Arrow's text buffer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MIXER = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x5851F42D4C957F2D  # odd, so that its powers can be divided out again
LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
LETTERS[65:91] = LETTERS[97:123]  # A-Z count as a-z
BYTES_AT_ONCE = 1 << 21
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(31))) * MIXER
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin and end among them.

    Words are runs of bytes other than ASCII white space; only A-Z are lower-cased.
    Null texts have no words.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    letter = ~SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[ends] = True
    first = np.flatnonzero(letter & np.concatenate([[True], ~letter[:-1] | border[1:-1]]))
    last = np.flatnonzero(letter & np.concatenate([~letter[1:] | border[1:-1], [True]]))
    sums = np.cumsum(np.where(letter, LETTERS[data], np.uint64(0)) * powers(BASE, len(data)), dtype=np.uint64)
    word = sums[last] - np.where(first > 0, sums[first - 1], np.uint64(0))
    inverse = powers(pow(BASE, -1, 1 << 64), len(data))
    return mixed(word * inverse[first]), np.searchsorted(first, ends)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct ``width``-word shingles of each text, hashed and sorted.

    A text with fewer words has one shingle of all of them; one without words has none.
    Long texts are hashed one by one, which bounds the memory taken.
    """
    if len(texts) > 1 and texts.nbytes > BYTES_AT_ONCE:
        middle = len(texts) // 2
        return shingle_sets(texts[:middle], width) + shingle_sets(texts[middle:], width)
    words, at = word_hashes(texts)
    grams = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        grams = mixed(grams * np.uint64(BASE) + words[i:i + len(grams)])
    out = []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - start >= width:
            out.append(np.unique(grams[start:end - width + 1]))
        elif end > start:
            short = np.array([end - start], np.uint64)
            for word in words[start:end]:
                short = mixed(short * np.uint64(BASE) + word)
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
