"""Sentence splitting and tokenisation as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.columns import col_of, nfc

# A sentence ends after a run of . ! ? plus any closing quotes or brackets, when white space follows.
# Each run is tried once, from its start and without going back, so long runs take linear time.
SENTENCE_END = r"""(?<![.!?])([.!?]++["')\]]*+)[ \t\r\n]++"""
LINE_BREAK = r"(?:(?<![ \t\r])[ \t\r]++)?+\n[ \t\r]*+"

# A token: a maximal run of letters and digits, optionally extended by one apostrophe and letters.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:'\p{L}+)?"


def sentences(text: str | Column) -> Column:
    """Ordered array of the sentences of a text.

    Cuts after each end-mark run followed by white space (the white space is
    dropped) and at every line feed; pieces are trimmed of space, tab and CR
    and empty pieces are dropped.  NULL text gives NULL.
    """
    marked = F.regexp_replace(col_of(text), SENTENCE_END, "$1\n")
    # Trimming the text and every line break's surroundings trims every piece; no lambda needed.
    trimmed = F.btrim(marked, F.lit(" \t\r"))
    return F.array_remove(F.split(trimmed, LINE_BREAK, -1), "")


def normalized_lower(s: str | Column) -> Column:
    """NFC, then Unicode lower case."""
    return F.lower(nfc(col_of(s)))


def tokens(sentence: str | Column) -> Column:
    """Ordered array of the lower-case word tokens of a sentence."""
    return F.regexp_extract_all(normalized_lower(sentence), F.lit(TOKEN_PATTERN), 0)
