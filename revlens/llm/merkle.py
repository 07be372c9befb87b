"""Fingerprint documents by Merkle trees over their paragraphs and sections.

The leaves are hashes of a few words each, a paragraph (the text up to a line
end) covers its leaves, a section covers some paragraphs and the root covers
the sections.  Where leaves and sections end depends on their content alone: a
leaf ends after a word with one of some last letters, a section after a
paragraph with one of some last digits.  Inserted words then change the leaf
around them and move no border further on.  Equal texts have equal roots, and
unequal branches tell where two texts differ.  Leaves are 32 bits long: an edit
of one leaf goes unseen once in four billion times.

A fingerprint is text: the root, then each section's hash with its paragraphs,
whose hashes follow their leaves::

    root/section:leaf leaf=paragraph;leaf=paragraph/section:leaf leaf=paragraph
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words of one line up to one that ends in e, o or a low digit, eight at most, with the white space around them.
LEAF = r"\s*+(?=\S)(?:\S++(?<![eo0-2])[^\S\n]*+){0,7}+(?:\S++[^\S\n]*+)?+\n*+|\s++"
SECTION_END = "(?<=[0-3]);"  # after one paragraph in four
LEAVES = "([0-9a-f]{8})[ =]"


def short_hash(text: Column, digits: int = 8) -> Column:
    return F.right(F.lower(F.hex(F.xxhash64(text))), F.lit(digits))


def fingerprint(text: Column) -> Column:
    """The tree of a text as a string.  A null text counts as empty, whose tree is a root alone."""
    text = F.coalesce(text, F.lit(""))
    # A leaf at the end of a line closes its paragraph.
    found = F.transform(F.regexp_extract_all(text, F.lit(LEAF), F.lit(0)),
                        lambda x: F.concat(short_hash(x), F.when(x.endswith("\n"), ";").otherwise(" ")))
    paragraphs = F.transform(F.split(F.regexp_replace(F.array_join(found, ""), "[; ]$", ""), ";"),
                             lambda x: F.concat(x, F.lit("="), short_hash(x)))
    sections = F.transform(F.split(F.array_join(paragraphs, ";"), SECTION_END),
                           lambda x: F.concat(short_hash(x, 16), F.lit(":"), x))
    branches = F.when(text != "", F.array_join(sections, "/"))
    return F.concat_ws("/", F.substring(F.sha2(F.coalesce(branches, F.lit("")), 256), 1, 32), branches)


def root(tree: Column) -> Column:
    return F.substring_index(tree, "/", 1)


def sections(tree: Column) -> Column:
    """Section branches, each ``hash:leaves``."""
    return F.slice(F.split(tree, "/"), 2, 1 << 30)


def paragraphs(tree: Column) -> Column:
    """Hashes of the paragraphs in their order."""
    return F.regexp_extract_all(tree, F.lit("=([0-9a-f]{8})"), F.lit(1))


def leaves(tree: Column) -> Column:
    return F.regexp_extract_all(tree, F.lit(LEAVES), F.lit(1))


def missing(mine: Column, theirs: Column) -> Column:
    """Places (from 0) of the branches in ``mine`` that ``theirs`` does not hold."""
    return F.array_compact(F.transform(mine, lambda x, i: F.when(~F.array_contains(theirs, x), i)))


def changed_sections(tree: Column, other: Column) -> Column:
    """Places (from 0) of the sections of ``tree`` that ``other`` does not hold."""
    return missing(sections(tree), sections(other))


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """Places (from 0) of the paragraphs of ``tree`` that ``other`` does not hold."""
    return missing(paragraphs(tree), paragraphs(other))


def likeness(tree: Column, other: Column) -> Column:
    """Share of leaves that two trees have in common, from 0 to 1; equal roots give 1.

    Twice the distinct common leaves over the distinct leaves of both.  An
    empty text is like nothing but an empty one; a null tree gives null.
    """
    mine, theirs = leaves(tree), leaves(other)
    both = F.size(F.array_distinct(mine)) + F.size(F.array_distinct(theirs))
    return (F.when(tree.isNull() | other.isNull(), F.lit(None).cast("double"))
            .when(root(tree) == root(other), F.lit(1.0))
            .otherwise(F.coalesce(2.0 * F.size(F.array_intersect(mine, theirs)) / F.nullif(both, F.lit(0)), F.lit(0.0))))
