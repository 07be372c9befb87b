"""Trees of documents: equality, closeness, and the places of edits."""

import random

import pytest
from pyspark.sql import functions as F

from revlens.llm import merkle

RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choice("abcdefghinorst") for _ in range(RANDOM.randint(2, 8))) for _ in range(400)]
LINE = " ".join(WORDS)
LINES = "\n".join(" ".join(WORDS[i:i + 10]) for i in range(0, 400, 10))


def compared(spark, text, other):
    trees = spark.createDataFrame([(text, other)], "a string, b string").select(
        merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    a, b = F.col("a"), F.col("b")
    return trees.select("a", "b", merkle.likeness(a, b).alias("likeness"), merkle.changed_sections(a, b).alias("sections"),
                        merkle.changed_paragraphs(a, b).alias("paragraphs"), F.size(merkle.leaves(a)).alias("leaves")).first()


@pytest.mark.parametrize("place", [0, 200, 399])
def test_an_inserted_word_changes_the_leaves_around_it(spark, place):
    words = LINE.split(" ")
    found = compared(spark, LINE, " ".join(words[:place] + ["inserted"] + words[place:]))
    assert 0.9 < found.likeness < 1 and found.sections == [0] and found.paragraphs == [0]


def test_an_edit_is_located_in_its_paragraph_and_section(spark):
    lines = LINES.split("\n")
    found = compared(spark, LINES, "\n".join([*lines[:17], "more " + lines[17], *lines[18:]]))
    assert found.paragraphs == [17] and 1 <= len(found.sections) <= 2 and found.likeness > 0.9


def test_every_character_counts(spark):
    for text in ["a", " ", "\n", "a\n", "a\n\nb", " a  b\t\n c \n", "é中文 \U0001f600 x", LINES]:
        for i in range(min(len(text), 12)):
            assert compared(spark, text, text[:i] + "#" + text[i + 1:]).likeness < 1
        assert compared(spark, text, text + " ").likeness < 1
        assert compared(spark, text, text).likeness == 1


def test_null_and_empty_texts(spark):
    found = compared(spark, None, "")
    assert found.a == found.b and found.likeness == 1 and found.sections == [] and found.leaves == 0
    assert compared(spark, "", "word").likeness == 0


def test_a_very_long_word_and_line(spark):
    assert compared(spark, "x" * 2_000_000, "x" * 1_999_999).likeness == 0
    assert compared(spark, "to be " * 200_000, "to be " * 200_000 + "or").likeness > 0.6
