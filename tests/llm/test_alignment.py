"""Token alignment against plain loops over bytes and over all pairs of tokens."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import alignment

# Made-up texts: special-token strings, control characters, several alphabets, and marks that one tokenizer loses.
TEXTS = [None, "", " ", "a", "Hello, world! 12345", "  two  spaces\n\n\tand a tab ", "<|endoftext|> and <s> are text here </s>",
         "été 日本語のテキスト и ещё 🙂👍🏽", "lost ▁ mark", "\x00\x07 odd", "Hello, world! 12345", "<0x41> is no byte",
         "antidisestablishmentarianism " * 40, "é ﬁ ½   x\r\n", "word. Word, word; (word) 'tis don't"]


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_tokens(texts):
    """Ids and byte spans by the two libraries alone."""
    import sentencepiece
    from tokenizers import Tokenizer
    a_path, b_path = paths()
    first, second = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    first.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(y for y in range(256) if y not in plain)}
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(shown[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(a_bytes) != b"".join(b_bytes) or b"".join(a_bytes) != f" {text}".encode():
            a = b = a_bytes = b_bytes = []
        yield a, np.cumsum([0, *map(len, a_bytes)]).tolist(), b, np.cumsum([0, *map(len, b_bytes)]).tolist()


def brute_force(texts):
    docs, counts = list(plain_tokens(texts)), Counter()
    links = [[(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if max(p[i], q[j]) < min(p[i + 1], q[j + 1])] for a, p, b, q in docs]
    for own in links:
        counts.update(set(own))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    for (a, p, b, q), own in zip(docs, links):
        cuts = sorted(set(p[1:]) & set(q[1:]))
        groups = [([x for x, e in zip(a, p[1:]) if low < e <= high], [x for x, e in zip(b, q[1:]) if low < e <= high]) for low, high in zip([0, *cuts], cuts)]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (len(a), len(b), len(groups), len(own), sum(counts[x] == most[x[0]] for x in own), sum(counts[x] for x in own),
               sha256(text.encode()).hexdigest() if a else "", sum(len(x) * len(y) for x, y in groups))


@pytest.mark.parametrize("block", [1, 1 << 20])
def test_alignment_matches_brute_force(spark, block):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(None, TEXTS[4], "clash"), (4, TEXTS[4], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_links string").repartition(3)
    found = alignment.align_corpus(docs, *paths(), block_links=block).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((i, *own)) for (i, _, _), own in zip(rows, brute_force([x[1] for x in rows])))
    assert sum(r.n_a > 0 for r in found) >= 12
    assert alignment.align_corpus(docs.limit(0), *paths()).collect() == []


def test_products_equal_dense_ones():
    draw = np.random.default_rng(4)
    dense = [(draw.random(shape) < 0.3).astype(int) for shape in ((7, 9), (9, 6))]
    a, b = (alignment.Rows(np.concatenate([[0], np.cumsum(x.sum(axis=1))]), np.nonzero(x)[1]) for x in dense)
    out = np.zeros((7, 6), int)
    rows, columns, values = alignment.product(a, b)
    out[rows, columns] = values
    assert (out == dense[0] @ dense[1]).all()


def test_group_products_link_all_tokens_of_a_group():
    found = alignment.align(np.array([2, 1, 3, 1, 1]), np.array([3, 2, 1, 2]))
    n = len(found.group_ends)
    rows, columns, _ = alignment.product(alignment.group_matrix(found.groups[0], n)[0], alignment.group_matrix(found.groups[1], n)[1])
    assert list(zip(rows.tolist(), columns.tolist())) == [(0, 0), (1, 0), (2, 1), (2, 2), (3, 3), (4, 3)]


def test_groups_are_linked_in_bounded_products(monkeypatch):
    # Ends meet only at bytes 5 and 9: groups of 2 by 3 and of 3 by 2 tokens.
    monkeypatch.setattr(alignment, "PRODUCTS_AT_ONCE", 4)
    found = alignment.align(np.array([2, 3, 1, 1, 2]), np.array([1, 3, 1, 3, 1]))
    parts = list(alignment.group_links(*found.groups, len(found.group_ends)))
    pairs = [pair for rows, columns in parts for pair in zip(rows.tolist(), columns.tolist())]
    own, other = (x.tolist() for x in found.groups)
    assert pairs == [(i, j) for i, x in enumerate(own) for j, y in enumerate(other) if x == y]
    assert max(len(rows) for rows, _ in parts) <= 4 and found.shared.tolist() == [other.count(x) for x in own]


def test_more_blocks_make_more_tasks_and_not_larger_ones(spark):
    docs = spark.range(80).selectExpr("id AS doc_id", "concat('Word number ', id) AS text").repartition(40)
    found = alignment.align_corpus(docs, *paths(), block_links=1).groupBy(F.spark_partition_id()).count().collect()
    assert len(found) > 40 // alignment.BLOCKS_IN_TASK // 2 and sum(x["count"] for x in found) == 80
