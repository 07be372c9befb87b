"""Connected components and rings of reviewers against plain Python, with one text shared by thousands."""

import random

from revlens.operators import cleaning, graph


def components_of(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def test_components_of_chains_and_hubs(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    hub = [(5000, i) for i in range(5001, 8001)]
    edges = [*chain, *hub, *((draw.randrange(200), draw.randrange(200)) for _ in range(90)), (7999, 9001), (9001, 9000)]
    rows = [*edges, *edges[:50], (3, 3), (None, 4)]
    found = graph.connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == components_of((a, b) for a, b in edges if a != b)
    assert len(found) == len({r.node for r in found})


def test_rings_join_reviewers_through_others(spark):
    # Made-up reviewers: a text shared by two thousand, one of whom shares another text with an outsider.
    shared, other, short = "same words " * 12, "other words " * 12, "fine product"
    rows = [(f"R{i:04}", shared + " " * (i % 3)) for i in range(2000)]
    rows += [("R1999", other), ("ZED", "\n" + other), ("ZED", other), ("LONE", "own words " * 12), ("LONE", "own words " * 12),
             ("S1", short), ("S2", short), ("UPPER", other.upper())]
    found = cleaning.copied_text_rings(spark.createDataFrame(rows, "reviewerID string, reviewText string")).collect()
    assert {r.reviewerID for r in found} == {f"R{i:04}" for i in range(2000)} | {"ZED"}
    assert {(r.ring_id, r.n_reviewers) for r in found} == {("R0000", 2001)}
