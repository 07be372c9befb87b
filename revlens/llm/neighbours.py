"""Approximate nearest neighbours by inner product, with a pruned graph per shard.

Vectors are dealt to shards.  In each shard a greedy search proposes neighbours
for every vector, and robust pruning keeps a proposal only if no kept neighbour
is clearly nearer to it, so that the edges lead in all directions.  Queries walk
each shard's graph with a beam, and the shards' answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import stored

SHARD_ROWS = 8192  # distinct vectors in a shard, about
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 160
RELAXED = 1.2  # a proposal goes if a kept neighbour is nearer to it by this factor
AT_ONCE = 512  # searches that walk together
EXPANDED = 4  # nodes that each search opens in a step
QUERY_BLOCK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zeros, and only finite numbers."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ``beam`` best nodes found, nearest first; -1 where there are fewer."""
    n = len(queries)
    lengths = (points ** 2).sum(axis=1)
    found = np.full((n, beam), -1, np.int64)
    far = np.full((n, beam), np.inf, np.float32)
    opened = np.ones((n, beam), bool)
    start = entries[:beam]
    found[:, :len(start)], opened[:, :len(start)] = start, False
    far[:, :len(start)] = lengths[start] - 2 * queries @ points[start].T
    rows = np.arange(n)[:, None]
    while not opened.all():
        pick = np.argsort(np.where(opened, np.inf, far), axis=1)[:, :EXPANDED]
        fresh = ~np.take_along_axis(opened, pick, 1)
        opened[rows, pick] = True
        nodes = np.where(fresh, np.take_along_axis(found, pick, 1), -1)
        new = np.where(nodes[:, :, None] >= 0, graph[nodes], -1).reshape(n, -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[(new[:, :, None] == found[:, None, :]).any(axis=2)] = -1
        near = lengths[new] - 2 * np.einsum("nkd,nd->nk", points[new], queries)
        both = np.concatenate([far, np.where(new >= 0, near, np.inf)], axis=1)
        best = np.argsort(both, axis=1, kind="stable")[:, :beam]
        far = np.take_along_axis(both, best, 1)
        found = np.take_along_axis(np.concatenate([found, new], axis=1), best, 1)
        opened = np.take_along_axis(np.concatenate([opened, new < 0], axis=1), best, 1)
    return found


def robust_prune(points: np.ndarray, nodes: np.ndarray, proposals: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours of each node from its proposals (-1: none)."""
    proposals = np.sort(np.where(proposals == nodes[:, None], -1, proposals), axis=1)
    proposals[:, 1:][proposals[:, 1:] == proposals[:, :-1]] = -1
    vectors = points[proposals]
    far = np.where(proposals >= 0, ((vectors - points[nodes][:, None]) ** 2).sum(axis=2), np.inf)
    lengths = (vectors ** 2).sum(axis=2)
    between = lengths[:, :, None] + lengths[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    kept = np.full((len(nodes), DEGREE), -1, np.int64)
    rows, left = np.arange(len(nodes)), far.copy()
    for i in range(DEGREE):
        best = left.argmin(axis=1)
        alive = np.isfinite(left[rows, best])
        if not alive.any():
            break
        kept[:, i] = np.where(alive, proposals[rows, best], -1)
        left[alive[:, None] & (RELAXED ** 2 * between[rows, best] <= far)] = np.inf
        left[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of each point (-1: none) and the nodes at which searches start."""
    n, draw = len(points), np.random.default_rng(seed)
    graph = draw.integers(0, n, (n, DEGREE))
    middle = ((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin()
    entries = np.unique(np.concatenate([[middle], draw.integers(0, n, 15)]))
    order = draw.permutation(n)
    for start in range(0, n, AT_ONCE):
        nodes = order[start:start + AT_ONCE]
        near = beam_search(points, graph, points[nodes], entries, BUILD_BEAM)
        graph[nodes] = robust_prune(points, nodes, np.concatenate([near, graph[nodes]], axis=1))
        # Each new edge also leads back; nodes with too many edges are pruned again.
        back = np.stack([graph[nodes].ravel(), np.repeat(nodes, DEGREE)], axis=1)
        back = back[back[:, 0] >= 0]
        back = back[np.argsort(back[:, 0], kind="stable")]
        targets, first, counts = np.unique(back[:, 0], return_index=True, return_counts=True)
        for width in np.unique(2 ** np.ceil(np.log2(counts)).astype(int)):  # nodes with about as many new edges together
            some = np.flatnonzero((counts <= width) & (counts > width // 2))
            for part in np.array_split(some, len(some) * (width + DEGREE) // 65536 + 1):
                at = first[part][:, None] + np.arange(width)
                sources = np.where(np.arange(width) < counts[part][:, None], back[np.minimum(at, len(back) - 1), 1], -1)
                graph[targets[part]] = robust_prune(points, targets[part], np.concatenate([graph[targets[part]], sources], axis=1))
    return graph, entries


def index_shard(group: pa.Table) -> pa.Table:
    """One shard's index as one row: vectors, their ids, the graph and its entries."""
    vectors = np.array(group.column("vector").to_pylist(), np.float64)
    squares = (vectors ** 2).sum(axis=1)
    # One more coordinate makes all vectors equally long: the nearest then has the largest inner product.
    points = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)
    graph, entries = build_graph(points)
    return pa.table({"shard": group.column("shard")[:1], "points": [points.tobytes()], "vectors": [vectors.tobytes()],
                     "graph": [graph.astype("<i4").tobytes()], "entries": [entries.tolist()],
                     "ids": pa.array([group.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64())))})


def build_index(vectors: DataFrame, top: int) -> DataFrame:
    """Index ``vectors`` (vec_id, vector), one row per shard.

    Equal vectors are one node that lists its ``top`` + 1 smallest ids: no
    answer can hold more of them, since ties go to the smaller id.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    nodes = (vectors.withColumn("place", F.row_number().over(same)).where(F.col("place") <= top + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    nodes = stored(nodes, "neighbour-nodes")
    shards = -(-nodes.count() // SHARD_ROWS) or 1
    return stored(nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(
        index_shard, "shard int, points binary, vectors binary, graph binary, entries array<long>, ids array<array<long>>"), "neighbour-index")


def nearest(index: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` nearest of each query (query_id, vector): query_id, rank, vec_id, score.

    ``score`` is the inner product in double precision; ties go to the smaller
    vec_id.  A query's own id is no answer.  Queries meet each shard in blocks.
    """
    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, graph = row["ids"], np.frombuffer(row["graph"], "<i4").reshape(-1, DEGREE)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                points = np.frombuffer(row["points"], np.float32).reshape(len(ids), -1)
                asked = np.array([x["vector"] for x in row["queries"]], np.float64)
                out = []
                for start in range(0, len(asked), AT_ONCE):
                    some = asked[start:start + AT_ONCE]
                    wide = np.column_stack([some, np.zeros(len(some))]).astype(np.float32)
                    found = beam_search(points, graph, wide, np.array(row["entries"]), SEARCH_BEAM)[:, :top + 1]
                    scores = np.einsum("nkd,nd->nk", vectors[found], some)
                    for query, nodes, values in zip(row["queries"][start:], found.tolist(), scores.tolist()):
                        near = [(-value, vec_id) for node, value in zip(nodes, values) if node >= 0
                                for vec_id in ids[node] if vec_id != query["query_id"]]
                        out += [(query["query_id"], vec_id, -value) for value, vec_id in sorted(near)[:top]]
                columns = list(zip(*out)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                                  pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).groupBy("block")
             .agg(F.collect_list(F.struct("query_id", "vector")).alias("queries")))
    shards = [x[0] for x in index.select("shard").distinct().collect()]
    # An outer join never sends its left side through Spark's driver.  Spark takes the queries for small, as it does not count
    # their copies, one for each shard.
    met = (asked.withColumn("shard", F.explode(F.array(*map(F.lit, shards)).cast("array<int>"))).repartition("shard", "block")
           .join(index, "shard", "left"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.select("queries", "ids", "graph", "vectors", "points", "entries")
            .mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
