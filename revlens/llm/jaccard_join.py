"""Join documents whose word-shingle sets have at least a given Jaccard similarity.

The join is cut vertically: the global order of all shingles (by hash) is cut
into fragments, and so is every document's set.

1. Sets that differ in few shingles agree in whole fragments.  A fragment's
   content is hashed, and only sets that share enough fragments with other
   sets go on; a passage that many documents quote is not enough for that.
2. Sets that share fragments, directly or through others, form a family.
   Large families are cut into tiles, and each pair of tiles is one task.
3. In a task the overlaps of all pairs are counted fragment by fragment and
   summed per pair, as products of small matrices.  Links leave it as a forest
   with a count per set, never as a list of all pairs.

Documents with equal sets are one node throughout, so copies cost nothing.
Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import stored
from revlens.llm.components import components
from revlens.llm.wordhash import MIXER, mixed, shingle_sets

TEXTS_AT_ONCE = 512
CLASS_RATIO = 1.5  # between the set sizes at which one size class ends and the next begins
AGREEING = 32  # whole fragments that a pair at the similarity limit is expected to share
NEEDED = 10  # fragments that similar sets share in any case; large sets have fewer about once in 10^6
TILE = 1 << 19  # shingles in one tile, each set counting as SET more; a longer document is a tile of its own
SET = 128
CELLS = 1 << 22  # of the matrix that marks which set holds which shingle


def size_class(size: float) -> int:
    return int(math.log(size) / math.log(CLASS_RATIO) + 1e-9)


def fragments_of_class(number: int, similarity: float) -> int:
    """Fragments for sets of a size class: enough that similar sets agree in ``AGREEING`` of them."""
    differing = 2 * CLASS_RATIO ** (number + 1) * (1 - similarity) / (1 + similarity)
    fragments = 64
    while fragments * math.exp(-differing / fragments) < AGREEING:
        fragments = int(fragments * 1.1) + 1
    return fragments


def set_hash(grams: np.ndarray) -> int:
    """One signed 64-bit number for a set of shingles."""
    return int(mixed(np.array([mixed(grams).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def fragment_keys(grams: np.ndarray, similarity: float) -> list[tuple[int, int, np.ndarray]]:
    """For each size class in which a sorted set can meet a similar one: the class, the number of
    fragments that it then shares with it at least, and the hashes of its fragments."""
    keys = []
    for number in {size_class(len(grams)), size_class(len(grams) / similarity)}:
        fragments = fragments_of_class(number, similarity)
        place = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        content = np.add.reduceat(mixed(grams), starts)
        # Each shingle in which two sets differ can spoil one fragment.
        needed = len(starts) - int(len(grams) * (1 - similarity) / similarity + 1e-9)
        keys.append((number, max(needed, NEEDED if len(grams) >= 64 else 1),
                     mixed(content + mixed(place[starts] + np.array([number], np.uint64) * MIXER))))
    return keys


def arrow_slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document: doc_id, row (a key that is never null), n_shingles and node, the hash of its set."""
    def sets(batches):
        for batch in arrow_slices(batches):
            found = shingle_sets(batch.column(2), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in found], pa.int64()),
                 pa.array([set_hash(x) for x in found], pa.int64())], ["doc_id", "row", "n_shingles", "node"])

    return docs.select("doc_id", "row", "text").mapInArrow(sets, "doc_id long, row long, n_shingles long, node long")


def document_fragments(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Fragment hashes of all sets: (key, node, class, needed)."""
    def fragments(batches):
        for batch in arrow_slices(batches):
            found = [(set_hash(grams), *x) for grams in shingle_sets(batch.column(0), words)
                     if len(grams) * (100 - percent) >= percent  # smaller sets are similar only if equal
                     for x in fragment_keys(grams, percent / 100)]
            if found:
                counts = [len(x[3]) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([x[3] for x in found]).view(np.int64)),
                     *(pa.array(np.repeat(np.array([x[i] for x in found], kind), counts))
                       for i, kind in enumerate((np.int64, np.int32, np.int32)))], ["key", "node", "class", "needed"])

    return docs.select("text").mapInArrow(fragments, "key long, node long, class int, needed int")


def families(fragments: DataFrame) -> DataFrame:
    """Sets that may have similar ones, with the family in which to look: (node, family).

    Similar sets share at least ``needed`` fragments, so they still meet if each
    leaves out one fewer of its most common ones.  That keeps passages which
    many documents quote from tying those documents together.
    """
    shared = (fragments.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.count("*").alias("holders"))
              .where("least <> most").select("key", "least", "holders"))
    common_first = Window.partitionBy("node", "class").orderBy(F.desc("holders"), "key")
    met = fragments.join(shared, "key").distinct().withColumn("place", F.row_number().over(common_first))
    edges = stored(met.where("place >= needed").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct(), "jaccard-met")
    met_again = edges.select(F.col("a").alias("node")).distinct()
    return components(edges).select("node", F.col("root").alias("family")).join(met_again, "node")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each left with each right set, summed over fragments."""
    total = np.zeros((len(left), len(right)), np.float32)
    owners = [np.repeat(np.arange(len(x)), [len(y) for y in x]) for x in (left, right)]
    grams = [np.concatenate(x) for x in (left, right)]
    common, a = np.unique(grams[0], return_inverse=True)
    b = np.minimum(np.searchsorted(common, grams[1]), len(common) - 1)
    kept = common[b] == grams[1]
    b, owner = b[kept], owners[1][kept]
    width = max(1, min(len(common), CELLS // max(len(left), len(right))))
    for start in range(0, len(common), width):
        one, two = (a >= start) & (a < start + width), (b >= start) & (b < start + width)
        marks = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        marks[0][owners[0][one], a[one] - start] = 1
        marks[1][owner[two], b[two] - start] = 1
        total += marks[0] @ marks[1].T
    return total.astype(np.int64)


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect the same nodes as a symmetric matrix of links, one fewer than each component has nodes."""
    left, edges = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if left[root]:
            left[root], queue = False, [root]
            while queue:
                node = queue.pop()
                found = np.flatnonzero(linked[node] & left)
                left[found] = False
                edges += [(node, int(x)) for x in found]
                queue += found.tolist()
    return edges


def tile_links(words: int, percent: int):
    """A function for one pair of tiles of a family: its rows are (node, other, links)."""
    def links(group: pa.Table) -> pa.Table:
        nodes = np.array(group.column("node").to_pylist(), np.int64)
        copies = np.array(group.column("copies").to_pylist(), np.int64)
        second = np.array(group.column("second").to_pylist(), bool)
        sets = shingle_sets(group.column("text").combine_chunks(), words)
        sizes = np.array([len(x) for x in sets], np.int64)
        sides = (~second, second) if second.any() else (~second, ~second)
        one, two = (np.flatnonzero(x) for x in sides)
        rows: list[tuple[int, int | None, int]] = []
        if len(one) and len(two):
            both = overlaps([sets[i] for i in one], [sets[i] for i in two])
            union = sizes[one][:, None] + sizes[two][None, :] - both
            linked = (100 * both >= percent * union) & (nodes[one][:, None] != nodes[two][None, :])
            rows += [(int(nodes[i]), None, int(n)) for i, n in zip(one, linked @ copies[two]) if n]
            if second.any():
                rows += [(int(nodes[i]), None, int(n)) for i, n in zip(two, linked.T @ copies[one]) if n]
                whole = np.zeros((len(nodes), len(nodes)), bool)
                whole[np.ix_(one, two)] = linked
                whole[np.ix_(two, one)] = linked.T
                linked, one = whole, np.arange(len(nodes))
            rows += [(int(nodes[one[a]]), int(nodes[one[b]]), 0) for a, b in forest(linked)]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table([pa.array(list(x), pa.int64()) for x in columns], ["node", "other", "links"])

    return links


def similar_sets(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within families: members (family, node, copies, n_shingles, text) to rows (node, other, links).

    A family is cut into tiles of about ``TILE`` shingles; every two of them meet in one group.
    Tiles are numbered without gaps, also after a set larger than a tile.
    """
    order = Window.partitionBy("family").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    sizes = members.select("family", "node", F.floor(F.coalesce(F.sum(F.col("n_shingles") + SET).over(order), F.lit(0)) / TILE).alias("tile"))
    sizes = sizes.withColumn("tile", F.dense_rank().over(Window.partitionBy("family").orderBy("tile")).cast("long") - 1)
    last = sizes.groupBy("family").agg(F.max("tile").alias("last"))
    dealt = (members.join(sizes, ["family", "node"]).join(last, "family")
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
             .select("node", "copies", "text", "family", F.least("tile", "with").alias("low"),
                     F.greatest("tile", "with").alias("high"), (F.col("tile") > F.col("with")).alias("second")))
    return dealt.groupBy("family", "low", "high").applyInArrow(tile_links(words, percent), "node long, other long, links long")


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of similar documents: doc_id, n_shingles, component_id, n_links.

    Two documents are linked if ``percent`` hundredths of the union of their
    shingle sets, or more, are common.  ``component_id`` is the smallest doc_id
    that links reach and ``n_links`` the number of other documents linked to
    one.  Words are runs without ASCII white space, with A-Z in lower case.  A
    text without words is linked with nothing.  Repeated rows are documents of
    their own; null ids take part but do not name a class unless it has no
    other.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row"))
    sets = stored(document_sets(docs, words), "jaccard-sets")
    nodes = sets.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.min("row").alias("row"), F.max("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
    members = families(document_fragments(docs, words, percent)).join(nodes, "node")
    # Rows may repeat an id: the set's hash picks the text that belongs to the node.
    texts = document_texts(docs, words, members.select("row", "node", "family", "copies", "n_shingles"))
    links = stored(similar_sets(stored(texts, "jaccard-members"), words, percent), "jaccard-links")
    roots = components(links.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = roots.join(nodes.select("node", "first"), "node")
    classes = linked.groupBy("root").agg(F.min("first").alias("class"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = linked.join(classes, "root").join(counts, "node").select("node", "class", "links")
    return (sets.join(nodes.select("node", "first", "copies"), "node", "left").join(found, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("class", "first")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.when(F.col("n_shingles") > 0, F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                    .otherwise(0).cast("long").alias("n_links")))


def document_texts(docs: DataFrame, words: int, members: DataFrame) -> DataFrame:
    """Add to each member one text that has its set."""
    def own(batches):
        for batch in arrow_slices(batches):
            table = pa.Table.from_batches([batch])
            right = [set_hash(x) == node for x, node in
                     zip(shingle_sets(batch.column(batch.schema.get_field_index("text")), words), table.column("node").to_pylist())]
            yield from table.filter(pa.array(right, pa.bool_())).to_batches()

    found = members.join(docs.select("row", "text"), "row").select("node", "family", "copies", "n_shingles", "text")
    return found.mapInArrow(own, found.schema).dropDuplicates(["node"])
