"""Operators for training data against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import math
import os
import random
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import (common, jaccard_join, licences, lm_scoring, merkle, mixing, neighbours, packing, sharding, token_blocks,
                         toxicity)

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "r", "sa", "vi", "p", "da")]


def prose(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_rows():
    """Nulls, empty and long texts, copies, near copies, repeated rows and repeated ids."""
    base = prose(1, 120).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 90, 9)]
    texts = [None, "", "  \n ", "one", "one", "Two words", "a  b\t c\n\n d ", "x" * 5000, prose(2, 4000), " ".join(base),
             " ".join(base), *near, *(prose(i, 60) for i in range(10, 30))]
    rows = [(i, x, f"s{i % 3}" if i % 5 else None) for i, x in enumerate(texts)]
    return [*rows, rows[8], rows[9], (None, "no id", "s1"), (3, "same id", "s2")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), "doc_id long, text string, source string").withColumn("part", F.lit("clash")).repartition(3)


@pytest.fixture(scope="module")
def tokenizers():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    return {x: (f"{folder}/{x}.json", Tokenizer.from_file(f"{folder}/{x}.json")) for x in ("word_bpe_49k", "byte_bpe_50k")}


def ids_of(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_packing_cuts_the_whole_stream(docs, tokenizers):
    path, tokenizer = tokenizers["word_bpe_49k"]
    pieces = sorted(packing.pack(docs, path, 1, window=64).collect(), key=lambda x: (x.sequence_id, x.offset))
    place = 0
    for x in pieces:
        assert (x.sequence_id, x.offset) == divmod(place, 64) and x.length == len(x.ids) // 4
        place += x.length
    whole = [i for x in pieces for i in np.frombuffer(x.ids, "<u4").tolist()]
    ends = [i + 1 for i, x in enumerate(whole) if x == 1]
    found = sorted(tuple(whole[a:b]) for a, b in zip([0, *ends], ends))
    assert found == sorted(tuple(ids_of(tokenizer, text, 1)) for _, text, _ in odd_rows())


def test_token_files_round_trip(docs, tokenizers):
    path, tokenizer = tokenizers["byte_bpe_50k"]
    rows = sorted(token_blocks.round_trip(docs, path).collect(), key=lambda x: x.start)
    assert [x.doc_id for x in rows if x.doc_id is not None] == sorted(x[0] for x in odd_rows() if x[0] is not None)
    assert [x.start for x in rows] == np.cumsum([0, *(x.n_tokens for x in rows)])[:-1].tolist()
    assert sorted((x.doc_id or -1, x.ids) for x in rows) == sorted(
        (i or -1, np.array(ids_of(tokenizer, text, 0), "<u4").tobytes()) for i, text, _ in odd_rows())


@pytest.mark.parametrize("values", [[7], [0, 0, 0], [5, 1 << 31, 6, 7] * 9, list(range(2500))])
def test_blocks_round_trip(values):
    data, starts = token_blocks.pack_ids(np.array(values))
    assert np.concatenate([token_blocks.unpack_block(data, at) for at in starts]).tolist() == values


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(docs, words, percent):
    rows = [(i, text) for i, text, _ in odd_rows() if i is not None and text != "same id"]
    sets = []
    for _, text in rows:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    linked = [{j for j, b in enumerate(sets) if j != i and a and 100 * len(a & b) >= percent * len(a | b)} for i, a in enumerate(sets)]
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        reached, new = {i}, {i}
        while new:
            new = set().union(*(linked[x] for x in new)) - reached
            reached |= new
        expected.append((doc_id, len(sets[i]), min(rows[x][0] for x in reached), len(linked[i])))
    found = jaccard_join.join_similar(docs.where("doc_id is not null and not text <=> 'same id'"), words, percent)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_sets_larger_than_a_tile_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 100)
    base = prose(3, 150)
    rows = spark.createDataFrame([(i, f"{base} end{i}") for i in range(4)], "doc_id long, text string")
    assert [x.n_links for x in jaccard_join.join_similar(rows, 3, 90).collect()] == [3] * 4


@pytest.mark.parametrize("words,percent,length", [(3, 90, 11), (5, 80, 8)])
def test_shortest_texts_that_one_more_word_leaves_similar(spark, words, percent, length):
    text = " ".join(WORDS[:length])
    rows = spark.createDataFrame([(1, text), (2, f"{text} more"), (3, " ".join(WORDS[-length:]))], "doc_id long, text string")
    found = {x.doc_id: (x.component_id, x.n_links) for x in jaccard_join.join_similar(rows, words, percent).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (3, 0)}


def test_shards(docs):
    rows = sharding.deal_to_shards(docs, "doc_id", [1.0] * 4).collect()
    assert all(x.shard == x.grown_shard or x.grown_shard == 4 for x in rows) and len(rows) == len(odd_rows())
    for shard in range(4):
        slots = sorted(x.slot for x in rows if x.shard == shard)
        assert slots == list(range(len(slots)))


def test_shard_weights(spark):
    counts = dict(spark.range(20000).groupBy(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0])).count().collect())
    assert abs(counts[1] / 20000 - 0.75) < 0.02


def test_mixing(spark, docs):
    tokens = mixing.estimated_tokens(F.col("text"))
    plan = mixing.source_plan(docs, tokens, max_repeats=2.0)
    repeats = [x.repeats for x in plan.collect()]
    assert min(repeats) == pytest.approx(1.0) and max(repeats) <= 2.0001
    mixed = mixing.mix(docs, plan, tokens)
    assert mixed.where("reading = 0").count() == len(odd_rows())
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    x = mixing.find_exponent(sources, target_entropy=0.8)
    powers = np.array([0.9, 0.09, 0.01]) ** x
    weights = powers / powers.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8, abs=1e-6)


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1500, 16))
    vectors[100:140] = vectors[100]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [math.nan] * 16), (5003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").where(neighbours.usable(F.col("vector")))
    queries = table.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    found = {}
    for x in neighbours.nearest(neighbours.build_index(table, 20), queries, 20).collect():
        found.setdefault(x.query_id, {})[x.vec_id] = x.score
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != query][:20]
        hits += len(set(best) & found[query].keys())
        assert len(found[query]) == 20
    assert hits >= 0.95 * 20 * 75


def test_queries_are_not_broadcast(spark):
    rows = [(i, x.tolist()) for i, x in enumerate(np.random.default_rng(2).normal(size=(600, 16)))]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    index = neighbours.build_index(table, 5)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")  # fewer bytes than the index has, more than the queries
    try:
        found = neighbours.nearest(index, table.where("vec_id < 3").withColumnRenamed("vec_id", "query_id"), 5)
        assert len(found.collect()) == 15
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_toxicity_on_held_out_rows(spark):
    def text(i):
        return prose(i, 50) + (" grumblefoul" * 2 if i % 4 == 0 else "") + " " + prose(-i, 20)
    rows = [(i, text(i), int(i % 4 == 0)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 900"), table)
    scored = toxicity.score(table.where("doc_id >= 900").unionByName(spark.createDataFrame([(-1, None, 0), (-2, "", 0)], table.schema)), model)
    assert all((x.score >= 0.7) == bool(x.toxic) for x in scored.collect())


def test_rare_toxic_words_are_learned():
    # Made-up words: one in a fifth of the toxic texts, one in a hundredth of them.
    def text(i):
        return f"{prose(i, 50)} {i:012d} {i:013d}" + (" grumblefoul" if i % 20 == 0 else " snarlwretch" if i % 400 == 4 else "")
    toxic, _ = toxicity.train_dictionaries((text(i), int(i % 4 == 0)) for i in range(8000))
    assert all(toxicity.START + word in toxic for word in (b"grumblefoul ", b"snarlwretch "))


def test_short_toxic_words_gain_as_well():
    # Made-up words of four to eleven letters, each in every tenth toxic text.
    foul = ["grux", "blorn", "snarlo", "wretchy", "grumblef", "snarlwretch"]
    rows = [(f"{prose(i, 50)} {i:012d} {i:013d} {foul[i // 4 % 6] if i % 4 == 0 else ''}", int(i % 4 == 0)) for i in range(2000)]
    found = toxicity.Windows(*toxicity.train_dictionaries(rows))
    assert min(found.gains(" ".join(foul))) >= 4 and max(found.gains(" ".join(x for x in WORDS if len(x) > 3))) < 3


def test_language_model_scores(spark):
    good, plain = ["sun sea sand shore"] * 40, ["tax form line item"] * 40
    rows = [(i, x, x in good) for i, x in enumerate(good + plain)] + [(98, "", None), (99, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    scores = {x.doc_id: x.score for x in lm_scoring.score(table, lm_scoring.train(table)).collect()}
    assert max(scores[i] for i in range(40)) < 0 < min(scores[i] for i in range(40, 80))
    assert scores[98] == scores[99] == 0


def test_language_models_count_every_word_and_pair(spark):
    texts = [f"w{i} w{i + 1} w{i}" for i in range(0, 120_000, 2)]
    rows = spark.createDataFrame([(i, x, i % 2 == 0) for i, x in enumerate([*texts, "once"])], "doc_id long, text string, target boolean")
    models = lm_scoring.train(rows)
    # Each even word stands twice; the odd ones and the last stand once and are unknown.
    assert models.words.count() == 60_001 and models.pairs.count() == 120_001
    found = lm_scoring.score(rows.where("doc_id < 2"), models).orderBy("doc_id").collect()
    assert found[0].score < 0 < found[1].score


def test_language_models_take_little_more_disk_than_the_texts(spark):
    # Made-up words, whose pairs hardly ever repeat: the costliest case for counting pairs.
    texts = [" ".join(f"w{x}" for x in random.Random(i).choices(range(5000), k=500)) for i in range(1200)]
    rows = spark.createDataFrame([(i, x, i % 2 == 0) for i, x in enumerate(texts)], "doc_id long, text string, target boolean")
    models = lm_scoring.train(rows)
    written = sum(os.path.getsize(x.removeprefix("file://")) for table in (models.words, models.pairs) for x in table.inputFiles())
    assert models.pairs.agg(F.sum("background")).first()[0] == 600_000
    assert written < 12 * 600_000


def test_stored_tables_leave_no_shuffle_files(spark):
    folder = Path(os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir()))
    before, counts = spark.conf.get(common.FREE_SHUFFLES), spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()

    def left_by(work):
        old = set(folder.glob("blockmgr-*/*/shuffle_*.data"))
        return work(), set(folder.glob("blockmgr-*/*/shuffle_*.data")) - old

    assert left_by(counts.collect)[1]
    table, files = left_by(lambda: common.stored(counts, "counts"))
    assert not files and table.count() == 7 and spark.conf.get(common.FREE_SHUFFLES) == before


def test_fingerprints(spark):
    text = "\n".join(prose(i, 12) for i in range(40))
    rows = [(text, text), (text, text.replace("\n", "\nnew ", 1)), (text, prose(99, 300)), ("", ""), ("", "x"), (None, "")]
    trees = spark.createDataFrame(rows, "a string, b string").select(
        "a", merkle.fingerprint(F.col("a")).alias("one"), merkle.fingerprint(F.col("b")).alias("two"))
    found = trees.select(merkle.likeness(F.col("one"), F.col("two")), F.size(merkle.changed_sections(F.col("one"), F.col("two")))).collect()
    assert found[0] == (1.0, 0) and 0.9 < found[1][0] < 1 and found[1][1] == 1 and found[2][0] < 0.1
    assert [x[0] for x in found[3:]] == [1.0, 0.0, 1.0]


def test_licences(spark):
    bsd = " ".join(licences.SENTENCES[x] for x in ("bsd-grant", "bsd-source", "bsd-binary"))
    cases = {"Some text\nReleased under the MIT License.": ["MIT"], bsd.replace(" this ", "\n  this "): ["BSD-2-Clause"],
             f"{bsd} {licences.SENTENCES['bsd-name']}": ["BSD-3-Clause"], "The MIT License is short.": [], "": [], None: []}
    rows = spark.createDataFrame([(x,) for x in cases], "text string")
    assert {x.text: x.licences for x in licences.scan(rows).collect()} == cases


MIT = """Copyright (c) 2020 A Name
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
APACHE = """# Copyright 2020 A Name
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
GNU = """    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU {}General Public License as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""


def test_wrapped_licence_notices(spark):
    bsd = "\n".join(f"  {i}. {licences.SENTENCES[x]}" for i, x in enumerate(("bsd-grant", "bsd-source", "bsd-binary")))
    cases = {
        MIT: ["MIT"], MIT.replace("Name\n", "Name\n\n"): ["MIT"], APACHE: ["Apache-2.0"],
        GNU.format(":", "", ",", 3): ["GPL-3.0-or-later"], GNU.format(";", "", ";", 2): ["GPL-2.0-or-later"],
        GNU.format(";", "Lesser ", ";", 2.1): ["LGPL-2.1-or-later"], GNU.format(":", "Affero ", ",", 3): ["AGPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
        "copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
        "which is available at https://www.eclipse.org/legal/epl-2.0/\n": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        f"{bsd}\n  3. Neither the name of Google Inc. nor the names of its\ncontributors may be used to endorse or promote products derived from\n"
        "this software without specific prior written permission.": ["BSD-3-Clause"],
        "This project is licensed under the GNU General Public License v2.0.": ["GPL-2.0-only"],
        "It is not released under the MIT License.": [], "Released under the MIT License with exceptions.": [], "." * 50_000 + " " * 50_000: []}
    rows = spark.createDataFrame([(x,) for x in cases], "text string")
    assert {x.text: x.licences for x in licences.scan(rows).collect()} == cases


def test_empty_tables(spark, docs, tokenizers):
    none = docs.limit(0)
    assert packing.pack(none, tokenizers["word_bpe_49k"][0], 1).count() == 0
    assert token_blocks.round_trip(none, tokenizers["byte_bpe_50k"][0]).count() == 0
    assert jaccard_join.join_similar(none).count() == 0
    assert sharding.deal_to_shards(none, "doc_id", [1.0]).count() == 0
    tokens = mixing.estimated_tokens(F.col("text"))
    assert mixing.mix(none, mixing.source_plan(none, tokens, max_repeats=2.0), tokens).count() == 0
    assert lm_scoring.score(none, lm_scoring.train(none.withColumn("target", F.lit(True)))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert neighbours.nearest(neighbours.build_index(vectors, 20), vectors.withColumnRenamed("vec_id", "query_id")).count() == 0
    assert toxicity.score(none, toxicity.train(none, none.withColumn("toxic", F.lit(1)))).count() == 0
