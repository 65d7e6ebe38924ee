import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakesmith.llm import near_documents as module
from lakesmith.llm.near_documents import COLLISION, REGISTERS, near_documents, registers
from lakesmith.llm.tables import components
from lakesmith.llm.words import shingle_sets


def brute_force(rows, width, percent):
    """Component of every document by comparing all pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    part = {i: i for i in sets}

    def top(i):
        while part[i] != i:
            i = part[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((top(a), top(b)))
                part[high] = low
    return {i: (len(sets[i]), top(i)) for i in ids}


def made_up_documents(seed=5):
    """Invented word sequences: groups of near copies that differ in a few words, short and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for size, words, changes in ((60, 120, 4), (8, 40, 1), (5, 12, 1), (30, 300, 8), (3, 5, 0)):
        base = [word() for _ in range(words)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, changes)):
                copy[rng.randrange(words)] = word()
            rows.append(" ".join(copy))
    rows += [" ".join(word() for _ in range(rng.randint(1, 50))) for _ in range(60)]
    rows += [None, "", " \t\n ", "one", "ONE", "one two", "Two words\x0bhere", "two words here", "é É", "É É", "a " * 30000]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_components_match_comparison_of_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    for width in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_documents(docs, width).collect()}
        assert got == brute_force(rows, width, 80)


def test_a_common_passage_does_not_pair_all_its_texts(spark, monkeypatch):
    # Invented texts: all hold the same 60 words; most have 20 to 30 of their own, some few enough to be alike.
    passage = " ".join(f"p{i}" for i in range(60))
    own = [2 if i % 20 == 0 else 20 + i % 11 for i in range(400)]
    rows = [(i, passage + "".join(f" w{i}x{k}" for k in range(n))) for i, n in enumerate(own)]
    tried = []

    def counted(pairs, *args):
        tried.append(pairs.count())
        return estimated(pairs, *args)

    estimated = module.estimated
    monkeypatch.setattr(module, "estimated", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_force(rows, 5, 80)
    assert sum(tried) < 20 * len(rows)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_documents(empty).count() == 0
    text = "a b c d e f g"
    rows = [(None, text), (3, text), (3, text), (4, text), (5, None)]
    got = near_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (3, 3, True), (3, 3, True), (4, 3, False), (5, 5, True)
    ]


def test_a_low_estimate_does_not_lose_a_link(spark):
    # The texts share 80 of 100 shingles.  Their words are picked so that the sketches estimate 0.69.
    text = lambda end: " ".join([f"w12282x{i}" for i in range(84)] + [f"{end}12282x{i}" for i in range(10)])
    docs = spark.createDataFrame([(1, text("a")), (2, text("b"))], "doc_id long, text string")
    assert {r.component_id for r in near_documents(docs).collect()} == {1}


def test_every_text_of_a_repeated_id_links_it(spark):
    text = lambda start, end: " ".join([f"{start}{i}" for i in range(100)] + [end])
    rows = [(5, text("a", "x")), (5, text("b", "x")), (2, text("a", "y")), (3, text("b", "y")), (6, text("c", "x"))]
    got = near_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(2, 2), (3, 2), (5, 2), (5, 2), (6, 6)]


def test_sketches_estimate_similarity():
    words = [f"w{i}" for i in range(3000)]
    a, b = " ".join(words[:2700]), " ".join(words[300:])
    x, y = registers(shingle_sets(pa.array([a, b]), 1))
    estimate = (np.mean(x == y) - COLLISION) / (1 - COLLISION)
    assert abs(estimate - 0.8) < 4 * (0.16 / REGISTERS) ** 0.5


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (102, 101), (7, 7)]
    got = dict(components(spark.createDataFrame(path, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100, 102: 100}
