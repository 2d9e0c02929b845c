"""Ranked search against scores worked out one by one."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import ranked_search

WORDS = [f"w{i}" for i in range(60)] + ["É", "é", "naïve", "x\x00y", "A", "a"]


def plain_terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda c: c[0].lower(), x) for x in found]


def plain_search(docs, queries, k):
    held = [(i, collections.Counter(plain_terms(x))) for i, x in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    for q, text in queries:
        scored = []
        for i, counts in held:
            m = 75 + 25 * counts.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in plain_terms(text) if counts[t])
            if score > 0:
                scored.append((-score, i))
        yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1))


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(4)
    texts = [" ".join(draw.choices(WORDS, range(1, len(WORDS) + 1), k=draw.choice([1, 5, 40, 41, 300]))) for _ in range(400)]
    texts += [texts[7]] * 60 + [None, "", "!?", " ".join(draw.choices(WORDS, k=30_000))]
    return list(enumerate(texts))


@pytest.mark.parametrize("block, together", [(8192, 256), (100, 3)])
def test_results_equal_a_plain_search(spark, documents, monkeypatch, block, together):
    monkeypatch.setattr(ranked_search, "QUERIES", together)
    if block != 8192:
        monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 500)
    queries = [(i, x) for i, x in documents[:9]] + [(20, None), (21, ""), (22, "unseen"), (23, "w1 w1 W1 unseen É")]
    rows = spark.createDataFrame(documents, "doc_id int, text string").withColumn("id", F.lit("clash"))
    items = spark.createDataFrame(queries + queries[:2], "item_id int, text string").withColumn("score", F.lit("clash"))
    got = ranked_search.search(ranked_search.build_index(rows.repartition(3)), items, k=20)
    assert sorted(map(tuple, got.collect())) == sorted(plain_search(documents, queries, 20))


def test_strata_that_cannot_matter_are_left_out(monkeypatch):
    import numpy as np
    strong = ranked_search._Postings(*(np.array(x) for x in ([0, 1], [9, 2], [2, 3], [0, 1, 2, 3, 4], [0, 1])))
    place, score = ranked_search._best([(strong, 2)], 2, 1)
    assert (place.tolist(), score.tolist()) == ([0], [18])
    place, score = ranked_search._best([(strong, 1)], 2, 4)
    assert (place.tolist(), score.tolist()) == ([0, 1, 2, 3], [9, 9, 2, 2])


def test_empty_tables(spark, documents):
    rows = spark.createDataFrame(documents[:5], "doc_id int, text string")
    items = rows.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(ranked_search.build_index(rows.limit(0)), items).count() == 0
    assert ranked_search.search(ranked_search.build_index(rows), items.limit(0)).count() == 0
