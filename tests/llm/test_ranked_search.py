"""Ranked search against scoring every document, on small made-up texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from churnlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


@pytest.mark.parametrize("block", [5000, 3])
def test_results_equal_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "QUERIES", block)
    monkeypatch.setattr(ranked_search, "RUN", 64)
    rng = np.random.default_rng(2)
    words = np.array([f"w{i}" for i in range(300)])
    texts = [None, "", "-- !", "É_w1 W1", "w1 " * 30_000, *[" ".join(words[rng.zipf(1.3, 40).clip(max=300) - 1]) for _ in range(600)]]
    texts += texts[5:30]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id long, text string, score int").repartition(3)
    asked = [(1, "w1 W1, w7 w90"), (2, None), (3, "nowhere"), (4, texts[8]), (5, "w1 w2 w3"), (6, "é w200 w201"), (6, "é w200 w201")]
    queries = spark.createDataFrame(asked, "rank int, key string")
    got = sorted(tuple(r) for r in ranked_search.search(docs, "id", "text", queries, "rank", "key", k=7).collect())

    held = {i: terms(t) for i, t in enumerate(texts)}
    documents, total = sum(1 for c in held.values() if c), sum(c.total() for c in held.values())
    with_term = Counter(t for c in held.values() for t in c)
    expected = []
    for query, text in asked:
        scores = []
        for i, c in held.items():
            norm = 75 + 25 * c.total() * documents // total
            gains = [n * math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t, n in terms(text).items() if t in c]
            scores += [(-sum(gains), i)] if sum(gains) else []
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:7], 1)]
    assert got == sorted(expected)


def test_no_documents_and_no_queries(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b")], "id long, text string")
    assert [r.key for r in ranked_search.search(docs, "id", "text", docs, "id", "text").orderBy("query", "rank").collect()] == [1, None, 1, None]
    assert ranked_search.search(docs.limit(0), "id", "text", docs, "id", "text").count() == 0
    assert ranked_search.search(docs, "id", "text", docs.limit(0), "id", "text").count() == 0
