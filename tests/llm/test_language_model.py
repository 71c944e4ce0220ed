"""Language model scores against plain counting, on small made-up texts."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm import language_model as lm


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), lm.END]


def test_scores_equal_plain_counts(spark):
    rng = np.random.default_rng(4)
    common = " ".join(rng.choice([f"w{i}" for i in range(30)], 40))
    texts = [None, "", " \n", "ÉTÉ a\x1cb\x85c", "x" * 5000, *[common] * 6, *[" ".join(rng.choice([f"w{i}" for i in range(400)], 50)) for _ in range(200)], common + " unseen"]
    rows = [(i, t, i % 5 != 1, "kept out") for i, t in enumerate(texts)] + [(7, common, True, None)]
    docs = spark.createDataFrame(rows, "id long, text string, learn boolean, found string")
    whole = lm.scores(docs, "id", "text", F.col("learn"), group=1000).orderBy("id", "score").collect()
    pieces = lm.scores(docs, "id", "text", F.col("learn"), piece=2000, group=1000).orderBy("id", "score").collect()
    assert len(whole) == len(rows)

    counts = Counter(w for _, t, learn, _ in rows if learn for w in tokens(t))
    total, different = sum(counts.values()), len(counts)
    for row, again in zip(whole, pieces, strict=True):
        said = tokens(texts[row.id])
        plain = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (different + 1))) for w in said)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(said), sum(counts[w] > 0 for w in said), total)
        assert math.isclose(row.base_score, plain, rel_tol=1e-9)
        assert row.score <= 0 and math.isclose(row.score, again.score, rel_tol=1e-9)
    repeated = [r for r in whole if texts[r.id] == common]
    assert all(r.score > r.base_score for r in repeated), "what many texts say is likelier than its words alone"
    assert lm.scores(docs.limit(0), "id", "text", F.col("learn")).count() == 0
    alone = lm.scores(docs, "id", "text", F.lit(False)).collect()
    assert {r.base_score for r in alone} == {0.0}


def test_the_filter_returns_each_count_within_its_level(spark):
    words = [(f"w{i}".encode(), int(n)) for i, n in enumerate(np.random.default_rng(1).zipf(1.5, 5000).clip(max=10**9))]
    counts = spark.createDataFrame(words, "word binary, n long")
    no_texts = spark.createDataFrame([], "text binary")
    built = lm.filter_parts(counts, no_texts, 4).cache()
    table = lm.Words()
    table.read([b" ".join(w for w, _ in words)])
    known = np.zeros(len(words), int)
    for part in lm.pieces(built, 4, 1000):
        known += part.probe(table.hashes[: len(words)])
    exact = lm.levels(np.array([n for _, n in words]))
    assert (known >= exact).all() and (known > exact).mean() < 0.05
