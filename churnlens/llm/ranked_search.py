"""Ranked search: the best documents for each of many queries, by summed term scores.

Each task holds an inverted index of the documents it reads and answers every query on
it in two steps. The short lists of a query's terms are summed at once into accumulators.
These then take part as one more list, with its own highest score, when the long lists are
read document by document: lists whose highest scores together can't reach the k-th best
document so far are never walked, only looked up for documents that still have a chance.
What each task found best is ranked once more over all tasks.

A term is a run of digits, letters and characters beyond ASCII, with A to Z in lower case.
Its weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``; a document's score sums the weights of
the query's terms, repeats included, times their dampened number in the document. All
sums are whole numbers, so they don't depend on their order.

Defined results: null and empty texts have no terms and are never found. Equal scores go by
ascending key, nulls last. Repeated rows are documents of their own. Queries without a
term have no result. Queries are taken in blocks of bounded size, however many there are.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

#: Queries sent to the tasks at once, and documents whose scores are compared at once.
QUERIES, RUN = 5_000, 1_024
#: A query's shortest lists are summed while they hold at most this share of the documents together.
SHORT = 0.25
KEPT = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
TO_TERMS = bytes(c if c in KEPT else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text given in UTF-8."""
    return (text or b"").translate(TO_TERMS).split()


def counted(df: DataFrame, key: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """``key``, its number of terms ``n``, and (term number, times) pairs for the given terms."""
    shared = df.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for value in batch.column(1):
                all_terms = terms(value.as_py())
                times = Counter(map(shared.value.get, all_terms, repeat(-1)))
                times.pop(-1, None)
                lengths.append(len(all_terms))
                found.append(np.array(sorted(times.items()), "<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.binary())], ["key", "n", "found"])

    docs = df.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return docs.mapInArrow(run, f"key {dict(df.dtypes)[key]}, n long, found binary")


def documents_by_term(docs: DataFrame, number: int) -> np.ndarray:
    """How many documents hold each of ``number`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(number, np.int64)
        for batch in batches:
            held += np.bincount(pairs(batch.column(0).to_pylist())[:, 0], minlength=number)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "n"])

    sums = docs.select("found").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(number, np.int64)
    for row in sums:
        held[row["term"]] = row["n"]
    return held


def pairs(found: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(found), "<i4").reshape(-1, 2)


class Best:
    """The k best documents of one query so far; ``least`` is the score that a document needs to get in."""

    def __init__(self, k: int):
        self.k, self.least, self.rows = k, 1, []

    def add(self, scores: np.ndarray, keys: list) -> None:
        self.rows += zip((-scores).tolist(), (key is None for key in keys), keys, strict=True)
        self.rows.sort(key=lambda r: r[:2] if r[1] else r)
        del self.rows[self.k :]
        if len(self.rows) == self.k:
            self.least = max(1, -self.rows[-1][0])


class Index:
    """Inverted lists of some documents: for each term, the documents that hold it and what it adds to their scores."""

    def __init__(self, keys: list, lengths: np.ndarray, found: list[bytes], weights: np.ndarray, documents: int, total: int):
        self.keys = keys
        norm = 75 + (25 * lengths * documents) // max(total, 1)
        rows = pairs(found)
        doc = np.repeat(np.arange(len(keys)), [len(f) // 8 for f in found])
        term, times = rows[:, 0], rows[:, 1].astype(np.int64)
        order = np.argsort(term, kind="stable")
        self.doc = doc[order]
        self.gain = (weights[term] * ((1_000_000_000 * times) // (1000 * times + 12 * norm[doc])))[order]
        self.ends = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def postings(self, term: int, times: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.ends[term], self.ends[term + 1])
        return self.doc[at], self.gain[at] * times

    def search(self, query: dict[int, int], best: Best) -> None:
        lists = sorted((self.postings(*item) for item in query.items()), key=lambda x: len(x[0]))
        sizes = np.cumsum([len(docs) for docs, _ in lists])
        short = int(np.searchsorted(sizes, SHORT * len(self.keys), side="right"))
        long = lists[short:]
        if short:
            sums = np.zeros(len(self.keys), np.int64)
            for docs, gains in lists[:short]:
                sums[docs] += gains
            held = np.flatnonzero(sums)
            long.append((held, sums[held]))
        long = sorted(((int(gains.max()), docs, gains) for docs, gains in long if len(docs)), key=lambda x: x[0])
        bounds = np.cumsum([0, *(bound for bound, _, _ in long)])  # the most that the first i lists add together
        for start in range(0, len(self.keys), RUN):
            first = int(np.searchsorted(bounds[1:], best.least))  # the lists before it can't reach the best by themselves
            if first == len(long):
                return
            scores = np.zeros(RUN, np.int64)
            for _, docs, gains in long[first:]:
                low, high = np.searchsorted(docs, (start, start + RUN))
                scores[docs[low:high] - start] += gains[low:high]
            chosen = np.flatnonzero(scores)
            scores = scores[chosen]
            for i in range(first, -1, -1):
                likely = scores + bounds[i] >= best.least
                chosen, scores = chosen[likely], scores[likely]
                if not i or not len(chosen):
                    break
                _, docs, gains = long[i - 1]
                at = np.minimum(np.searchsorted(docs, chosen + start), len(docs) - 1)
                scores = scores + np.where(docs[at] == chosen + start, gains[at], 0)
            if len(chosen):
                best.add(scores, [self.keys[start + i] for i in chosen])


def search(df: DataFrame, key: str, text: str, queries: DataFrame, query_key: str, query_text: str, k: int = 20) -> DataFrame:
    """``query``, ``rank`` from 1, ``key`` and ``score`` of the ``k`` best documents for every query."""
    asked = queries.select(F.col(query_key).alias("query"), F.col(query_text).cast("binary").alias("text"))
    blocks = max(1, math.ceil(asked.count() / QUERIES))
    block = F.pmod(F.xxhash64("query", "text"), F.lit(blocks))
    out = None
    for i in range(blocks):
        found = best_documents(df, key, text, asked.filter(block == i), k)
        out = found if out is None else out.unionByName(found)
    return out


def best_documents(df: DataFrame, key: str, text: str, asked: DataFrame, k: int) -> DataFrame:
    queries = [(row["query"], Counter(terms(row["text"]))) for row in asked.collect()]  # at most a block of queries
    numbers = {term: i for i, term in enumerate(sorted({t for _, query in queries for t in query}))}
    docs = stored(counted(df, key, text, numbers))
    documents, total = docs.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in documents_by_term(docs, len(numbers)).tolist()], np.int64)
    asked_terms = [{numbers[t]: n for t, n in query.items()} for _, query in queries]
    shared = df.sparkSession.sparkContext.broadcast((weights, asked_terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked_terms = shared.value
        best = [Best(k) for _ in asked_terms]
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            keys, lengths, found = (column.to_pylist() for column in batch.columns)
            index = Index(keys, np.array(lengths, np.int64), found, weights, documents, total)
            for query, so_far in zip(asked_terms, best, strict=True):
                index.search(query, so_far)
        if kind is not None:
            rows = [(i, row[2], -row[0]) for i, so_far in enumerate(best) for row in so_far.rows]
            number, found_keys, scores = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(found_keys, kind), pa.array(scores, pa.int64())], ["number", "key", "score"])

    found = docs.mapInArrow(run, f"number int, key {dict(docs.dtypes)['key']}, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.col("key").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = df.sparkSession.createDataFrame([(i, q) for i, (q, _) in enumerate(queries)], f"number int, query {dict(asked.dtypes)['query']}")
    return ranked.join(F.broadcast(names), "number").select("query", "rank", "key", "score")
