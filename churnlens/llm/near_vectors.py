"""Links between close embeddings, found with an inverted multi-index.

Vectors are scaled to length 1 and cut in halves. Each half has its own codebook, and
the two nearest codewords name a vector's cell in the product grid. A search visits
cells in the order of a lower bound on how close they can come: a point in another
cell lies beyond the plane halfway between its codeword and the nearest one. It ends
at the bound within which the wanted share of searches in a sample met all their
partners, and as many met a partner drawn just close enough, since the partners in a
sample are mostly those of large tight groups; for a share of 1, at the bound beyond which no partner can lie. What the
visited cells hold is compared in double precision.

Only vectors of equal label are compared. Equal vectors are one class from the start.
A crowded cell is split over tasks, and each search visits every part of it. The
vectors themselves move only to the cells where they are compared. A link that only
one end's search finds counts for both ends.

Defined results: vectors that are null, zero, or hold null or non-finite numbers link
with nothing, and so do vectors without a label. Vectors of different lengths have
different labels in effect. Rows need a distinct id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import chain, groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import components
from churnlens.llm.storage import stored

#: Vectors that the index is fitted on at most, and those of them that search the others to measure recall.
FIT_ROWS, TRIED = 20_000, 2_000
#: Vectors for each cell on average, residents of a cell for each task, and vectors handled at once.
CELL, PART, CHUNK = 256, 4096, 512


def codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``points`` by k-means from evenly spaced starts."""
    points = np.unique(points, axis=0)
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        for i in range(len(centres)):
            if (nearest == i).any():
                centres[i] = points[nearest == i].mean(axis=0)
    return np.unique(centres, axis=0)


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return np.maximum((points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T, 0)


def bounds(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, and the squared distance that it keeps at least from every other centre's cell."""
    far = distances(points, centres)
    nearest = far.argmin(axis=1)
    apart = np.sqrt(distances(centres, centres))[nearest]
    gap = far - far.min(axis=1, keepdims=True)
    return nearest, np.where(apart > 0, (gap / (2 * np.maximum(apart, 1e-12))) ** 2, 0.0)


def visited(first: np.ndarray, second: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Cells in ascending order of their bound, walking both sorted half bounds together, up to ``limit``."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}
    while heap and heap[0][0] <= limit:
        _, a, b = heappop(heap)
        yield int(rows[a]), int(columns[b])
        for c, d in ((a + 1, b), (a, b + 1)):
            if c < len(rows) and d < len(columns) and (c, d) not in seen:
                seen.add((c, d))
                heappush(heap, (first[rows[c]] + second[columns[d]], c, d))


def units(vectors: Iterable[np.ndarray]) -> np.ndarray:
    """Vectors of equal length, other than zero, as rows of length 1."""
    points = np.stack([np.asarray(v, float) for v in vectors])
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.sqrt((points**2).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Index:
    """The codebooks of both halves, and the bound at which a search ends."""

    halves: tuple[np.ndarray, np.ndarray]
    limit: float

    def bounds(self, points: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        cut = points.shape[1] // 2
        return bounds(points[:, :cut], self.halves[0]), bounds(points[:, cut:], self.halves[1])

    def cell(self, first: int, second: int) -> int:
        return int(first) * len(self.halves[1]) + int(second)


def fitted(points: np.ndarray, labels: np.ndarray, size: int, cosine: float, recall: float) -> Index:
    """An index with ``size`` codewords a half whose searches reach ``recall`` among ``points``."""
    cut = points.shape[1] // 2
    farthest = 2 - 2 * cosine + 1e-9
    index = Index((codebook(points[:, :cut], size) if cut else np.zeros((1, 0)), codebook(points[:, cut:], size)), farthest)
    if recall >= 1:
        return index
    tried = points[:TRIED]
    (i, _), (j, _) = index.bounds(points)
    (_, first), (_, second) = index.bounds(tried)
    needed = []
    for at, point in enumerate(tried):
        near = (points @ point >= cosine) & (labels == labels[at])
        near[at] = False
        if near.any():
            needed.append((first[at, i[near]] + second[at, j[near]]).max())
    aside = np.random.default_rng(0).normal(size=tried.shape)
    aside -= (aside * tried).sum(axis=1, keepdims=True) * tried
    drawn = cosine * tried + np.sqrt(1 - cosine**2) * aside / np.maximum(np.sqrt((aside**2).sum(axis=1, keepdims=True)), 1e-12)
    (i, _), (j, _) = index.bounds(drawn)
    every = np.arange(len(tried))
    limit = max(float(np.quantile(x, recall)) for x in (needed, first[every, i] + second[every, j]) if len(x))
    return Index(index.halves, min(farthest, limit + 1e-9))


def missed(near: np.ndarray, weights: np.ndarray, cells: np.ndarray, visitors: dict[int, list[int]]) -> np.ndarray:
    """How many vectors found each resident whose own cell the resident doesn't visit: its search can't find them."""
    counts = np.zeros(near.shape[1], int)
    for cell in np.unique(cells[near.any(1)]):
        rows = cells == cell
        sums = weights[rows] @ near[rows]
        sums[visitors.get(int(cell), [])] = 0
        counts += sums
    return counts


def linked(near: np.ndarray, ids: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link of every vector involved to the smallest id of its group here."""
    rows, columns = near.any(1), near.any(0)
    near, ids, own = near[np.ix_(rows, columns)], ids[columns], own[rows]
    if not len(own):
        return own, own
    top = np.iinfo(np.int64).max
    residents_to, searches_to = ids.copy(), own.copy()
    while True:
        now = np.minimum(searches_to, np.where(near, residents_to, top).min(1))
        back = np.minimum(residents_to, np.where(near, now[:, None], top).min(0))
        if (now == searches_to).all() and (back == residents_to).all():
            return np.concatenate([own, ids]), np.concatenate([now, back])
        searches_to, residents_to = now, back


def near_vectors(df: DataFrame, key: str, vector: str, label: str, cosine: float, recall: float = 0.99, codewords: int | None = None) -> DataFrame:
    """``key`` (an integer), ``n_links`` and ``component``, the smallest key reachable over links of at least ``cosine``.

    ``codewords`` of each half follow the number of vectors unless given, so that cells stay small.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"))
    numbers = F.col("vector").cast("array<double>")
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    good = rows.filter(usable).withColumn("n", F.size("vector"))
    totals = {r["n"]: r["count"] for r in good.groupBy("n").count().collect()}
    sample = good.select("label", "vector", "n").orderBy(F.xxhash64("id")).limit(FIT_ROWS).toPandas()
    indexes = {}
    for n, total in totals.items():
        own = sample[sample.n == n]
        points, at = np.unique(units([*own.vector, np.eye(1, n)[0]]), axis=0, return_index=True)
        order = np.argsort(at)
        size = codewords or min(int(np.ceil(np.sqrt(total / CELL))), FIT_ROWS // 20)
        indexes[n] = fitted(points[order], np.array([*own.label, ""])[at[order]], size, cosine, recall)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, part in batch.groupby("n"):
                index, own, cells = indexes[n], [], []
                for start in range(0, len(part), CHUNK):
                    (i, first), (j, second) = index.bounds(units(part.vector.iloc[start : start + CHUNK]))
                    own += [index.cell(*ij) for ij in zip(i, j, strict=True)]
                    cells += [[index.cell(*ij) for ij in visited(*halves, index.limit)] for halves in zip(first, second, strict=True)]
                yield part.drop(columns="vector").assign(own=own, cells=cells)

    sums = {"sum": F.xxhash64(numbers, "label"), "sum2": F.xxhash64(F.lit(1), "label", numbers)}
    spots = stored(good.withColumns(sums).mapInPandas(placed, "id long, label string, n int, sum long, sum2 long, own int, cells array<int>"))
    one = F.min(F.struct("id", "label", "n", "own", "cells")).alias("one")
    classes = stored(spots.groupBy("sum", "sum2").agg(one, F.count("*").alias("copies")).select("sum", "sum2", "one.*", "copies"))

    cell, meeting = ["label", "n", "cell"], ["label", "n", "cell", "part"]
    parts = classes.groupBy("label", "n", F.col("own").alias("cell")).agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    visit = F.explode(F.transform("cells", lambda c: F.struct(c.alias("cell"), F.when(c == F.col("own"), F.col("cells")).alias("cells"))))
    visits = classes.select("id", "copies", "label", "n", "own", visit.alias("visit")).select("id", "copies", "label", "n", "own", "visit.*").join(parts, cell)
    lives = (F.col("cell") == F.col("own")) & (F.col("part") == F.pmod(F.xxhash64("id"), F.col("parts")))
    visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(*meeting, "id", "copies", "own", F.when(lives, F.col("cells")).alias("cells"), (~lives).alias("guest"))
    dealt = rows.select("id", "vector").join(visits, "id").repartition(*meeting).sortWithinPartitions(*meeting, "guest")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, group in groupby(rows, key=lambda row: (row.label, row.n, row.cell, row.part)):
            held, guests = [], iter(())
            for row in group:  # residents come first
                if row.guest:
                    guests = chain([row], group)
                    break
                held.append(row)
            if not held:
                continue
            ids, weights, residents = np.array([r.id for r in held]), np.array([r.copies for r in held]), units(r.vector for r in held)
            visitors: dict[int, list[int]] = {}
            for at, r in enumerate(held):
                for c in r.cells:
                    visitors.setdefault(int(c), []).append(at)
            searches = chain(held, guests)
            while chunk := list(islice(searches, CHUNK)):
                keys = np.array([r.id for r in chunk])
                near = (units(r.vector for r in chunk) @ residents.T >= cosine) & (keys[:, None] != ids)
                back = missed(near, np.array([r.copies for r in chunk]), np.array([r.own for r in chunk]), visitors)
                a, b = linked(near, ids, keys)
                keys, found = np.concatenate([keys, ids]), np.concatenate([near @ weights, back])
                keys, found = keys[found > 0], found[found > 0]
                yield pd.DataFrame({"a": np.concatenate([keys, a]), "b": np.concatenate([keys, b]), "found": np.concatenate([found, np.zeros(len(a), int)])})

    found = stored(dealt.select(*meeting, "guest", "id", "copies", "own", "cells", "vector").mapInPandas(compared, "a long, b long, found long"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("found").alias("found"))
    reached = components(found.filter("a != b").select("a", "b")).withColumnRenamed("node", "id")
    known = classes.select("sum", "sum2", "id", "copies").join(counts, "id", "left").join(reached, "id", "left")
    known = known.select("sum", "sum2", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    linked_rows = spots.select("id", "sum", "sum2").join(known, ["sum", "sum2"]).drop("sum", "sum2")
    return rows.select("id").join(linked_rows, "id", "left").select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
