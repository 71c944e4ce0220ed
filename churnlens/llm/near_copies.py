"""Groups of near-duplicate texts from fast similarity sketches.

A text's set holds its distinct shingles, runs of neighbouring words. Its sketch has
``BINS`` bins. In every round each shingle is hashed to one bin, and a bin keeps the
smallest value of the first round that reaches it; bins still empty after as many
rounds as there are bins are filled from all shingles. So every bin is filled, in
about ``n + BINS log BINS`` steps, and two sketches agree in each bin with a
probability equal to the sets' similarity.

Bands of ``BINS / BANDS`` bins are the keys under which texts meet; two texts of
similarity 0.8 miss each other with a probability near 1 in 100,000. Texts of equal
sets are one class from the start. The texts that share a key form a cluster around
its smallest member; inside, the full sets are compared from one linked text to
those not linked yet, and only the links that join them are returned. A cluster of
more than ``SHARE`` shingles is dealt over several tasks, every pair of parts
meeting in one of them. No text is capped or left out.

Defined results: letters A to Z count as lower case. A text with fewer words than a
shingle has one shingle, all its words. Null texts and texts without words have no
shingles and link with nothing. Rows without an id are left out.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import components
from churnlens.llm.storage import stored

BANDS, BINS, SHARE = 48, 336, 2_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.array_remove(F.split(lower, r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct hashes of all runs of ``width`` words, in order."""
    words = np.asarray(words).astype(np.int64).view(np.uint64)
    if not len(words):
        return words
    runs = max(1, len(words) - width + 1)
    found = np.zeros(runs, np.uint64)
    for i in range(min(width, len(words))):
        found = mixed(found * ODD + words[i : i + runs])
    return np.unique(found)


def sketch(found: np.ndarray) -> np.ndarray:
    """The filled bins of a set; a value holds the round in its upper 12 bits."""
    bins = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    start, batch = 0, max(1, int(1.2 * BINS * np.log(BINS) / len(found)))
    while start < BINS and bins.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(start, min(start + batch, BINS), dtype=np.uint64)[:, None]
        values = mixed(found[None] + (rounds + np.uint64(1)) * ODD)
        np.minimum.at(bins, (values % np.uint64(BINS)).ravel().astype(np.intp), ((rounds << np.uint64(52)) | (values >> np.uint64(12))).ravel())
        start += batch
    for empty in np.flatnonzero(bins == np.iinfo(np.uint64).max):
        turn = np.array([BINS + empty], np.uint64)
        bins[empty] = (turn << np.uint64(52)) | (mixed(found + (turn + np.uint64(1)) * ODD) >> np.uint64(12)).min()
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bins.reshape(BANDS, -1).T:
        keys = mixed(keys * ODD + column)
    return keys.view(np.int64)


def joined(sets: list[np.ndarray], share: int, out_of: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which pairs of similarity ``share / out_of`` or more connect."""
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    parts = np.split(numbers, np.cumsum(sizes)[:-1])
    marked = np.zeros(numbers.max() + 1, bool)
    left, linked = np.arange(len(sets)), []
    while len(left):
        if not linked:
            linked, left = [left[0]], left[1:]
            rest = np.concatenate([parts[i] for i in left]) if len(left) else None
        here = linked.pop()
        if not len(left):
            return
        marked[parts[here]] = True
        common = np.add.reduceat(marked[rest], np.r_[0, np.cumsum(sizes[left])[:-1]], dtype=np.int64)
        marked[parts[here]] = False
        near = out_of * common >= share * (sizes[here] + sizes[left] - common)
        if near.any():
            yield from ((here, other) for other in left[near])
            linked += left[near].tolist()
            left = left[~near]
            rest = np.concatenate([parts[i] for i in left]) if len(left) else None


def near_copies(df: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component``, the smallest key reachable over pairs of at least ``percent`` similarity."""
    words = df.filter(F.col(key).isNotNull()).select(F.col(key).alias("id"), word_hashes(F.col(text)).alias("words"))

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, found in zip(batch.id, (shingles(w, width) for w in batch.words), strict=True):
                if len(found):
                    sums = np.array([mixed(found).sum(), mixed(found ^ ODD).sum()], np.uint64).view(np.int64)
                    rows.append((key, len(found), *sums.tolist(), band_keys(sketch(found))))
                else:
                    rows.append((key, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "sum", "sum2", "bands"]).astype({"sum": "Int64", "sum2": "Int64"})

    schema = f"id {dict(df.dtypes)[key]}, n_shingles long, sum long, sum2 long, bands array<long>"
    texts = stored(words.mapInPandas(sketched, schema))
    classes = texts.filter("n_shingles > 0").groupBy("sum", "sum2").agg(F.min(F.struct("id", "n_shingles", "bands")).alias("one"))
    classes = classes.select("sum", "sum2", "one.*")

    met = classes.select("id", "n_shingles", F.explode("bands").alias("band"))
    hubs = met.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
    members = stored(met.join(hubs, "band").select("hub", "id", "n_shingles").distinct())
    parts = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / SHARE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, part).alias("p"), F.greatest(i, part).alias("q")))
    placed = members.join(parts, "hub").select("id", "hub", F.inline(others))

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch.hub, batch.p, batch.q, batch.id, batch.words, strict=True))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            ids, sets = zip(*((row[3], shingles(row[4], width)) for row in group), strict=True)
            if found := [(ids[a], ids[b]) for a, b in joined(list(sets), percent, 100)]:
                yield pd.DataFrame(found, columns=["a", "b"])

    meeting = ["hub", "p", "q"]
    source = df.select(F.col(key).alias("id"), F.col(text).alias("text")).join(placed, "id")
    dealt = source.repartition(*meeting).sortWithinPartitions(*meeting).select(*meeting, "id", word_hashes(F.col("text")).alias("words"))
    kind = dict(df.dtypes)[key]
    found = components(dealt.mapInPandas(verified, f"a {kind}, b {kind}"))

    reached = classes.select("sum", "sum2", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    reached = reached.select("sum", "sum2", F.coalesce("component", "id").alias("component"))
    return texts.join(reached, ["sum", "sum2"], "left").select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component"))
