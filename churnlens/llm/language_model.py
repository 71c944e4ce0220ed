"""Scores of texts under a word-pair language model kept in a log-frequency Bloom filter.

The filter holds counts of words and of word pairs, quantised by their logarithm: what was
counted c times enters it once for each level up to that of c. A reader probes level after
level until one is missing; the last one found gives the count. The filter takes about nine
bits an entry, is built part by part on the tasks, and goes to the workers in pieces of
bounded size; with more than one piece, texts are read once for each.

A word w after a word h has the probability ``k c(h w) / c(h)`` where the filter knows the pair, else
``(1 - k) p(w)``, with p(w) the word's share, half a count added. Counts of pairs are rounded down and
those of h up, so the probabilities after h don't add up to more than 1, but for pairs that the
filter holds by chance. The weight k depends on the level of h: it is the share of words after such
h whose pair would still be known with that one place taken out of the texts learnt from.

The plain score beside it sums log10 of exact word shares. Words that make up at least one in
500,000 of all are sent to the workers, so at most that many; all others are joined.

Words are what stands between ASCII white space, with A to Z in lower case; each text ends with
one more token. Defined results: there is one result row for each given row. A null text counts
as empty and has that token alone. Without texts to learn from, every plain share is 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

#: The token at the end of each text. No word holds a blank.
END = b" "
#: Counts that the filter starts from, and the step from one level of counts to the next.
LEAST, STEP = 2, 1.5
#: Probes for one level; a level that is missing passes all of them one time in 2 ** PROBES.
PROBES = 6
#: Most bytes of the filter sent to the workers at once, and entries counted in one group.
PIECE, GROUP = 256 << 20, 1 << 20
#: One in this many tokens makes a word frequent.
FREQUENT = 500_000
#: Characters read at once, and words and pairs remembered by a task.
SLICE, REMEMBERED, PAIRS = 4_000_000, 500_000, 3_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(0x9E3779B97F4A7C15) + second)


class Words(dict):
    """Numbers for the words that a task has met, with their hashes."""

    def __init__(self):
        self.names: list[bytes] = []
        self.hashes = np.empty(0, np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        return number

    def read(self, texts: list[bytes | None]) -> np.ndarray:
        """Word numbers of the texts, one after another."""
        tokens: list[bytes] = []
        for text in texts:
            tokens += (text or b"").lower().split()
            tokens.append(END)
        numbers = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        if new := self.names[len(self.hashes) :]:
            self.hashes = np.concatenate([self.hashes, pd.util.hash_array(np.array(new, dtype=object), categorize=False)])
        return numbers


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose last column has about ``SLICE`` bytes, or one row."""
    for batch in batches:
        sizes = np.array(pc.fill_null(pc.binary_length(batch.columns[-1]), 0), np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` in a table of one column of texts in UTF-8."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = Words(), np.zeros(0, np.int64)

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words.names, pa.binary()), pa.array(counts)], ["word", "n"])

        for some in slices(batches):
            found = np.bincount(words.read(some.column(0).to_pylist()), minlength=len(words.names))
            found[: len(counts)] += counts
            counts = found
            if len(counts) > REMEMBERED:
                yield out()
                words, counts = Words(), np.zeros(0, np.int64)
        yield out()

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def levels(counts: np.ndarray) -> np.ndarray:
    """The level of each count, 0 for those below ``LEAST``."""
    return np.where(counts < LEAST, 0, 1 + np.floor(np.log(np.maximum(counts, LEAST) / LEAST) / math.log(STEP) + 1e-9)).astype(np.int64)


def least_count(level: np.ndarray) -> np.ndarray:
    """The smallest count of a level, 0 for level 0."""
    return np.where(level > 0, np.ceil(LEAST * STEP ** (level - 1.0) - 1e-6), 0.0)


@dataclass
class Filter:
    """A piece of the filter: the bits of some parts, one after another, with each part's start and size (0: not here)."""

    bits: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """The level of each hash, 0 where it is missing or lies in another piece."""
        part = part_of(hashes, len(self.sizes))
        level = np.zeros(len(hashes), np.uint8)
        left = np.flatnonzero(self.sizes[part] > 0)
        at_level = 1
        while len(left):
            place, starts, sizes = spread(hashes[left], at_level), self.starts[part[left]], self.sizes[part[left]]
            for i in range(PROBES):
                at = starts + bit(place, i, sizes)
                there = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                left, place, starts, sizes = left[there], place[there], starts[there], sizes[there]
            level[left] = at_level
            at_level += 1
        return level


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes % np.uint64(parts)).astype(np.int64)


def spread(hashes: np.ndarray, level: int) -> np.ndarray:
    return mixed(hashes + np.uint64(level * 0xD1B54A32D192ED03 % 2**64))


def bit(place: np.ndarray, i: int, sizes: np.ndarray | int) -> np.ndarray:
    """The place of the i-th probe within its part."""
    return ((place >> np.uint64(32)).astype(np.int64) + i * ((place & np.uint64(0xFFFFFFFF)).astype(np.int64) | 1)) % sizes


def packed(hashes: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """Counted hashes as one row for each part that they belong to."""
    part = part_of(hashes, parts)
    order = np.argsort(part, kind="stable")
    part, hashes, counts = part[order], hashes[order], counts[order].astype("<f4")
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = [*starts[1:], len(part)]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(part[starts]),
            pa.array([hashes[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
        ],
        ["part", "hashes", "counts"],
    )


PACKED = "part long, hashes binary, counts binary"


def pair_counts(texts: DataFrame, parts: int) -> DataFrame:
    """Counted pairs of neighbouring tokens, packed; the first word of a text follows an end."""

    def counted(words: Words, numbers: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate([[words[END]], *numbers])
        pairs, n = np.unique(tokens[:-1] * len(words.names) + tokens[1:], return_counts=True)
        first, second = np.divmod(pairs, len(words.names))
        return packed(pair_hash(words.hashes[first], words.hashes[second]), n, parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, numbers = Words(), []
        for some in slices(batches):
            numbers.append(words.read(some.column(0).to_pylist()))
            if sum(map(len, numbers)) > PAIRS:
                yield counted(words, numbers)
                numbers = []
                if len(words) > REMEMBERED:
                    words = Words()
        if numbers:
            yield counted(words, numbers)

    return texts.mapInArrow(run, PACKED)


def filter_parts(counts: DataFrame, texts: DataFrame, parts: int) -> DataFrame:
    """``part``, its ``size`` in bits and its ``bits``, holding words of the table of counts and pairs of the texts."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                names = np.array(batch.column(0).to_pylist(), dtype=object)
                yield packed(pd.util.hash_array(names, categorize=False), np.array(batch.column(1)), parts)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        hashes, where = np.unique(np.frombuffer(b"".join(group.hashes), "<u8"), return_inverse=True)
        level = levels(np.bincount(where, np.frombuffer(b"".join(group.counts), "<f4")))
        size = int(math.ceil(level.sum() * PROBES / math.log(2) / 8)) * 8
        bits = np.zeros(size, bool)
        for at_level in range(1, int(level.max(initial=0)) + 1):
            place = spread(hashes[level >= at_level], at_level)
            for i in range(PROBES):
                bits[bit(place, i, size)] = True
        return pd.DataFrame({"part": group.part[:1], "size": size, "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    known = counts.filter(F.col("n") >= LEAST).select("word", "n").mapInArrow(words, PACKED)
    return known.unionByName(pair_counts(texts, parts)).groupBy("part").applyInPandas(build, "part long, size long, bits binary")


def pieces(built: DataFrame, parts: int, most: int) -> Iterator[Filter]:
    """The filter in pieces of at most ``most`` bytes, or of one part."""
    sizes = np.zeros(parts, np.int64)
    for row in built.select("part", "size").collect():
        sizes[row["part"]] = row["size"]
    piece, filled = np.zeros(parts, np.int64), 0
    for part in range(1, parts):
        filled += sizes[part - 1]
        over = filled + sizes[part] > most * 8
        piece[part] = piece[part - 1] + over
        filled = 0 if over else filled
    for number in range(piece[-1] + 1):
        here = np.where(piece == number, sizes, 0)
        low, high = (int(x) for x in np.flatnonzero(piece == number)[[0, -1]])
        rows = built.filter(F.col("part").between(low, high)).orderBy("part").select("bits").collect()
        yield Filter(np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8), np.cumsum(here) - here, here)


@dataclass
class Totals:
    """All tokens and different tokens learnt from, and the exact counts of frequent words."""

    tokens: int
    different: int
    frequent: dict[bytes, int]

    def share(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.different + 1))


#: Levels of the word before that have a weight of their own; the last one stands for all above.
CLASSES = 32
SUMS = {"n_tokens": pa.int64(), "n_known": pa.int64(), "plain": pa.float64(), "rare": pa.binary(), "logs": pa.float64(), "uses": pa.binary()}


class Reader:
    """What a task knows of the words that it has met: exact counts (-1: not frequent) and levels in the filter."""

    def __init__(self, part: Filter, totals: Totals):
        self.part, self.totals, self.words = part, totals, Words()
        self.counts, self.levels = np.empty(0, np.int64), np.empty(0, np.uint8)

    def read(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers, and for each its own level and that of the pair it ends."""
        numbers = self.words.read(texts)
        if new := self.words.names[len(self.counts) :]:
            self.levels = np.concatenate([self.levels, self.part.probe(self.words.hashes[len(self.counts) :])])
            self.counts = np.concatenate([self.counts, [self.totals.frequent.get(w, -1) for w in new]])
        hashes = self.words.hashes[numbers]
        before = np.concatenate([self.words.hashes[[self.words[END]]], hashes[:-1]])
        return numbers, np.stack([self.levels[numbers], self.part.probe(pair_hash(before, hashes))])

    def sums(self, numbers: np.ndarray, found: np.ndarray) -> list[pa.Array]:
        """The columns of ``SUMS`` for each text."""
        ends = np.flatnonzero(numbers == self.words[END])
        text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
        word, pair = found.astype(np.int64)
        before = np.concatenate([word[ends[:1]], word[:-1]])
        before[np.concatenate([[0], ends[:-1] + 1])] = word[ends[-1]]

        known = (pair > 0) & (before > 0)
        after = np.ceil(LEAST * STEP**before - 1e-6) - 1  # the largest count at that level
        chance = np.where(known, np.minimum(least_count(pair) / np.maximum(after, 1), 1.0), self.totals.share(least_count(word)))
        kind = text * CLASSES + np.minimum(before, CLASSES - 1)
        size = len(ends) * CLASSES
        uses = np.stack([np.bincount(kind[x], minlength=size).reshape(-1, CLASSES) for x in (known, ~known, known & (pair > 1))], axis=1)

        exact = self.counts[numbers]
        frequent = exact >= 0
        plain = np.where(frequent, np.log10(self.totals.share(np.maximum(exact, 0))), 0.0)
        rare = np.flatnonzero(~frequent)
        cuts = np.searchsorted(rare, [0, *(ends + 1)])
        names = [self.words.names[i] for i in numbers[rare].tolist()]
        columns = [
            np.diff(ends, prepend=-1),
            np.bincount(text, frequent, minlength=len(ends)).astype(np.int64),
            np.bincount(text, plain, minlength=len(ends)),
            [b" ".join(names[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)],
            np.bincount(text, np.log10(chance), minlength=len(ends)),
            [u.astype("<i4").tobytes() for u in uses],
        ]
        return [pa.array(c, kind) for c, kind in zip(columns, SUMS.values(), strict=True)]


def read_piece(df: DataFrame, part: Filter, totals: Totals, last: bool) -> DataFrame:
    """Add the levels that one piece of the filter knows to those ``found`` before; after the last, sum them up for each text."""
    shared: Broadcast = df.sparkSession.sparkContext.broadcast((part, totals))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(*shared.value)
        for some in slices(batches):
            key, learn, before, text = some.columns
            if not some.num_rows:
                continue
            numbers, found = reader.read(text.to_pylist())
            ends = np.flatnonzero(numbers == reader.words[END]) + 1
            if before[0].is_valid:
                found = found + np.concatenate([np.frombuffer(x, np.uint8).reshape(2, -1) for x in before.to_pylist()], axis=1)
            if last:
                yield pa.RecordBatch.from_arrays([key, learn, *reader.sums(numbers, found)], ["key", "learn", *SUMS])
            else:
                levels_found = [x.tobytes() for x in np.split(found, ends[:-1], axis=1)]
                yield pa.RecordBatch.from_arrays([key, learn, pa.array(levels_found, pa.binary()), text], ["key", "learn", "found", "text"])
            if len(reader.words) > REMEMBERED:
                reader = Reader(*shared.value)

    kind = dict(df.dtypes)["key"]
    sums = "n_tokens long, n_known long, plain double, rare binary, logs double, uses binary"
    return df.mapInArrow(run, f"key {kind}, learn boolean, {sums if last else 'found binary, text binary'}")


def class_weights(read: DataFrame) -> np.ndarray:
    """For each level of the word before, the share of pairs in the texts learnt from that are known without their own place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, CLASSES), np.int64)
        for batch in batches:
            sums += np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4").reshape(-1, 3, CLASSES).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(sums[2]), pa.array(sums[0] + sums[1])], ["level", "known", "n"])

    rows = read.filter("learn").select("uses").mapInArrow(run, "level long, known long, n long").groupBy("level").agg(F.sum("known"), F.sum("n")).collect()
    weights = np.full(CLASSES, 0.5)
    for level, known, n in rows:
        weights[level] = (known + 0.5) / (n + 1)
    weights[0] = 0.0  # the filter holds no pair after words that it doesn't know
    return weights


def scores(df: DataFrame, key: str, text: str, learn: F.Column, piece: int = PIECE, group: int = GROUP) -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row's text, learnt from the rows where ``learn`` holds."""
    docs = df.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.lit(None).cast("binary").alias("found"), F.col(text).cast("binary").alias("text"))
    texts = docs.filter("learn").select("text")
    counts = stored(word_counts(texts))
    tokens, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.filter(F.col("n") * FREQUENT >= tokens).toArrow()  # at most FREQUENT words
    totals = Totals(tokens, different, dict(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist(), strict=True)))

    parts = 1 << max(0, math.ceil(math.log2(max(tokens, 1) / group)))
    built = stored(filter_parts(counts, texts, parts))
    read, waiting = docs, None
    for part in pieces(built, parts, piece):
        if waiting is not None:
            read = stored(read_piece(read, waiting, totals, last=False))
        waiting = part
    read = stored(read_piece(read, waiting, totals, last=True).withColumn("row", F.monotonically_increasing_id()))

    weights = class_weights(read)
    with np.errstate(divide="ignore"):
        factors = np.stack([np.where(weights > 0, np.log10(weights), 0.0), np.log10(1 - weights), np.zeros(CLASSES)])

    @F.pandas_udf("double")
    def weighted(uses: pd.Series) -> pd.Series:
        return pd.Series((np.frombuffer(b"".join(uses), "<i4").reshape(-1, 3 * CLASSES) * factors.reshape(-1)).sum(axis=1))

    places = read.filter(F.length("rare") > 0).select("row", F.explode(F.split(F.col("rare").cast("string"), " ")).alias("word"))
    joined = places.join(counts.select(F.col("word").cast("string").alias("word"), "n"), "word", "left")
    share = (F.coalesce("n", F.lit(0)) + 0.5) / (tokens + 0.5 * (different + 1))
    rare = joined.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(share)).alias("rare_plain"))
    return read.join(rare, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("plain") + F.coalesce("rare_plain", F.lit(0.0))).alias("base_score"),
        (F.col("logs") + weighted("uses")).alias("score"),
    )
