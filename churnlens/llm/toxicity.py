"""Toxicity scores from a lexicon trie walked by Levenshtein automata.

``fit`` learns which words, and which word beginnings, mark texts labelled toxic.
They form a trie. A word is read once through the product of that trie and the
automaton of all strings one edit away, so ``1diot`` finds ``idiot`` without
trying every spelling. The product's states are made when first needed.

Every hit counts by how strongly its term marks toxic texts. A window of words
around it tells abuse from quotation: a hit between quotation marks, or close to a
word of reporting, counts a fifth. A logistic curve over the total and its density
turns the count into a score.

Defined results: null and empty texts score like a text without hits. Rows to learn
from need a text and a label of 0 or 1; with none of one kind, every score is the
share of label 1 (0 without any rows). Repeated rows score alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
#: Labelled rows that a fit uses at most, terms kept, and the least letters of a word beginning.
FIT_ROWS, TERMS, STEM = 20_000, 2_000, 4
#: What a misspelled and a quoted hit count; words on either side that can mark a quotation.
MISSPELLED, QUOTED, AROUND = 0.5, 0.2, 6
REPORTING = frozenset({"said", "says", "wrote", "quoted", "quote", "called", "word", "term"})
QUOTES = "\"“”«»„"
#: Words whose result a worker remembers, and states of the product it keeps.
REMEMBERED, STATES = 500_000, 200_000


@dataclass
class Trie:
    """Terms by letter. ``weight`` is of a whole word that ends here, ``stem`` of any word that starts so."""

    below: dict[str, Trie] = field(default_factory=dict)
    weight: float = 0.0
    stem: float = 0.0
    depth: int = 0

    def add(self, term: str, weight: float, stem: bool) -> None:
        node = self
        for letter in term:
            node = node.below.setdefault(letter, Trie(depth=node.depth + 1))
        if stem:
            node.stem = weight
        else:
            node.weight = weight


class Product:
    """The trie and the one-edit automaton read together; a state is a set of (node, edits so far)."""

    def __init__(self, terms: list[tuple[str, float, bool]]):
        self.root = Trie()
        for term in terms:
            self.root.add(*term)
        self.reset()

    def reset(self) -> None:
        self.steps: list[dict[str, int]] = []
        self.members: list[list[tuple[Trie, int]]] = []
        self.ends: list[float] = []
        self.stems: list[float] = []
        self.numbers: dict[frozenset, int] = {}
        self.number([(self.root, 0)])

    def number(self, members: list[tuple[Trie, int]]) -> int:
        """The state of these members and what follows from leaving out one letter of a term; -1 if none is left."""
        best: dict[int, tuple[Trie, int]] = {}
        for node, edits in [*members, *((child, 1) for node, edits in members if not edits for child in node.below.values())]:
            if id(node) not in best or edits < best[id(node)][1]:
                best[id(node)] = (node, edits)
        if not best:
            return -1
        key = frozenset((i, edits) for i, (_, edits) in best.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.steps)
            self.steps.append({})
            self.members.append([*best.values()])
            self.ends.append(max((n.weight * (MISSPELLED if e else 1) for n, e in best.values() if not e or n.depth > STEM), default=0.0))
            self.stems.append(max(n.stem for n, e in best.values() if not e) if any(not e for _, e in best.values()) else 0.0)
        return self.numbers[key]

    def step(self, state: int, letter: str) -> int:
        reached = []
        for node, edits in self.members[state]:
            if letter in node.below:
                reached.append((node.below[letter], edits))
            if not edits:
                reached += [(child, 1) for child in node.below.values()] + [(node, 1)]
        self.steps[state][letter] = to = self.number(reached)
        return to

    def weight(self, word: str) -> float:
        """How strongly the best matching term marks toxic texts; 0 without a match."""
        state, found = 0, 0.0
        for letter in word:
            to = self.steps[state].get(letter)
            state = self.step(state, letter) if to is None else to
            if state < 0:
                return found
            found = max(found, self.stems[state])
        return max(found, self.ends[state])


class Scorer:
    """Finds and weighs the hits of whole texts."""

    def __init__(self, terms: list[tuple[str, float, bool]]):
        self.product = Product(terms)
        self.seen: set[str] = set()
        self.hits: dict[str, float] = {}

    def features(self, text: str) -> tuple[float, float]:
        """The weighted hits of a text, and their number in a hundred words; both as logarithms."""
        words = WORD.findall(text.lower())
        new = set(words) - self.seen
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
            self.hits.clear()
            new = set(words)
        if len(self.product.steps) > STATES:
            self.product.reset()
        self.seen |= new
        self.hits.update((w, weight) for w in new if (weight := self.product.weight(w)) > 0)
        found = [i for i, w in enumerate(words) if w in self.hits]
        if not found:
            return 0.0, 0.0
        quoted = self.quoted(text) if any(q in text for q in QUOTES) else Counter()
        total = 0.0
        for i in found:
            reported = not REPORTING.isdisjoint(words[max(0, i - AROUND) : i + AROUND + 1]) or quoted[words[i]] > 0
            quoted[words[i]] -= 1
            total += self.hits[words[i]] * (QUOTED if reported else 1)
        return math.log1p(total), math.log1p(100 * total / len(words))

    @staticmethod
    def quoted(text: str) -> Counter:
        """Words inside pairs of quotation marks that enclose few words."""
        spans = re.findall(rf"[{QUOTES}]([^{QUOTES}\n]{{1,200}})[{QUOTES}]", text.lower())
        return Counter(w for span in spans for w in WORD.findall(span) if len(WORD.findall(span)) <= 2 * AROUND)


@dataclass(frozen=True)
class Model:
    """Terms as (text, weight, whether a word beginning), and the curve's offset and two slopes."""

    terms: list[tuple[str, float, bool]]
    curve: tuple[float, float, float]


def fit(labelled: DataFrame, text: str, label: str, max_rows: int = FIT_ROWS) -> Model:
    """Learn from at most ``max_rows`` labelled rows, chosen by a hash of their text."""
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).filter("text is not null and label in (0, 1)")
    rows = rows.orderBy(F.xxhash64("text"), "label").limit(max_rows).repartition(4 * rows.sparkSession.sparkContext.defaultParallelism)
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        share = 1.0 if toxic else 0.0
        return Model([], (60.0 * (2 * share - 1), 0.0, 0.0))

    def distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words, label in zip(map(WORD.findall, batch.text.str.lower()), batch.label, strict=True):
                found = sorted(set(words))
                yield pd.DataFrame({"term": found, "toxic": label, "clean": 1 - label})

    words = rows.mapInPandas(distinct_words, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lengths = F.sequence(F.lit(STEM), F.least(F.length("term"), F.lit(STEM + 4)))
    stems = words.filter(F.length("term") >= STEM).select(F.explode(F.transform(lengths, lambda n: F.substring("term", F.lit(1), n))).alias("term"), "toxic", "clean")
    several = F.count_if(F.col("toxic") > 0) >= 3  # one word alone needs no common beginning
    stems = stems.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), several.alias("several")).filter("several").drop("several")
    marked = words.withColumn("stem", F.lit(False)).unionByName(stems.withColumn("stem", F.lit(True)))
    weight = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    best = marked.withColumn("weight", weight).filter(f"toxic >= 3 and weight > {math.log(8)}")
    best = best.orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term", "stem").limit(TERMS).collect()
    terms = sorted((r["term"], r["weight"], r["stem"]) for r in best)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(terms)
        for batch in batches:
            yield pd.DataFrame([scorer.features(t) for t in batch.text], columns=["total", "density"]).assign(label=batch.label.to_numpy())

    points = rows.mapInPandas(measured, "total double, density double, label int").toPandas()
    return Model(terms, logistic(points[["total", "density"]].to_numpy(), points["label"].to_numpy()))


def logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Offset and slopes by Newton's method with a light ridge."""
    x = np.column_stack([np.ones(len(features)), features])
    curve, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [1e-2] * features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ curve)
        curve += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, curve))


def score(text: Column, model: Model) -> Column:
    """The toxicity of a text, from 0 to 1."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model.terms)
        offset, total, density = model.curve
        for texts in batches:
            points = np.array([scorer.features(t or "") for t in texts], float).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(offset + points @ [total, density], -60, 60))))

    return scored(text)
