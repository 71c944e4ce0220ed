"""Document rates that mix a corpus to target domain weights.

A document need not belong to one domain. A naive Bayes classifier, fitted on a
labelled table, gives each document a share in every domain. A document's tokens
count towards the domains by these shares, times its rate: how often the document
is to be used. Rates start at 1 and are moved by projected gradient steps on the
squared distance between the domains' expected tokens and their targets, never
below a least rate. Every step is one aggregate over all documents; its gradient
is scaled by the inverse of the domains' shared token mass, so few are needed.

Defined results: a null text counts as empty and has no tokens. A text without any
known word has the labelled table's domain shares. Rows that share a key are one
document. Domains without a target get a target of 0. With no labelled row or no
token, every rate is 1. Everything is built from SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

#: Labelled rows used by a fit at most, words kept, and domains allowed.
FIT_ROWS, WORDS, DOMAINS = 20_000, 2_048, 64
STEPS, CLOSE = 30, 1e-6


def words(text: Column) -> Column:
    return F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"\s+")


@dataclass(frozen=True)
class Domains:
    """Domain names, their shares of labelled rows, and each word's log probability in every domain."""

    names: list[str]
    shares: list[float]
    weights: list[tuple[str, list[float]]]


def fair_share(counts: list[int], most: int) -> float:
    """The number of rows that each domain may give so that all together give ``most``, where small ones give all they have."""
    for given, count in enumerate(sorted(counts)):
        if count * (len(counts) - given) >= most:
            return most / (len(counts) - given)
        most -= count
    return float("inf")


def fit_domains(labelled: DataFrame, text: str, domain: str, max_rows: int = FIT_ROWS) -> Domains:
    """Word statistics of the domains in at most ``max_rows`` different labelled texts, as many of each domain where it has them, chosen by a hash of their text."""
    rows = labelled.select(F.col(text).alias("text"), F.col(domain).cast("string").alias("domain")).filter("domain is not null")
    counts = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().orderBy("domain").limit(DOMAINS + 1).collect()}
    if len(counts) > DOMAINS:
        raise ValueError(f"more than {DOMAINS} domains")
    names = list(counts)
    if names:
        total = F.element_at(F.create_map(*(F.lit(x) for item in counts.items() for x in item)), F.col("domain"))
        place = F.pmod(F.xxhash64("text"), F.lit(1 << 53)) / (1 << 53) * total  # a row's expected place within its domain
        # Copies count once, and one task only sees texts that can be among the first: twice as many as asked for.
        near = rows.filter(place <= fair_share([*counts.values()], 2 * max_rows)).distinct()
        rows = near.orderBy(place, "domain").limit(max_rows)
    rows = stored(rows)
    sums = [F.count_if(F.col("domain") == n).alias(str(i)) for i, n in enumerate(names)]
    found = rows.select("domain", F.explode(words(F.col("text"))).alias("word")).filter("word != ''")
    common = found.groupBy("word").agg(F.count("*").alias("n"), *sums).orderBy(F.desc("n"), "word").limit(WORDS).collect()
    table = np.array([[r[str(i)] for i in range(len(names))] for r in common], float).reshape(-1, len(names)) + 0.5
    logs = np.log(table / table.sum(axis=0)) if len(table) else table
    logs = logs - logs.mean(axis=1, keepdims=True) if len(table) else logs
    return Domains(names, [n / sum(counts.values()) for n in counts.values()], [(r["word"], w) for r, w in zip(common, logs.tolist(), strict=True)])


def memberships(df: DataFrame, key: str, text: str, domains: Domains) -> DataFrame:
    """``key``, ``tokens`` and the document's share ``p0``, ``p1``, ... in each domain."""
    places = range(len(domains.names))
    schema = ", ".join(["word string", *(f"w{i} double" for i in places)])
    known = df.sparkSession.createDataFrame([(w, *logs) for w, logs in domains.weights], schema)
    found = df.select(key, F.explode(words(F.col(text))).alias("word")).join(F.broadcast(known), "word", "left")
    sums = found.groupBy(key).agg(F.count_if(F.col("word") != "").alias("tokens"), *(F.sum(f"w{i}").alias(f"s{i}") for i in places))
    logs = [F.coalesce(F.col(f"s{i}"), F.lit(0.0)) + float(np.log(domains.shares[i])) for i in places]
    most = F.greatest(*logs) if len(logs) > 1 else logs[0]
    raised = sums.select(key, "tokens", *(F.exp(x - most).alias(f"e{i}") for i, x in enumerate(logs)))
    total = reduce(Column.__add__, [F.col(f"e{i}") for i in places])
    return raised.select(key, "tokens", *((F.col(f"e{i}") / total).alias(f"p{i}") for i in places))


def tempered(totals: np.ndarray, power: float) -> np.ndarray:
    """Shares in proportion to a power of the totals: below 1, small domains gain."""
    raised = np.where(totals > 0, np.maximum(totals, 1e-300) ** power, 0.0)
    return raised / max(raised.sum(), 1e-300)


def rates(
    df: DataFrame, key: str, text: str, domains: Domains, targets: dict[str, float] | None = None, power: float = 0.7, least: float = 0.0
) -> DataFrame:
    """``key``, ``tokens``, ``shares`` (by domain) and ``rate`` of every document.

    ``targets`` weighs the domains; without it, each gets its present total to the
    given ``power``. The mix has as many tokens as the corpus, or, where ``least`` is
    above 0, enough that no domain as a whole falls below that rate.
    """
    if not domains.names:
        return df.select(key, F.size(F.array_remove(words(F.col(text)), "")).cast("long").alias("tokens"), F.expr("cast(map() as map<string,double>)").alias("shares"), F.lit(1.0).alias("rate"))
    if unknown := set(targets or ()) - set(domains.names):
        raise ValueError(f"targets for unknown domains: {sorted(unknown)}")
    places = range(len(domains.names))
    docs = stored(memberships(df, key, text, domains))
    shares = [F.col(f"p{i}") for i in places]
    now = np.array([x or 0.0 for x in docs.agg(*(F.sum(p * F.col("tokens")) for p in shares)).first()])
    weights = tempered(now, power) if targets is None else np.array([targets.get(n, 0.0) for n in domains.names], float)
    goal = weights / max(weights.sum(), 1e-300) * now.sum()
    goal *= max([1.0, *(least * now[goal > 0] / goal[goal > 0])]) if least else 1.0

    rate = start = F.lit(1.0)
    for _ in range(STEPS if now.sum() else 0):
        used = docs.withColumn("rate", rate)
        moving = F.col("tokens") * F.when((F.col("rate") > least) | (rate is start), 1.0).otherwise(0.0)
        mass = [F.sum(moving * shares[i] * shares[j]) for i in places for j in places if j <= i]
        got = [x or 0.0 for x in used.agg(*(F.sum(F.col("rate") * F.col("tokens") * p) for p in shares), *mass).first()]
        error = np.array(got[: len(places)]) - goal
        if np.abs(error).max() <= CLOSE * goal.sum():
            break
        shared = np.zeros((len(places), len(places)))
        shared[np.tril_indices(len(places))] = got[len(places) :]
        shared = shared + np.tril(shared, -1).T + 1e-9 * now.sum() * np.eye(len(places))
        step = np.linalg.solve(shared, error)
        rate = F.greatest(F.lit(least), rate - reduce(Column.__add__, [p * float(s) for p, s in zip(shares, step, strict=True)]))
    by_name = F.create_map(*(x for n, p in zip(domains.names, shares, strict=True) for x in (F.lit(n), p)))
    return docs.select(key, "tokens", by_name.alias("shares"), rate.alias("rate"))


def repeated(df: DataFrame, key: str, rated: DataFrame) -> DataFrame:
    """Use every row as often as its document's rate says: the whole part always, the rest by a hash of the key."""
    chance = F.pmod(F.xxhash64(key, F.lit("rate")), F.lit(1_000_000)) / 1_000_000
    times = rated.select(key, F.floor(F.col("rate") + chance).cast("int").alias("_times"))
    often = df.join(times, key).filter("_times > 0")
    return often.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*df.columns)
