"""Global ranks, running sums and exact splits against brute force, on rows built here."""

import math
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens.operators.ordering import global_rank, running_sums
from churnlens.operators.split import stratified_split, time_split


def _rows(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    # a third of the rows share one value, as a hot key would
    data = [(f"k{i:05d}", rnd.choice(["a", "b"]), 7 if i % 3 == 0 else rnd.randint(0, 50), rnd.randint(0, 5))
            for i in range(n)]
    return spark.createDataFrame(data, "key string, g string, v long, w long")


def test_global_rank_equals_row_number(spark):
    df = _rows(spark).repartition(7)
    order = [F.col("v").desc(), F.col("key")]
    got = global_rank(df, order, by=["g"]).select("key", "rank").toPandas().set_index("key")["rank"]
    want = (df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
            .select("key", "rank").toPandas().set_index("key")["rank"])
    assert got.sort_index().tolist() == want.sort_index().tolist()


def test_running_sums_equal_cumulative_sums(spark):
    df = _rows(spark).repartition(5)
    got = running_sums(df, [F.col("v"), F.col("key")], ["w"]).select("key", "cum_w").toPandas()
    pdf = df.toPandas().sort_values(["v", "key"])
    pdf["want"] = pdf["w"].cumsum()
    merged = got.merge(pdf[["key", "want"]], on="key")
    assert (merged.cum_w == merged.want).all()


def test_stratified_split_sizes_and_stability(spark):
    df = _rows(spark, 1001)
    a = stratified_split(df.select("key", "g"), "key", "g", 0.15, 42)
    b = stratified_split(df.select("key", "g").repartition(11).orderBy(F.rand(5)), "key", "g", 0.15, 42)
    pa, pb = a.toPandas().set_index("key").sort_index(), b.toPandas().set_index("key").sort_index()
    assert (pa.split == pb.split).all()
    n = len(pa)
    t = math.ceil(15 * n / 100)
    test = pa[pa.split == "test"]
    assert len(test) == t
    counts = pa.groupby("g").size()
    held = test.groupby("g").size().reindex(counts.index, fill_value=0)
    floors = {g: (t * c) // n for g, c in counts.items()}
    assert all(held[g] - floors[g] in (0, 1) for g in counts.index)


def test_time_split_holds_out_the_latest(spark):
    df = _rows(spark, 500).select("key", F.when(F.col("w") == 0, None).otherwise(F.col("v")).alias("t"))
    out = time_split(df, "key", "t", 0.2).toPandas()
    hold = out[out.split == "holdout"]
    assert len(hold) == math.ceil(0.2 * len(out))
    pdf = out.sort_values(["t", "key"], na_position="first")
    assert set(pdf.key.tail(len(hold))) == set(hold.key)
    assert isinstance(pdf, pd.DataFrame)
