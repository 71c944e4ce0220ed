"""Reproducible train/test splits with exact sizes.

Stratified split: ``t = ceil(fraction * n)`` users are held out; each label
gets ``floor(t * share)`` and the leftover goes to the labels with the largest
remainders (ties to the smaller label). Within a label users are ordered by a
seeded hash of their key, so membership depends only on the seed and the key,
never on row order or partitioning.

The per-label rank is computed without a single-task window: users fall into
hash buckets, each bucket is ranked on its own, and bucket offsets come from a
table of (label, bucket) counts whose size is fixed by the bucket count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.ordering import global_rank

BUCKETS = 1024


def _exact(fraction: float) -> F.Column:
    # The fraction as an exact decimal, so ceil(0.15 * 100) is 15, not 16.
    d = Decimal(str(fraction))
    return F.lit(d).cast(f"decimal(38,{max(-d.as_tuple().exponent, 1)})")


def label_quotas(df: DataFrame, label: str, fraction: float) -> DataFrame:
    """Held-out users per label: exact total, largest remainder for the leftover."""
    counts = df.groupBy(label).agg(F.count("*").alias("_n_label"))
    whole = Window.partitionBy()
    with_total = counts.withColumn("_n", F.sum("_n_label").over(whole))
    with_total = with_total.withColumn("_t", F.ceil(_exact(fraction) * F.col("_n")).cast("bigint"))
    share = F.col("_t") * F.col("_n_label")
    base = with_total.withColumn("_floor", F.floor(share / F.col("_n")).cast("bigint")) \
                     .withColumn("_rem", share - F.col("_floor") * F.col("_n"))
    base = base.withColumn("_left", F.col("_t") - F.sum("_floor").over(whole))
    order = Window.orderBy(F.col("_rem").desc(), F.col(label))
    ranked = base.withColumn("_r", F.row_number().over(order))
    return ranked.select(label, (F.col("_floor") + (F.col("_r") <= F.col("_left")).cast("bigint"))
                         .alias("_quota"))


def stratified_split(df: DataFrame, key: str, label: str, fraction: float, seed: int = 42,
                     held_out: str = "test", kept: str = "train", column: str = "split") -> DataFrame:
    """Add ``column`` = ``held_out`` for an exact, label-proportional share of rows, else ``kept``.

    The per-label table of quotas has one row per label; its windows are over
    those few rows only.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(BUCKETS)))
    sizes = hashed.groupBy(label, "_b").agg(F.count("*").alias("_nb"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_nb").over(before), F.lit(0))).drop("_nb")
    inside = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = hashed.withColumn("_r", F.row_number().over(inside))
    ranked = ranked.join(F.broadcast(offsets), [label, "_b"]).join(
        F.broadcast(label_quotas(df, label, fraction)), label)
    chosen = F.col("_off") + F.col("_r") <= F.col("_quota")
    return (ranked.withColumn(column, F.when(chosen, F.lit(held_out)).otherwise(F.lit(kept)))
            .drop("_h", "_b", "_r", "_off", "_quota"))


def time_split(df: DataFrame, key: str, ts: str, fraction: float, held_out: str = "holdout",
               kept: str = "train", column: str = "split") -> DataFrame:
    """Hold out the last ``ceil(fraction * n)`` rows by ``ts`` (nulls first), then ``key``."""
    n = df.agg(F.count("*")).scalar()
    t = F.ceil(_exact(fraction) * n)
    ranked = global_rank(df, [F.col(ts).asc_nulls_first(), F.col(key)], name="_rank")
    return (ranked.withColumn(column, F.when(F.col("_rank") > n - t, F.lit(held_out)).otherwise(F.lit(kept)))
            .drop("_rank"))
