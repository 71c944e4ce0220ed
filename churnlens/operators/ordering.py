"""Global ranks and running totals without funnelling rows through one task.

A window with no partition key sorts everything in a single task. These helpers
instead range-partition on the ordering (plus a unique tiebreak, so even a value
shared by a third of the rows is split across tasks), number rows within each
range partition, and add the sizes of the earlier partitions. Those offsets come
from a table with one row per partition, so they stay small at any data size.

The numbered rows are checkpointed to the session's checkpoint folder, which
fixes the partition layout that the offsets describe: a recomputation after a
lost executor reads the same rows rather than re-sampling the range bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.sources.workspace import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _numbered(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c) for c in by] + list(order)
    numbered = (df.repartitionByRange(*keys)
                .sortWithinPartitions(*keys)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_mid", _POS_BITS))
                .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1))
                .drop("_mid"))
    return numbered.checkpoint(eager=True)


def global_rank(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (),
                name: str = "rank") -> DataFrame:
    """Add a 1-based row number over ``order`` within each ``by`` group.

    ``order`` must be a total order (end it with a unique key), as for
    ``row_number``; the result then equals ``row_number().over(...)``.
    """
    numbered = _numbered(df, by, order)
    group = [*by]
    first = numbered.groupBy("_part", *group).agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = first.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = numbered.join(offsets.select("_part", *group, "_offset", "_first"), ["_part", *group])
    out = out.withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
    return out.drop("_part", "_pos", "_offset", "_first")


def running_sums(df: DataFrame, order: Sequence[Column], columns: Sequence[str],
                 by: Sequence[str] = (), prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums of ``columns`` over ``order`` within ``by`` groups.

    Ties in ``order`` are summed in an arbitrary but fixed order, so give a
    total order when the running value of each row matters; cumulative values
    at the last row of a tie group do not depend on it.
    """
    numbered = _numbered(df, by, order)
    group = [*by]
    totals = numbered.groupBy("_part", *group).agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *group, *[
        F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in columns])
    inside = Window.partitionBy("_part", *group).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    out = numbered.join(offsets, ["_part", *group])
    out = out.select("*", *[(F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"{prefix}{c}") for c in columns])
    return out.drop("_part", "_pos", *[f"_o_{c}" for c in columns])
