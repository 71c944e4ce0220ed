"""Per-group selections, lookups and ranked top-k lists.

Top-1-per-group selections use ``row_number() <= k`` windows; Spark runs the
limit partially before the shuffle, so a group holding a third of all rows
still sends only k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens import params
from churnlens.functions.columns import parse_event_time
from churnlens.operators.reviews import merge_repeated_reviews


def top_per_group(df: DataFrame, key: Sequence[str], order: Sequence[Column], k: int = 1,
                  rank: str | None = None) -> DataFrame:
    """The first ``k`` rows of each ``key`` group under ``order`` (a total order)."""
    w = Window.partitionBy(*key).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return ranked.withColumnRenamed("_rn", rank) if rank else ranked.drop("_rn")


def latest_per_key(df: DataFrame, key: str, ts: str, tiebreak: str) -> DataFrame:
    """Each key's most recent row: latest ``ts``, ties to the smallest ``tiebreak``."""
    return top_per_group(df, [key], [F.col(ts).desc(), F.col(tiebreak)])


def modal_value_per_key(counts: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """Each key's most frequent value from per-(key, value) counts, ties to the smallest value."""
    return top_per_group(counts, [key], [F.col(count).desc(), F.col(value)])


def enrich(base: DataFrame, *others: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Chained left joins on ``key`` that keep every row of ``base``."""
    out = base
    for other in others:
        out = out.join(other, key, "left")
    return out


def lookup(df: DataFrame, dim: DataFrame, key: str, value: str, default: str, name: str | None = None) -> DataFrame:
    """Attach ``dim.value`` by ``key`` as ``name`` (default ``value``), ``default`` when unmatched or null."""
    name = name or value
    attached = df.join(dim.select(key, F.col(value).alias("_looked_up")), key, "left")
    return attached.withColumn(name, F.coalesce(F.col("_looked_up"), F.lit(default))).drop("_looked_up")


def restrict_to_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the id list (a semi join; ids never duplicate rows)."""
    return df.join(ids.select(key), key, "left_semi")


def filter_since(df: DataFrame, ts: str, cutoff) -> DataFrame:
    """Rows with ``ts >= cutoff``."""
    return df.filter(F.col(ts) >= cutoff)


def calendar_parts(df: DataFrame, ts: str, prefix: str = "") -> DataFrame:
    """Add year, month and ``yyyy-MM`` of ``ts``."""
    return df.withColumns({f"{prefix}year": F.year(ts), f"{prefix}month": F.month(ts),
                           f"{prefix}ym": F.date_format(ts, "yyyy-MM")})


def fill_missing(df: DataFrame, numeric=0, overrides: dict | None = None) -> DataFrame:
    """Replace nulls: ``numeric`` in every numeric column, or the ``overrides`` per named column."""
    if overrides:
        return df.na.fill(overrides)
    integral = [f.name for f in df.schema.fields if f.dataType.typeName() in ("byte", "short", "integer", "long")]
    fractional = [f.name for f in df.schema.fields if f.dataType.typeName() in ("float", "double")]
    return df.na.fill(int(numeric), subset=integral).na.fill(float(numeric), subset=fractional)


def latest_review_per_user(review: DataFrame) -> DataFrame:
    """Each user's most recent review: latest time, ties to the smallest review id.

    Rows of the chosen review id with that time give its largest business id.
    """
    timed = (review.select("user_id", "review_id", "business_id",
                           parse_event_time("date").alias("review_time"))
             .filter(F.col("user_id").isNotNull() & F.col("review_time").isNotNull()))
    per_review = timed.groupBy("user_id", "review_id", "review_time").agg(
        F.max("business_id").alias("business_id"))
    latest = latest_per_key(per_review, "user_id", "review_time", "review_id")
    return latest.select("user_id", "review_id", "business_id", "review_time")


def review_states(review: DataFrame, business: DataFrame) -> DataFrame:
    """Merged reviews with the state of their business as listed (``XX`` when null or absent).

    Reviews are first reduced to counts per (user, business), so the join with
    the business table carries one row per pair rather than per review.
    """
    merged = merge_repeated_reviews(review, fields=("user_id", "business_id"))
    pairs = (merged.filter(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
             .groupBy("user_id", "business_id").agg(F.count("*").alias("reviews")))
    listed = business.select("business_id", "state").dropDuplicates(["business_id"])
    return lookup(pairs, listed, "business_id", "state", params.UNKNOWN_STATE)


def home_state_per_user(review: DataFrame, business: DataFrame) -> DataFrame:
    """Each user's most-reviewed state, ties to the smallest state in binary order."""
    per_state = (review_states(review, business)
                 .groupBy("user_id", "state").agg(F.sum("reviews").alias("reviews_in_state")))
    home = modal_value_per_key(per_state, "user_id", "state", "reviews_in_state")
    return home.select("user_id", F.col("state").alias("home_state"), "reviews_in_state")


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` numbered 1..k.

    The limit runs as a per-partition top-k before anything is gathered; only
    the k survivors are numbered, so the final window is over k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def densify_months(counts: DataFrame, year: str = "year", month: str = "month",
                   value: str = "churned_count") -> DataFrame:
    """All twelve months of every year from the first to the last, zero where absent.

    The grid comes from the one-row bounds, exploded; it is empty when
    ``counts`` is empty.
    """
    bounds = counts.agg(F.min(year).alias("_lo"), F.max(year).alias("_hi"))
    grid = (bounds.select(F.explode(F.sequence("_lo", "_hi")).alias(year))
            .select(year, F.explode(F.sequence(F.lit(1), F.lit(12))).alias(month)))
    return (grid.join(counts, [year, month], "left")
            .select(F.col(year).cast("int"), F.col(month).cast("int"),
                    F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)))
