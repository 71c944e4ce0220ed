"""The review event table: parsed times and merged repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens import params
from churnlens.functions.columns import parse_event_time, text_length
from churnlens.sources.workspace import ensure_checkpoint_dir

REVIEW_FIELDS = ("user_id", "business_id", "stars", "useful", "funny", "cool", "text")

# Keys that are broadcast at most, some 30 MB of them.
BROADCAST_IDS = 500_000


def with_review_time(review: DataFrame, source: str = "date", name: str = "review_time") -> DataFrame:
    """Add the parsed, zone-less review time (null for unusable dates)."""
    return review.withColumn(name, parse_event_time(source))


def merge_repeated_reviews(review: DataFrame, fields: Sequence[str] = REVIEW_FIELDS) -> DataFrame:
    """One row per ``review_id``: every field is the largest non-null value of its rows.

    Re-sent copies carry higher vote counts, so the maximum is the current
    review. The date becomes ``review_time``, the latest usable time among the
    copies. Only ``fields`` are carried, which lets the scan prune the rest
    (``text`` is by far the widest column). The aggregate combines copies
    before the shuffle, so a review delivered many times costs one row per task.
    """
    aggs = [F.max(c).alias(c) for c in fields]
    aggs.append(F.max(parse_event_time("date")).alias("review_time"))
    return review.groupBy("review_id").agg(*aggs)


def matching(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the stored, distinct ``keys``; null matches null.

    The keys are counted first: few are broadcast, so that ``df`` is only filtered where
    it is read, and many are joined by a shuffle.
    """
    wanted = keys.select(F.col(key).alias("_wanted"))
    if keys.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return df.join(wanted, F.col(key).eqNullSafe(F.col("_wanted")), "left_semi")


def merge_with_text_length(review: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``merge_repeated_reviews`` with ``text_length``, the code points of the merged text, instead of the text.

    Only a hash and a length of each text cross the shuffle. The merged rows are
    checkpointed; texts are read again only for reviews whose copies differ in
    them, as there the largest text decides.
    """
    ensure_checkpoint_dir(review.sparkSession)
    digest = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    merged = review.groupBy("review_id").agg(
        *[F.max(c).alias(c) for c in fields], F.max(parse_event_time("date")).alias("review_time"),
        F.max(text_length("text")).alias("text_length"),
        F.coalesce(F.min(digest) != F.max(digest), F.lit(False)).alias("_revised")).checkpoint()
    revised = merged.filter("_revised").drop("_revised", "text_length")
    once = merged.filter("NOT _revised").drop("_revised")
    if revised.isEmpty():
        return once
    texts = (matching(review, revised.select("review_id"), "review_id")
             .groupBy(F.col("review_id").alias("_id")).agg(text_length(F.max("text")).alias("text_length")))
    again = revised.join(texts, F.col("review_id").eqNullSafe(F.col("_id"))).drop("_id")
    return once.unionByName(again)


def review_failure_reason(lo: float = params.STARS_LO, hi: float = params.STARS_HI) -> F.Column:
    """Why a raw review row fails validation, or null when it passes."""
    time = parse_event_time("date")
    return (F.when(F.col("user_id").isNull(), F.lit("null user_id"))
            .when(F.col("business_id").isNull(), F.lit("null business_id"))
            .when(F.col("stars").isNull(), F.lit("null stars"))
            .when(~F.col("stars").between(lo, hi), F.lit("stars out of range"))
            .when(time.isNull(), F.lit("bad date")))
