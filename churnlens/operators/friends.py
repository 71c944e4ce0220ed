"""Churn among the friends of each member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import ratio


def friend_links(reviewer: DataFrame) -> DataFrame:
    """``user_id, friend``: every distinct friend that a member lists, without the member.

    Friends are separated by ``", "``; an empty item and ``None`` name nobody.
    """
    listed = F.explode(F.array_distinct(F.split("friends", ", ", -1)))
    links = reviewer.select("user_id", listed.alias("friend"))
    return links.filter(~F.col("friend").isin("", "None") & (F.col("friend") != F.col("user_id"))).distinct()


def friend_churn(reviewer: DataFrame, labels: DataFrame) -> DataFrame:
    """Friends of each member, how many of them review, and how many of those have churned.

    ``labels`` has ``user_id`` and ``churn_label`` of every reviewing user. A friend
    whom very many members list makes one large partition of links, which adaptive
    execution splits, as labels hold one row per user. Counts are combined before the
    last shuffle.
    """
    known = labels.select(F.col("user_id").alias("friend"), "churn_label")
    counts = friend_links(reviewer).join(known, "friend", "left").groupBy("user_id").agg(
        F.count("*").alias("friends"), F.count("churn_label").alias("friends_reviewing"),
        F.sum("churn_label").alias("friends_churned"))
    per_member = reviewer.select("user_id").distinct().join(counts, "user_id", "left")
    names = ("friends", "friends_reviewing", "friends_churned")
    filled = per_member.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names])
    return filled.withColumn("friends_churn_rate", ratio("friends_churned", "friends_reviewing"))
