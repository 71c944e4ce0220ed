"""Churn judged at past dates: monthly history of the user base, and features as known at a snapshot.

Both read the reviews once, whatever the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens import params
from churnlens.functions.columns import date_lit, parse_event_time, ratio
from churnlens.operators.reviews import merge_with_text_length
from churnlens.operators.users import distinct_members


def first_days(first: date, last: date) -> list[date]:
    """The first day of every month from ``first`` to ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [date(m // 12, m % 12 + 1, 1) for m in months]


def quiet_spells(review: DataFrame, inactive_days: int = params.INACTIVE_DAYS) -> DataFrame:
    """``user_id, joined, since, until``: one row per user and day with a review.

    ``joined`` is the day of the user's first review and null on the other rows. The
    user counts as churned on the days after ``since`` up to ``until``, the day of the
    next review (null: none yet); both are null where the next review came in time.
    A user has at most one row a day before the window sorts them, so that even the
    busiest user stays small.
    """
    days = (review.select("user_id", F.to_date(parse_event_time("date")).alias("day"))
            .filter(F.col("user_id").isNotNull() & F.col("day").isNotNull()).distinct())
    own = Window.partitionBy("user_id").orderBy("day")
    following = F.lead("day").over(own)
    since = F.date_add("day", inactive_days)
    spells = days.select("user_id", F.when(F.lag("day").over(own).isNull(), F.col("day")).alias("joined"),
                         since.alias("since"), following.alias("until"))
    late = F.col("until").isNull() | (F.col("until") > F.col("since"))
    return spells.select("user_id", "joined", F.when(late, F.col("since")).alias("since"),
                         F.when(late, F.col("until")).alias("until"))


def churn_history(review: DataFrame, dates: Sequence[date], inactive_days: int = params.INACTIVE_DAYS) -> DataFrame:
    """Users, active and churned users at each of ``dates`` (at 00:00), and who changed sides.

    ``newly_churned`` and ``returned`` compare with the first day of the month before.
    Every spell becomes a +1 and a -1 on the calendar, and sums over earlier days give
    the counts at any date. The sums run over one row per calendar day.
    """
    spark = review.sparkSession
    asked = spark.createDataFrame([(d,) for d in sorted(set(dates))], "as_of date").withColumn(
        "before", F.add_months(F.trunc("as_of", "month"), -1))
    spells = quiet_spells(review, inactive_days)
    marks = spells.select(F.explode(F.array(
        F.struct(F.col("joined").alias("day"), F.lit(1).alias("users"), F.lit(0).alias("left"), F.lit(0).alias("back")),
        F.struct(F.col("since").alias("day"), F.lit(0).alias("users"), F.lit(1).alias("left"), F.lit(0).alias("back")),
        F.struct(F.col("until").alias("day"), F.lit(0).alias("users"), F.lit(0).alias("left"), F.lit(1).alias("back")),
    )).alias("m")).select("m.*").filter(F.col("day").isNotNull())
    probes = asked.select(F.explode(F.array("as_of", "before")).alias("day"), *[F.lit(0).alias(c) for c in ("users", "left", "back")])
    daily = marks.unionByName(probes).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("users", "left", "back")])
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = daily.select("day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("users", "left", "back")])

    # Spells that begin and end between the two compared days changed nothing on either.
    last = F.last_day(F.add_months(F.trunc("since", "month"), 1))
    unseen = (spells.filter(F.date_add("until", 1) <= last)
              .select(F.explode(F.sequence(F.date_add("until", 1), last)).alias("as_of"))
              .groupBy("as_of").agg(F.count("*").alias("unseen")))
    then = sums.select(F.col("day").alias("before"), F.col("left").alias("left_before"), F.col("back").alias("back_before"))
    at = (asked.join(sums.withColumnRenamed("day", "as_of"), "as_of").join(then, "before")
          .join(unseen, "as_of", "left").withColumn("unseen", F.coalesce("unseen", F.lit(0))))
    churned = F.col("left") - F.col("back")
    return at.select(
        "as_of", "users", (F.col("users") - churned).alias("active"), churned.alias("churned"),
        (F.col("left") - F.col("left_before") - F.col("unseen")).alias("newly_churned"),
        (F.col("back") - F.col("back_before") - F.col("unseen")).alias("returned"),
        ratio(churned, F.col("users")).alias("churn_rate"))


def features_at(review: DataFrame, reviewer: DataFrame, snapshots: Sequence[date],
                days: int = params.INACTIVE_DAYS) -> DataFrame:
    """Features of the users active in the ``days`` before each snapshot, as known on that day.

    ``will_churn`` is 1 when the user writes no review in the ``days`` from the
    snapshot on; nothing else looks past it. One aggregate over merged reviews
    computes every snapshot, so a user's reviews are combined before the shuffle.
    """
    merged = merge_with_text_length(review, ("user_id", "stars")).filter(
        F.col("user_id").isNotNull() & F.col("review_time").isNotNull())
    time = F.col("review_time")

    def known(snapshot: date) -> F.Column:
        day = date_lit(snapshot)
        start, past = day.cast("timestamp_ntz"), time < day.cast("timestamp_ntz")
        return F.struct(
            day.alias("snapshot"),
            F.when(F.count_if((time >= start) & (time < F.date_add(day, days).cast("timestamp_ntz"))) > 0, 0)
            .otherwise(1).alias("will_churn"),
            F.count_if(past).alias("reviews"),
            F.count_if(past & (time >= F.date_sub(day, days).cast("timestamp_ntz"))).alias("reviews_last_year"),
            F.datediff(day, F.max(F.when(past, time))).alias("days_since_last_review"),
            F.datediff(day, F.min(F.when(past, time))).alias("days_since_first_review"),
            F.avg(F.when(past, F.col("stars"))).alias("stars_mean"),
            F.avg(F.when(past, F.col("text_length"))).alias("avg_len"))

    per_user = merged.groupBy("user_id").agg(F.array(*[known(s) for s in snapshots]).alias("known"))
    rows = per_user.select("user_id", F.explode("known").alias("k")).select("user_id", "k.*").filter("reviews_last_year > 0")
    joined = distinct_members(reviewer).select("user_id", F.to_date(parse_event_time("member_since")).alias("_joined"))
    return rows.join(joined, "user_id", "left").select(
        "snapshot", "user_id", "will_churn", "reviews", "reviews_last_year", "days_since_last_review",
        "days_since_first_review", F.datediff("snapshot", "_joined").alias("account_age_days"), "stars_mean", "avg_len")
