"""Reviews, check-ins and tips of a market, which is a main category or a state, year by year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import clean_state, parse_event_time, primary_category, ratio
from churnlens.operators.reviews import merge_repeated_reviews

EVENTS = ("reviews", "checkins", "tips")


def yearly_events(review: DataFrame, checkin: DataFrame, tip: DataFrame) -> DataFrame:
    """``business_id, year`` and the number of each kind of event with a usable date.

    Repeated reviews are merged, repeated check-in and tip rows count once, and a time
    listed twice in one check-in row counts twice.
    """
    times = {
        "reviews": merge_repeated_reviews(review, fields=("business_id",)).select("business_id", F.col("review_time").alias("time")),
        "checkins": checkin.distinct().select("business_id", F.explode(F.split("date", ", ", -1)).alias("date"))
        .select("business_id", parse_event_time("date").alias("time")),
        "tips": tip.distinct().select("business_id", parse_event_time("date").alias("time")),
    }
    counts = [df.filter(F.col("business_id").isNotNull() & F.col("time").isNotNull())
              .groupBy("business_id", F.year("time").alias("year"))
              .agg(*[(F.count("*") if c == kind else F.lit(0).cast("bigint")).alias(c) for c in EVENTS])
              for kind, df in times.items()]
    return reduce(DataFrame.unionByName, counts)


def activity_trend(business: DataFrame, events: DataFrame) -> DataFrame:
    """Events per main category and per state and year, and the change in reviews on the year before.

    Events are counted per business and year before they meet the listings, so a
    category or state with a third of all events costs no more than another.
    """
    listed = business.dropDuplicates(["business_id"]).select("business_id", F.array(
        F.struct(F.lit("category").alias("dimension"), primary_category("categories").alias("name")),
        F.struct(F.lit("state").alias("dimension"), clean_state("state").alias("name"))).alias("markets"))
    yearly = (events.join(listed, "business_id").select(F.explode("markets").alias("m"), "year", *EVENTS)
              .groupBy("m.dimension", "m.name", "year").agg(*[F.sum(c).alias(c) for c in EVENTS]))
    # Exactly the year before, not the latest year with events.
    before = F.sum("reviews").over(Window.partitionBy("dimension", "name").orderBy("year").rangeBetween(-1, -1))
    return yearly.withColumn("reviews_change", ratio(F.col("reviews"), before) - 1)
