"""Business-level operators: review statistics, check-ins, quiet and rating-drop flags.

Reviews are reduced to one row per business before any join with the business
table, so the join is between two business-sized tables. The heavy business
(one holds a large share of all reviews) only meets partial aggregates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens import params
from churnlens.functions.columns import (
    clean_state, parse_calendar_day, parse_event_time, primary_category, ratio, token_count, ts_lit,
)
from churnlens.operators.relational import enrich
from churnlens.operators.reviews import merge_repeated_reviews
from churnlens.sources.schemas import BUSINESS_PROFILE_COLUMNS

STATS_COLUMNS = ("date_first", "date_last", "cnt_hist", "cnt_recent", "star_hist", "star_recent")

PROFILE_COLUMNS = (*BUSINESS_PROFILE_COLUMNS, *STATS_COLUMNS, "checkins_total",
                   "no_review_recent", "rating_drop", "churn_flag")

INACTIVITY_COLUMNS = ("business_id", "last_review_date", "churned", "state", "categories", "is_open",
                      "review_count", "stars", "open_date", "main_cat", "open_year")


def review_stats_from_merged(merged: DataFrame, as_of: datetime = params.AS_OF,
                             recent_days: int = params.RECENT_DAYS) -> DataFrame:
    """Six statistics per business from merged reviews with a usable time.

    Means are ``sum(stars) / rows``: a null rating adds 0 but still counts.
    ``star_recent`` is null without recent reviews.
    """
    recent = F.col("review_time") >= ts_lit(params.cutoff(as_of, recent_days))
    counted = merged.filter(F.col("business_id").isNotNull() & F.col("review_time").isNotNull())
    stats = counted.groupBy("business_id").agg(
        F.min("review_time").alias("date_first"),
        F.max("review_time").alias("date_last"),
        F.count("*").alias("cnt_hist"),
        F.count_if(recent).alias("cnt_recent"),
        F.coalesce(F.sum("stars"), F.lit(0.0)).alias("_sum_hist"),
        F.coalesce(F.sum(F.when(recent, F.col("stars"))), F.lit(0.0)).alias("_sum_recent"),
    )
    return stats.select(
        "business_id", "date_first", "date_last", "cnt_hist", "cnt_recent",
        ratio("_sum_hist", "cnt_hist").alias("star_hist"),
        ratio("_sum_recent", "cnt_recent").alias("star_recent"))


def business_review_stats(review: DataFrame, as_of: datetime = params.AS_OF,
                          recent_days: int = params.RECENT_DAYS) -> DataFrame:
    """Review statistics per business, repeated deliveries merged first."""
    merged = merge_repeated_reviews(review, fields=("business_id", "stars"))
    return review_stats_from_merged(merged, as_of, recent_days)


def checkin_totals(checkin: DataFrame) -> DataFrame:
    """Check-ins per business: items of each distinct packed list, summed.

    An exact repeated row counts once; a list split over two rows adds up.
    """
    return (checkin.select("business_id", "date").distinct()
            .groupBy("business_id")
            .agg(F.sum(token_count("date", ", ", 0)).cast("bigint").alias("checkins_total")))


def quiet_flag(date_last: Column, as_of: datetime = params.AS_OF,
               inactive_days: int = params.INACTIVE_DAYS) -> Column:
    """Last review more than ``inactive_days`` before ``as_of``; false when never reviewed."""
    return F.coalesce(date_last < ts_lit(params.cutoff(as_of, inactive_days)), F.lit(False))


def rating_drop_flag(cnt_hist: Column, cnt_recent: Column, star_hist: Column, star_recent: Column,
                     min_reviews: int = params.MIN_REVIEWS, min_drop: float = params.MIN_DROP) -> Column:
    """Enough reviews and either no recent review or a recent mean below the all-time mean.

    The comparison stays ``star_recent + min_drop < star_hist`` in doubles.
    """
    drop = (cnt_hist >= min_reviews) & ((cnt_recent == 0) | (star_recent + F.lit(min_drop) < star_hist))
    return F.coalesce(drop, F.lit(False))


def business_profile(business: DataFrame, review: DataFrame, checkin: DataFrame,
                     as_of: datetime = params.AS_OF, inactive_days: int = params.INACTIVE_DAYS,
                     recent_days: int = params.RECENT_DAYS, min_reviews: int = params.MIN_REVIEWS,
                     min_drop: float = params.MIN_DROP) -> DataFrame:
    """Every business row with its review statistics, check-ins and churn flags.

    ``churn_flag`` = open, quiet and rating drop. Businesses without reviews keep
    null statistics and false flags.
    """
    stats = business_review_stats(review, as_of, recent_days)
    base = business.select(*[clean_state("state").alias("state") if c == "state" else F.col(c)
                             for c in BUSINESS_PROFILE_COLUMNS])
    joined = enrich(base, stats, checkin_totals(checkin), key="business_id")
    quiet = quiet_flag(F.col("date_last"), as_of, inactive_days)
    drop = rating_drop_flag(F.col("cnt_hist"), F.col("cnt_recent"), F.col("star_hist"),
                            F.col("star_recent"), min_reviews, min_drop)
    flagged = joined.withColumns({"no_review_recent": quiet, "rating_drop": drop})
    flagged = flagged.withColumn("churn_flag", F.coalesce(F.col("is_open") == 1, F.lit(False))
                                 & F.col("no_review_recent") & F.col("rating_drop"))
    return flagged.select(*PROFILE_COLUMNS)


def quiet_businesses(business: DataFrame, review: DataFrame, as_of: datetime = params.AS_OF,
                     inactive_days: int = params.INACTIVE_DAYS) -> DataFrame:
    """Every business row with its last review time and whether it has gone quiet."""
    last = (review.filter(F.col("business_id").isNotNull())
            .groupBy("business_id").agg(F.max(parse_event_time("date")).alias("date_last")))
    return (business.select("business_id", "is_open").join(last, "business_id", "left")
            .select("business_id", "is_open", "date_last",
                    quiet_flag(F.col("date_last"), as_of, inactive_days).alias("no_review_recent")))


def rating_drop_businesses(business: DataFrame, review: DataFrame, as_of: datetime = params.AS_OF,
                           recent_days: int = params.RECENT_DAYS, min_reviews: int = params.MIN_REVIEWS,
                           min_drop: float = params.MIN_DROP) -> DataFrame:
    """Every business row with its review counts and the rating-drop flag."""
    stats = business_review_stats(review, as_of, recent_days)
    joined = business.select("business_id").join(stats, "business_id", "left")
    return joined.select(
        "business_id", "cnt_hist", "cnt_recent", "star_hist", "star_recent",
        rating_drop_flag(F.col("cnt_hist"), F.col("cnt_recent"), F.col("star_hist"),
                         F.col("star_recent"), min_reviews, min_drop).alias("rating_drop"))


def business_dimension_clean(business: DataFrame) -> DataFrame:
    """Reporting view of the business table: valid state or ``XX``, and the main category."""
    return business.select("business_id", clean_state("state").alias("state_clean"),
                           primary_category("categories").alias("main_cat"))


def _has_listed_opening(business: DataFrame) -> Column:
    """Scalar: whether any row lists an opening day (evaluated once, as a subquery)."""
    return business.agg((F.count("open_date") > 0).alias("any_open")).scalar()


def business_opening_year(business: DataFrame, review: DataFrame) -> DataFrame:
    """Opening year per business, by one rule for the whole table.

    If any row lists ``open_date`` its year is used everywhere (null when
    missing or malformed); otherwise the year of the business's first review.
    """
    first = (review.filter(F.col("business_id").isNotNull())
             .groupBy("business_id").agg(F.min(parse_event_time("date")).alias("_first")))
    listed = _has_listed_opening(business)
    joined = business.select("business_id", "open_date").join(first, "business_id", "left")
    return joined.select(
        "business_id",
        F.when(listed, F.year(parse_calendar_day("open_date"))).otherwise(F.year("_first"))
         .cast("int").alias("open_year"),
        F.when(listed, F.lit("open_date")).otherwise(F.lit("first_review")).alias("source"))


def business_inactivity(review: DataFrame, business: DataFrame, as_of: datetime = params.AS_OF,
                        inactive_days: int = params.INACTIVE_DAYS) -> DataFrame:
    """Every reviewed business id (orphans included) with its inactivity flag and listing.

    Only a null state becomes ``XX`` here. ``open_year`` follows the listed
    opening days when any output row has one, else the first review.
    """
    span = (review.filter(F.col("business_id").isNotNull())
            .groupBy("business_id").agg(F.min(parse_event_time("date")).alias("_first"),
                                        F.max(parse_event_time("date")).alias("last_review_date")))
    listing = business.select("business_id", "state", "categories", "is_open", "review_count",
                              "stars", "open_date")
    joined = span.join(listing, "business_id", "left")
    listed = joined.agg((F.count("open_date") > 0).alias("any_open")).scalar()
    cut = ts_lit(params.cutoff(as_of, inactive_days))
    return joined.select(
        "business_id", "last_review_date",
        F.when(F.col("last_review_date") < cut, 1).otherwise(0).cast("int").alias("churned"),
        F.coalesce(F.col("state"), F.lit(params.UNKNOWN_STATE)).alias("state"),
        "categories", "is_open", "review_count", "stars", "open_date",
        primary_category("categories").alias("main_cat"),
        F.when(listed, F.year(parse_calendar_day("open_date"))).otherwise(F.year("_first"))
         .cast("int").alias("open_year"))


def rating_drop_last_n(business: DataFrame, review: DataFrame, n: int = 5,
                       min_drop: float = params.MIN_DROP, as_of: datetime = params.AS_OF,
                       inactive_days: int = params.INACTIVE_DAYS) -> DataFrame:
    """Quiet and declining by the mean of the latest ``n`` reviews against the all-time mean.

    The latest ``n`` per business come from a ranked window whose limit Spark
    applies before the shuffle (a partial window group limit), so the busiest
    business sends at most ``n`` rows per task.
    """
    merged = merge_repeated_reviews(review, fields=("business_id", "stars"))
    rated = merged.filter(F.col("business_id").isNotNull() & F.col("review_time").isNotNull()
                          & F.col("stars").isNotNull())
    overall = rated.groupBy("business_id").agg(
        F.count("*").alias("reviews"), F.avg("stars").alias("star_hist"),
        F.max("review_time").alias("_last"))
    latest = Window.partitionBy("business_id").orderBy(F.col("review_time").desc(), F.col("review_id"))
    last_n = (rated.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") <= n)
              .groupBy("business_id").agg(F.avg("stars").alias("last_n_mean")))
    joined = (business.select("business_id").join(overall, "business_id", "left")
              .join(last_n, "business_id", "left"))
    quiet = quiet_flag(F.col("_last"), as_of, inactive_days)
    declining = F.coalesce(F.col("last_n_mean") <= F.col("star_hist") - F.lit(min_drop), F.lit(False))
    return joined.select("business_id", "reviews", "star_hist", "last_n_mean",
                         quiet.alias("no_review_recent"), declining.alias("declining"),
                         (quiet & declining).alias("quiet_and_declining"))


def monthly_rating_trend(review: DataFrame) -> DataFrame:
    """Reviews and mean stars per business and month, with the running review count.

    The running count is a window per business over its months, which runs
    after the monthly aggregate, so a business contributes one row per month.
    """
    merged = merge_repeated_reviews(review, fields=("business_id", "stars"))
    monthly = (merged.filter(F.col("business_id").isNotNull() & F.col("review_time").isNotNull())
               .groupBy("business_id", F.date_format("review_time", "yyyy-MM").alias("month"))
               .agg(F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars")))
    through = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cum_reviews", F.sum("reviews").over(through))
