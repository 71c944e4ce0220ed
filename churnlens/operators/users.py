"""User-level operators: activity spans, churn labels and the feature tables.

All per-user work is one ``groupBy(user_id)`` over reviews, which Spark runs as
a partial aggregate before the shuffle and a final one after it, so a user with
a huge share of the reviews still sends one partial row per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens import params
from churnlens.functions.columns import (
    elite_years, friends_count, member_years, parse_event_time, ratio, ts_lit,
)
from churnlens.operators.relational import enrich, fill_missing, filter_since
from churnlens.operators.reviews import merge_repeated_reviews, merge_with_text_length

FEATURE_COLUMNS = (
    "user_id", "last_review_date", "churn_label", "review_count", "average_stars", "fans",
    "useful", "funny", "cool", "friends_count", "elite_years", "member_years",
    "useful_sum", "funny_sum", "cool_sum", "stars_mean", "avg_len", "rating_std",
)

# Model predictors, in the order of the feature vector.
PREDICTORS = (
    "review_count", "average_stars", "fans", "useful", "funny", "cool", "friends_count",
    "elite_years", "member_years", "useful_sum", "funny_sum", "cool_sum", "stars_mean",
    "avg_len", "rating_std",
)

# Recency columns that decide the label and so never enter the predictors.
LEAKAGE_COLUMNS = ("days_since_last_review", "last_review_date")

COMPACT_COLUMNS = (
    "user_id", "last_review_date", "churn_label", "review_count", "average_stars",
    "review_mean_stars", "review_cnt",
)


def churn_label(last: Column, as_of: datetime = params.AS_OF,
                inactive_days: int = params.INACTIVE_DAYS) -> Column:
    """1 when the last review is strictly before ``as_of - inactive_days``; else 0 (null too)."""
    return F.when(last < ts_lit(params.cutoff(as_of, inactive_days)), 1).otherwise(0).cast("int")


def activity_span(events: DataFrame, key: str, ts: Column,
                  first: str = "first_review_date", last: str = "last_review_date") -> DataFrame:
    """Earliest and latest event time per non-null ``key`` (null when no time parses)."""
    return (events.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(ts).alias(first), F.max(ts).alias(last)))


def churn_labels(review: DataFrame, as_of: datetime = params.AS_OF,
                 inactive_days: int = params.INACTIVE_DAYS) -> DataFrame:
    """``user_id, last_review_date, churn_label`` for every user with a review row."""
    last = (review.filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.max(parse_event_time("date")).alias("last_review_date")))
    return last.withColumn("churn_label", churn_label(F.col("last_review_date"), as_of, inactive_days))


def distinct_members(reviewer: DataFrame) -> DataFrame:
    """One row per member; repeated profile rows are copies of each other."""
    return reviewer.dropDuplicates(["user_id"])


def user_profile_features(reviewer: DataFrame, as_of: datetime = params.AS_OF) -> DataFrame:
    """Profile features per member: copied counts plus friend, elite and membership years."""
    return distinct_members(reviewer).select(
        "user_id", "review_count", "average_stars", "fans", "useful", "funny", "cool",
        friends_count("friends").alias("friends_count"),
        elite_years("elite").alias("elite_years"),
        member_years(parse_event_time("member_since"), as_of).alias("member_years"),
    )


def _behavior_aggs() -> list[Column]:
    stars_count = F.count("stars")
    return [
        F.coalesce(F.sum("useful"), F.lit(0)).cast("bigint").alias("useful_sum"),
        F.coalesce(F.sum("funny"), F.lit(0)).cast("bigint").alias("funny_sum"),
        F.coalesce(F.sum("cool"), F.lit(0)).cast("bigint").alias("cool_sum"),
        stars_count.alias("stars_count"),
        F.avg("stars").alias("stars_mean"),
        ratio(F.coalesce(F.sum("text_length"), F.lit(0)), stars_count).alias("avg_len"),
        F.when(stars_count == 1, F.lit(0.0))
         .otherwise(F.sqrt(F.try_divide(F.var_samp("stars"), stars_count))).alias("rating_std"),
    ]


def user_behavior_features(review: DataFrame) -> DataFrame:
    """Per user over merged reviews: vote sums, star count, mean and spread, text length.

    ``rating_std`` is the standard error ``sqrt(var_samp / n)``, 0 for one review.
    """
    merged = merge_with_text_length(review, ("user_id", "stars", "useful", "funny", "cool"))
    return merged.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(*_behavior_aggs())


def user_features(review: DataFrame, reviewer: DataFrame, as_of: datetime = params.AS_OF,
                  inactive_days: int = params.INACTIVE_DAYS) -> DataFrame:
    """The 18-column user feature table: label, profile and review behaviour.

    Every user named in any review row has a row here, and the last review date is
    the latest in those rows: a copy that was later re-sent under another user
    still shows that its first user was active. The behaviour counts merged
    reviews. Every null numeric output becomes 0.
    """
    joined = enrich(churn_labels(review, as_of, inactive_days), user_behavior_features(review),
                    user_profile_features(reviewer, as_of), key="user_id")
    return fill_missing(joined.select(*FEATURE_COLUMNS))


def drop_leakage(df: DataFrame, columns=LEAKAGE_COLUMNS) -> DataFrame:
    """Drop the recency columns that decide the label, where present."""
    return df.drop(*[c for c in columns if c in df.columns])


def user_features_compact(review: DataFrame, reviewer: DataFrame, as_of: datetime = params.AS_OF,
                          inactive_days: int = params.INACTIVE_DAYS) -> DataFrame:
    """Compact feature table: label, two profile fields and two review aggregates.

    Profile fields stay null for reviewers without a profile; the mean stars
    becomes 0 when a user has no rated review.
    """
    merged = merge_repeated_reviews(review, fields=("user_id", "stars")).filter(F.col("user_id").isNotNull())
    per_user = merged.groupBy("user_id").agg(
        F.max("review_time").alias("last_review_date"),
        F.coalesce(F.avg("stars"), F.lit(0.0)).alias("review_mean_stars"),
        F.count("*").alias("review_cnt"))
    per_user = per_user.withColumn(
        "churn_label", churn_label(F.col("last_review_date"), as_of, inactive_days))
    profile = distinct_members(reviewer).select("user_id", "review_count", "average_stars")
    return per_user.join(profile, "user_id", "left").select(*COMPACT_COLUMNS)


def recency_features(review: DataFrame, reviewer: DataFrame, as_of: datetime = params.AS_OF,
                     recent_days: int = params.RECENT_DAYS) -> DataFrame:
    """Days since the last review, account age in days and mean recent review length."""
    as_of_day = F.to_date(ts_lit(as_of))
    labels = churn_labels(review, as_of)
    merged = merge_with_text_length(review, ("user_id",)).filter(F.col("user_id").isNotNull())
    recent = filter_since(merged, "review_time", ts_lit(params.cutoff(as_of, recent_days)))
    recent_len = recent.groupBy("user_id").agg(F.avg("text_length").alias("recent_avg_len"))
    joined = distinct_members(reviewer).select(
        "user_id", parse_event_time("member_since").alias("_joined"))
    return (enrich(labels, joined, recent_len, key="user_id")
            .select("user_id",
                    F.datediff(as_of_day, F.to_date("last_review_date")).alias("days_since_last_review"),
                    F.datediff(as_of_day, F.to_date("_joined")).alias("account_age_days"),
                    "recent_avg_len"))


def churn_by_join_year(review: DataFrame, reviewer: DataFrame, as_of: datetime = params.AS_OF) -> DataFrame:
    """Churn rate of reviewing users by the year they joined the site."""
    joined = (distinct_members(reviewer)
              .select("user_id", F.year(parse_event_time("member_since")).alias("join_year"))
              .filter(F.col("join_year").isNotNull()))
    cohort = churn_labels(review, as_of).join(joined, "user_id")
    return (cohort.groupBy("join_year")
            .agg(F.count("*").alias("users"), F.sum("churn_label").cast("bigint").alias("churned"))
            .withColumn("churn_rate", ratio("churned", "users")))
