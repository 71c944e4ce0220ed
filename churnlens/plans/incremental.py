"""Refresh the stored user features and business profile with newly arrived reviews.

Only the users or businesses that the new reviews touch are computed anew; the others
keep their stored rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import parse_event_time, ts_lit
from churnlens.operators.businesses import business_profile
from churnlens.operators.refresh import refreshed
from churnlens.operators.users import user_features
from churnlens.plans.common import Tables, output_dir
from churnlens.sources.sinks import write_parquet

# Reviews dated before this instant (or undated) form the initial build; the rest arrive later.
REFRESH_SPLIT = datetime(2021, 7, 1, 0, 0, 0)


def initial_and_later(review: DataFrame, split: datetime = REFRESH_SPLIT) -> tuple[DataFrame, DataFrame]:
    t = parse_event_time("date")
    later = F.coalesce(t >= ts_lit(split), F.lit(False))
    return review.filter(~later), review.filter(later)


def refresh_user_features(stored: DataFrame, newer: DataFrame, review: DataFrame, reviewer: DataFrame) -> DataFrame:
    """The stored feature table after ``newer`` reviews; ``review`` holds all reviews, the newer ones included."""
    return refreshed(stored, newer, review, "user_id",
                     lambda copies, touched: user_features(copies, reviewer.join(touched, "user_id", "left_semi")))


def refresh_profile(stored: DataFrame, newer: DataFrame, review: DataFrame, business: DataFrame,
                    checkin: DataFrame) -> DataFrame:
    """The stored business profile after ``newer`` reviews; ``review`` holds all reviews, the newer ones included."""
    def summarise(copies: DataFrame, touched: DataFrame) -> DataFrame:
        listed, checked = (df.join(touched, "business_id", "left_semi") for df in (business, checkin))
        return business_profile(listed, copies, checked)
    return refreshed(stored, newer, review, "business_id", summarise)


def user_features_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the feature table from the earlier reviews, then merge in the later ones."""
    t = Tables(spark, tables_dir)
    folder = output_dir(spark, "user_features_upsert", tables_dir)
    initial, later = initial_and_later(t.review)
    stored = write_parquet(user_features(initial, t.reviewer), f"{folder}/initial_features")
    return write_parquet(refresh_user_features(stored, later, t.review, t.reviewer), f"{folder}/features")


def business_profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the profile of every business from the earlier reviews, then merge in the later ones."""
    t = Tables(spark, tables_dir)
    folder = output_dir(spark, "business_profile_upsert", tables_dir)
    initial, later = initial_and_later(t.review)
    stored = write_parquet(business_profile(t.business, initial, t.checkin), f"{folder}/initial_profile")
    return write_parquet(refresh_profile(stored, later, t.review, t.business, t.checkin), f"{folder}/profile")
