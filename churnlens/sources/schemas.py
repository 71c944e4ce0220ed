"""Declared schemas of the five raw tables, as the site exports them.

Dates stay text on read; ``churnlens.functions.columns.parse_event_time`` turns
them into zone-less timestamps, so a malformed value becomes null instead of
failing the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

REVIEWER = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("member_since", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("elite", T.StringType()),
    T.StructField("friends", T.StringType()),
    T.StructField("fans", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("compliment_hot", T.LongType()),
])

ATTRIBUTES = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("RestaurantsPriceRange2", "WiFi", "BusinessAcceptsCreditCards", "OutdoorSeating")
])

HOURS = T.StructType([
    T.StructField(day, T.StringType())
    for day in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
])

BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("attributes", ATTRIBUTES),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", HOURS),
    T.StructField("open_date", T.StringType()),
])

CHECKIN = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("date", T.StringType()),
])

TIP = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("compliment_count", T.LongType()),
])

RAW_TABLES = {
    "review": REVIEW,
    "reviewer": REVIEWER,
    "business": BUSINESS,
    "checkin": CHECKIN,
    "tip": TIP,
}

# The ten listing columns the business profile keeps, in output order.
BUSINESS_PROFILE_COLUMNS = (
    "business_id", "name", "city", "state", "categories", "stars",
    "review_count", "is_open", "latitude", "longitude",
)
