"""Business jobs: review statistics, flags, the business profile and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import parse_event_time
from churnlens.operators import businesses as biz
from churnlens.operators import markets, reports
from churnlens.operators.users import activity_span
from churnlens.plans.common import Tables, output_dir, publish


def profile_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business profile over an export folder (lazy)."""
    t = Tables(spark, tables_dir)
    return biz.business_profile(t.business, t.review, t.checkin)


def inactivity_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business inactivity table over an export folder (lazy)."""
    t = Tables(spark, tables_dir)
    return biz.business_inactivity(t.review, t.business)


def business_churn_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the business profile and store it; write it as a headed CSV, with the
    headline counts and the five states with most flagged businesses beside it."""
    folder = output_dir(spark, "business_churn_profile", tables_dir)
    stored = publish(profile_of(spark, tables_dir), folder, single_file=False)
    publish(reports.churn_totals(stored), f"{folder}/totals")
    publish(reports.top_churn_states(stored), f"{folder}/top_states")
    return stored


def business_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last usable review time of every reviewed business id."""
    review = Tables(spark, tables_dir).review
    return activity_span(review, "business_id", parse_event_time("date"))


def business_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time and recent review counts and means per business."""
    return biz.business_review_stats(Tables(spark, tables_dir).review)


def checkin_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total check-ins per business from the packed lists."""
    return biz.checkin_totals(Tables(spark, tables_dir).checkin)


def quiet_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses with no review in the year before the analysis date."""
    t = Tables(spark, tables_dir)
    return biz.quiet_businesses(t.business, t.review)


def rating_drop_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses whose recent ratings fell below their all-time mean."""
    t = Tables(spark, tables_dir)
    return biz.rating_drop_businesses(t.business, t.review)


def business_inactivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reviewed business id with its last review and inactivity flag."""
    return inactivity_of(spark, tables_dir)


def business_dimension_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business table with a valid state and its main category."""
    return biz.business_dimension_clean(Tables(spark, tables_dir).business)


def business_opening_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening year per business, from listed days or else the first review."""
    t = Tables(spark, tables_dir)
    return biz.business_opening_year(t.business, t.review)


def rating_drop_last_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quiet businesses whose last five ratings sit 0.3 stars below their mean."""
    t = Tables(spark, tables_dir)
    return biz.rating_drop_last_n(t.business, t.review)


def business_monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, mean stars and running review count per business and month."""
    return biz.monthly_rating_trend(Tables(spark, tables_dir).review)


def top_churn_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five states with most flagged businesses."""
    return reports.top_churn_states(profile_of(spark, tables_dir))


def business_churn_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of all, open, quiet, dropping and flagged businesses."""
    return reports.churn_totals(profile_of(spark, tables_dir))


def market_activity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly reviews, check-ins and tips per main category and per state, to see which lose popularity."""
    t = Tables(spark, tables_dir)
    return markets.activity_trend(t.business, markets.yearly_events(t.review, t.checkin, t.tip))
