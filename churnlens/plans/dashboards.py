"""Dashboard jobs: churn and retention summaries by category, state, year, band and place.

The main reports start from the business profile (churn = open, quiet
and rating drop) and the full user feature table; the script-style variants
start from the inactivity table (churn = quiet alone) and the compact features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import params
from churnlens.functions.columns import clean_state
from churnlens.operators import reports
from churnlens.operators.relational import home_state_per_user as home_states
from churnlens.operators.relational import latest_review_per_user as latest_reviews
from churnlens.operators.users import user_features, user_features_compact
from churnlens.operators.reviews import merge_repeated_reviews
from churnlens.plans.businesses import inactivity_of, profile_of
from churnlens.plans.common import Tables, output_dir, publish


def _publish(spark: SparkSession, job: str, tables_dir: str, df: DataFrame, *order) -> DataFrame:
    return publish(df, output_dir(spark, job, tables_dir), order=order)


def business_churn_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses and flagged businesses per main category, most flagged first."""
    df = reports.churn_by_category(profile_of(spark, tables_dir))
    order = F.col("churned").desc(), F.col("main_cat")
    return _publish(spark, "business_churn_by_category", tables_dir, df, *order).orderBy(*order)


def business_churn_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses and flagged businesses per cleaned state."""
    df = reports.churn_by_state(profile_of(spark, tables_dir))
    return _publish(spark, "business_churn_by_state", tables_dir, df)


def business_churn_by_open_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate by year of first review, by ascending year."""
    df = reports.churn_by_first_review_year(profile_of(spark, tables_dir))
    return _publish(spark, "business_churn_by_open_year", tables_dir, df, "open_year").orderBy("open_year")


def business_churn_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged businesses per month of last review on a full month grid."""
    df = reports.churn_timeline(profile_of(spark, tables_dir))
    return _publish(spark, "business_churn_timeline", tables_dir, df).orderBy("year", "month")


def category_state_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses and flagged businesses per (main category, state)."""
    return reports.category_state_churn(profile_of(spark, tables_dir))


def top_churn_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten main categories with most flagged businesses."""
    by_cat = reports.churn_by_category(profile_of(spark, tables_dir))
    return reports.top_by(by_cat, "churned", "main_cat", 10)


def top_states_by_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five states with the highest business churn rate."""
    by_state = reports.churn_by_state(profile_of(spark, tables_dir))
    return reports.top_by(by_state, "churn_rate", "state", 5)


def churn_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each main category's share of all flagged businesses."""
    return reports.churn_share_by_category(reports.churn_by_category(profile_of(spark, tables_dir)))


def last_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed businesses by month of their last review."""
    return reports.last_activity_by_month(inactivity_of(spark, tables_dir))


def business_churn_by_category_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inactivity rate of reviewed businesses per main category."""
    df = reports.inactivity_rate_by(inactivity_of(spark, tables_dir), ["main_cat"])
    return _publish(spark, "business_churn_by_category_script", tables_dir, df)


def business_churn_by_state_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inactivity rate of reviewed businesses per listed state."""
    df = reports.inactivity_rate_by(inactivity_of(spark, tables_dir), ["state"])
    return _publish(spark, "business_churn_by_state_script", tables_dir, df)


def business_churn_by_open_year_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inactivity rate of reviewed businesses by opening year."""
    inactivity = inactivity_of(spark, tables_dir).filter(F.col("open_year").isNotNull())
    df = reports.inactivity_rate_by(inactivity, ["open_year"])
    return _publish(spark, "business_churn_by_open_year_script", tables_dir, df)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_features(t.review, t.reviewer)


def _compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_features_compact(t.review, t.reviewer)


def retention_by_activity_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User retention per activity band of the profile review count, in band order."""
    df = reports.retention_by_activity_band(_features(spark, tables_dir))
    return _publish(spark, "retention_by_activity_band", tables_dir, df, F.array_position(F.array(*map(F.lit, params.ACTIVITY_LABELS)), F.col("act_bin")))


def retention_by_activity_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User retention per exact quartile of the profile review count."""
    df = reports.retention_by_activity_quartile(_compact(spark, tables_dir))
    return _publish(spark, "retention_by_activity_quartile", tables_dir, df)


def approx_activity_quartile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User retention per quartile of the review count, edges from a quantile sketch."""
    return reports.approx_retention_by_activity_quartile(_compact(spark, tables_dir))


def _last_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    latest = latest_reviews(t.review)
    states = t.business.select("business_id", clean_state("state").alias("state"))
    placed = (latest.join(states, "business_id", "left")
              .select("user_id", F.coalesce("state", F.lit(params.UNKNOWN_STATE)).alias("state")))
    labelled = placed.join(_features(spark, tables_dir).select("user_id", "churn_label"), "user_id")
    return reports.rate_by(labelled, ["state"], F.col("churn_label"), total="total_users")


def user_churn_by_last_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User churn by the state of the business of each user's latest review."""
    return _publish(spark, "user_churn_by_last_state", tables_dir, _last_state_report(spark, tables_dir))


def _home_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    users = _compact(spark, tables_dir).select("user_id", "churn_label")
    homes = home_states(t.review, t.business).select("user_id", "home_state")
    placed = users.join(homes, "user_id", "left").select(
        "churn_label", F.coalesce("home_state", F.lit(params.UNKNOWN_STATE)).alias("state"))
    return reports.rate_by(placed, ["state"], F.col("churn_label"), total="users")


def user_churn_by_home_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User churn by each user's most-reviewed state."""
    return _publish(spark, "user_churn_by_home_state", tables_dir, _home_state_report(spark, tables_dir))


def monthly_active_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, active users and newly active users per calendar month."""
    merged = merge_repeated_reviews(Tables(spark, tables_dir).review, fields=("user_id",))
    dated = (merged.filter(F.col("user_id").isNotNull() & F.col("review_time").isNotNull())
             .withColumn("month", F.date_format("review_time", "yyyy-MM")))
    active = dated.groupBy("month").agg(F.count("*").alias("reviews"),
                                        F.countDistinct("user_id").alias("active_users"))
    first = (dated.groupBy("user_id").agg(F.min("review_time").alias("_first"))
             .groupBy(F.date_format("_first", "yyyy-MM").alias("month"))
             .agg(F.count("*").alias("new_users")))
    return (active.join(first, "month", "left")
            .select("month", "reviews", "active_users",
                    F.coalesce("new_users", F.lit(0)).alias("new_users")).orderBy("month"))


def dashboard_summaries(spark: SparkSession, tables_dir: str, profile: DataFrame | None = None,
                        features: DataFrame | None = None) -> DataFrame:
    """Build the six dashboard tables from one stored profile and one stored feature table.

    ``profile`` and ``features`` are those of ``tables_dir`` when a caller has
    them stored already; otherwise they are built and stored here first.
    Returns an index of the written tables: name, folder and row count.
    """
    folder = output_dir(spark, "dashboard_summaries", tables_dir)
    if profile is None:
        profile = publish(profile_of(spark, tables_dir), f"{folder}/business_profile", csv=False)
    if features is None:
        features = publish(_features(spark, tables_dir), f"{folder}/user_features", csv=False)
    t = Tables(spark, tables_dir)
    latest = latest_reviews(t.review)
    placed = (latest.join(profile.select("business_id", "state"), "business_id", "left")
              .select("user_id", F.coalesce("state", F.lit(params.UNKNOWN_STATE)).alias("state"))
              .join(features.select("user_id", "churn_label"), "user_id"))
    tables = {
        "churn_by_category": reports.churn_by_category(profile),
        "churn_by_state": reports.churn_by_state(profile),
        "churn_by_open_year": reports.churn_by_first_review_year(profile),
        "churn_timeline": reports.churn_timeline(profile),
        "retention_by_activity_band": reports.retention_by_activity_band(features),
        "user_churn_by_last_state": reports.rate_by(placed, ["state"], F.col("churn_label"),
                                                    total="total_users"),
    }
    return _index(spark, folder, tables)


def business_inactivity_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the script-style dashboard tables from the stored inactivity table.

    Returns an index of the written tables: name, folder and row count.
    """
    folder = output_dir(spark, "business_inactivity_summaries", tables_dir)
    inactivity = publish(inactivity_of(spark, tables_dir), f"{folder}/business_inactivity",
                         single_file=False)
    compact = publish(_compact(spark, tables_dir), f"{folder}/user_features_compact", csv=False)
    t = Tables(spark, tables_dir)
    homes = home_states(t.review, t.business).select("user_id", "home_state")
    placed = compact.select("user_id", "churn_label").join(homes, "user_id", "left").select(
        "churn_label", F.coalesce("home_state", F.lit(params.UNKNOWN_STATE)).alias("state"))
    tables = {
        "churn_by_category": reports.inactivity_rate_by(inactivity, ["main_cat"]),
        "churn_by_state": reports.inactivity_rate_by(inactivity, ["state"]),
        "churn_by_open_year": reports.inactivity_rate_by(
            inactivity.filter(F.col("open_year").isNotNull()), ["open_year"]),
        "last_activity_by_month": reports.last_activity_by_month(inactivity),
        "retention_by_activity_quartile": reports.retention_by_activity_quartile(compact),
        "user_churn_by_home_state": reports.rate_by(placed, ["state"], F.col("churn_label"), total="users"),
    }
    return _index(spark, folder, tables)


def _index(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for name, df in tables.items():
        stored = publish(df, f"{folder}/{name}")
        rows.append(stored.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(f"{folder}/{name}").alias("path"), "rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out

