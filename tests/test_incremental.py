"""Incremental refreshes equal a full rebuild, and merging the same reviews twice changes nothing."""

from pyspark.sql import functions as F

from churnlens.plans import business_sql, incremental, user_sql
from churnlens.plans.common import Tables
from tests.conftest import assert_frame_matches, assert_matches_sql


def test_user_features_upsert_equals_full_build(spark, tables_dir):
    assert_matches_sql(incremental.user_features_upsert(spark, tables_dir), user_sql.USER_CHURN_FEATURES_SQL,
                       tables_dir, ["user_id"])


def test_business_profile_upsert_equals_full_build(spark, tables_dir):
    assert_matches_sql(incremental.business_profile_upsert(spark, tables_dir),
                       business_sql.BUSINESS_CHURN_PROFILE_SQL, tables_dir, ["business_id"])


def test_merging_the_same_reviews_twice_changes_nothing(spark, tables_dir):
    t = Tables(spark, tables_dir)
    _, later = incremental.initial_and_later(t.review)
    once = incremental.user_features_upsert(spark, tables_dir)
    twice = incremental.refresh_user_features(once, later, t.review, t.reviewer)
    assert_frame_matches(twice, once.toPandas(), ["user_id"])


def test_untouched_users_keep_their_stored_row(spark, tables_dir):
    t = Tables(spark, tables_dir)
    _, later = incremental.initial_and_later(t.review)
    marked = incremental.user_features_upsert(spark, tables_dir).withColumn("fans", F.lit(-1).cast("bigint"))
    again = incremental.refresh_user_features(marked, later, t.review, t.reviewer)
    sent = later.select("review_id").distinct()
    touched = t.review.join(sent, "review_id", "left_semi").select("user_id").distinct()
    assert again.join(touched, "user_id", "left_anti").filter("fans <> -1").isEmpty()
    assert again.join(touched, "user_id", "left_semi").filter("fans = -1").isEmpty()
