"""User and profiling jobs against their expected-result SQL, on the sf0.01 and odd tables."""

import pytest

from churnlens.plans import business_sql, businesses, profiling, profiling_sql, user_sql, users
from tests.conftest import assert_matches_sql

CASES = [
    (users.user_churn_labels, user_sql.USER_CHURN_LABELS_SQL, ["user_id"]),
    (users.user_activity_span, user_sql.USER_ACTIVITY_SPAN_SQL, ["user_id"]),
    (users.user_profile_features, user_sql.USER_PROFILE_FEATURES_SQL, ["user_id"]),
    (users.user_behavior_features, user_sql.USER_BEHAVIOR_FEATURES_SQL, ["user_id"]),
    (users.user_churn_features, user_sql.USER_CHURN_FEATURES_SQL, ["user_id"]),
    (users.user_churn_features_compact, user_sql.USER_CHURN_FEATURES_COMPACT_SQL, ["user_id"]),
    (users.recency_features, user_sql.RECENCY_FEATURES_SQL, ["user_id"]),
    (users.user_churn_by_join_year, user_sql.USER_CHURN_BY_JOIN_YEAR_SQL, ["join_year"]),
    (users.latest_review_per_user, business_sql.LATEST_REVIEW_PER_USER_SQL, ["user_id"]),
    (users.home_state_per_user, business_sql.HOME_STATE_PER_USER_SQL, ["user_id"]),
    (users.churn_label_distribution, user_sql.CHURN_LABEL_DISTRIBUTION_SQL, ["split", "churn_label"]),
    (users.class_weight, user_sql.CLASS_WEIGHT_SQL, []),
    (users.time_based_split, user_sql.TIME_BASED_SPLIT_SQL, ["user_id"]),
    (users.model_feature_matrix, user_sql.MODEL_FEATURE_MATRIX_SQL, ["user_id"]),
    (users.user_churn_history, user_sql.USER_CHURN_HISTORY_SQL, ["as_of"]),
    (users.churn_forecast_features, user_sql.CHURN_FORECAST_FEATURES_SQL, ["snapshot", "user_id"]),
    (users.friend_churn_features, user_sql.FRIEND_CHURN_FEATURES_SQL, ["user_id"]),
    (businesses.market_activity_trend, business_sql.MARKET_ACTIVITY_TREND_SQL, ["dimension", "name", "year"]),
    (profiling.table_row_counts, profiling_sql.TABLE_ROW_COUNTS_SQL, ["table_name"]),
    (profiling.review_time_range, profiling_sql.REVIEW_TIME_RANGE_SQL, []),
    (profiling.analysis_anchor_date, profiling_sql.ANALYSIS_ANCHOR_DATE_SQL, []),
    (profiling.column_null_rates, profiling_sql.COLUMN_NULL_RATES_SQL, ["table_name", "column_name"]),
    (profiling.invalid_state_codes, profiling_sql.INVALID_STATE_CODES_SQL, ["state"]),
    (profiling.star_range_violations, profiling_sql.STAR_RANGE_VIOLATIONS_SQL, ["review_id", "stars"]),
    (profiling.orphan_reviews, profiling_sql.ORPHAN_REVIEWS_SQL, ["review_id", "business_id"]),
    (profiling.duplicate_review_ids, profiling_sql.DUPLICATE_REVIEW_IDS_SQL, ["review_id"]),
    (profiling.describe_numeric_columns, profiling_sql.DESCRIBE_NUMERIC_COLUMNS_SQL, ["column_name"]),
    (profiling.raw_data_profile, profiling_sql.RAW_DATA_PROFILE_SQL, ["table_name", "check", "subject"]),
    (profiling.raw_ingest_validate, profiling_sql.RAW_INGEST_VALIDATE_SQL, ["table_name"]),
]


@pytest.mark.parametrize("job,query,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, tables_dir, job, query, key):
    assert_matches_sql(job(spark, tables_dir), query, tables_dir, key)
