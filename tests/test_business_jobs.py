"""Business and dashboard jobs against their expected-result SQL, on the sf0.01 and odd tables."""

import pytest

from churnlens.plans import business_sql as sql
from churnlens.plans import businesses, dashboards
from tests.conftest import assert_matches_sql

CASES = [
    (businesses.business_churn_profile, sql.BUSINESS_CHURN_PROFILE_SQL, ["business_id"]),
    (businesses.business_review_stats, sql.BUSINESS_REVIEW_STATS_SQL, ["business_id"]),
    (businesses.checkin_totals, sql.CHECKIN_TOTALS_SQL, ["business_id"]),
    (businesses.business_activity_span, sql.BUSINESS_ACTIVITY_SPAN_SQL, ["business_id"]),
    (businesses.quiet_businesses, sql.QUIET_BUSINESSES_SQL, ["business_id"]),
    (businesses.rating_drop_businesses, sql.RATING_DROP_BUSINESSES_SQL, ["business_id"]),
    (businesses.business_inactivity, sql.BUSINESS_INACTIVITY_SQL, ["business_id"]),
    (businesses.business_dimension_clean, sql.BUSINESS_DIMENSION_CLEAN_SQL, ["business_id"]),
    (businesses.business_opening_year, sql.BUSINESS_OPENING_YEAR_SQL, ["business_id"]),
    (businesses.rating_drop_last_n, sql.RATING_DROP_LAST_N_SQL, ["business_id"]),
    (businesses.business_monthly_rating_trend, sql.BUSINESS_MONTHLY_RATING_TREND_SQL, ["business_id", "month"]),
    (businesses.business_churn_totals, sql.BUSINESS_CHURN_TOTALS_SQL, []),
    (businesses.top_churn_states, sql.TOP_CHURN_STATES_SQL, ["rank"]),
    (dashboards.business_churn_by_category, sql.BUSINESS_CHURN_BY_CATEGORY_SQL, ["main_cat"]),
    (dashboards.business_churn_by_state, sql.BUSINESS_CHURN_BY_STATE_SQL, ["state"]),
    (dashboards.business_churn_by_open_year, sql.BUSINESS_CHURN_BY_OPEN_YEAR_SQL, ["open_year"]),
    (dashboards.business_churn_timeline, sql.BUSINESS_CHURN_TIMELINE_SQL, ["year", "month"]),
    (dashboards.top_churn_categories, sql.TOP_CHURN_CATEGORIES_SQL, ["rank"]),
    (dashboards.top_states_by_churn_rate, sql.TOP_STATES_BY_CHURN_RATE_SQL, ["rank"]),
    (dashboards.churn_share_by_category, sql.CHURN_SHARE_BY_CATEGORY_SQL, ["main_cat"]),
    (dashboards.category_state_churn, sql.CATEGORY_STATE_CHURN_SQL, ["main_cat", "state"]),
    (dashboards.last_activity_by_month, sql.LAST_ACTIVITY_BY_MONTH_SQL, ["ym"]),
    (dashboards.business_churn_by_category_script, sql.BUSINESS_CHURN_BY_CATEGORY_SCRIPT_SQL, ["main_cat"]),
    (dashboards.business_churn_by_state_script, sql.BUSINESS_CHURN_BY_STATE_SCRIPT_SQL, ["state"]),
    (dashboards.business_churn_by_open_year_script, sql.BUSINESS_CHURN_BY_OPEN_YEAR_SCRIPT_SQL, ["open_year"]),
    (dashboards.retention_by_activity_band, sql.RETENTION_BY_ACTIVITY_BAND_SQL, ["act_bin"]),
    (dashboards.retention_by_activity_quartile, sql.RETENTION_BY_ACTIVITY_QUARTILE_SQL, ["activity_bin"]),
    (dashboards.user_churn_by_last_state, sql.USER_CHURN_BY_LAST_STATE_SQL, ["state"]),
    (dashboards.user_churn_by_home_state, sql.USER_CHURN_BY_HOME_STATE_SQL, ["state"]),
    (dashboards.monthly_active_reviewers, sql.MONTHLY_ACTIVE_REVIEWERS_SQL, ["month"]),
]


@pytest.mark.parametrize("job,query,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, tables_dir, job, query, key):
    assert_matches_sql(job(spark, tables_dir), query, tables_dir, key)
