"""Plan shape of the main jobs: no row-at-a-time Python, no cross products, pruned scans,
and per-group limits applied before the shuffle."""

import re

import pytest

from churnlens.plans import businesses, dashboards, profiling, users


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [users.user_churn_labels, users.user_behavior_features, users.latest_review_per_user,
        users.home_state_per_user, users.recency_features, businesses.business_review_stats,
        businesses.rating_drop_last_n, businesses.business_inactivity, businesses.business_monthly_rating_trend,
        dashboards.monthly_active_reviewers, dashboards.category_state_churn, profiling.orphan_reviews, profiling.duplicate_review_ids, profiling.column_null_rates]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_rows_and_no_cross_products(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan


def test_label_scan_reads_two_columns_and_pushes_the_null_filter(spark, tables_dir):
    plan = _plan(users.user_churn_labels(spark, tables_dir))
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert sorted(c.split("#")[0] for c in scan.split(",")) == ["date", "user_id"]
    assert "IsNotNull(user_id)" in plan


@pytest.mark.parametrize("job", [users.latest_review_per_user, users.home_state_per_user,
                                 businesses.rating_drop_last_n])
def test_top_per_group_is_limited_before_the_shuffle(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
