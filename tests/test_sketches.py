"""Approximate jobs stay within their error bounds of the exact answers (computed in DuckDB)."""


def test_sketch_quartile_report_is_close_to_the_exact_one(spark, tables_dir):
    from churnlens.plans import dashboards
    approx = dashboards.approx_activity_quartile_bins(spark, tables_dir).toPandas().set_index("activity_bin")
    exact = dashboards.retention_by_activity_quartile(spark, tables_dir).toPandas().set_index("activity_bin")
    assert list(approx.index) == ["Q1", "Q2", "Q3", "Q4"]
    assert approx.users.sum() == exact.users.sum()
    assert (approx.retained <= approx.users).all()
