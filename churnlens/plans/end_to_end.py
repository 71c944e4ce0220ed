"""Every stage in order, from the raw tables to a saved model, scores, the profile and dashboards."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from churnlens.plans import businesses, dashboards, modelling, profiling, users


def churn_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages; returns one row per stage with its result's row count and seconds taken.

    The user feature table and the business profile are built once, stored,
    and read by the model, scoring and dashboard stages, so the review table is
    not re-aggregated for each of them.
    """
    rows = []
    stored = {}

    def stage(name, run):
        start = time.perf_counter()
        result = run()
        stored[name] = result
        rows.append((name, result.count(), round(time.perf_counter() - start, 3)))

    stage("raw_ingest_validate", lambda: profiling.raw_ingest_validate(spark, tables_dir))
    stage("raw_data_profile", lambda: profiling.raw_data_profile(spark, tables_dir))
    stage("user_churn_features", lambda: users.user_churn_features(spark, tables_dir))
    features = stored["user_churn_features"]
    stage("churn_model_train_evaluate", lambda: modelling.churn_model_train_evaluate(spark, tables_dir, features))
    stage("batch_score_users", lambda: modelling.batch_score_users(spark, tables_dir, features))
    stage("business_churn_profile", lambda: businesses.business_churn_profile(spark, tables_dir))
    profile = stored["business_churn_profile"]
    stage("dashboard_summaries", lambda: dashboards.dashboard_summaries(spark, tables_dir, profile, features))
    stage("business_inactivity_summaries", lambda: dashboards.business_inactivity_summaries(spark, tables_dir))
    ordered = [(i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(ordered, "step int, stage string, result_rows long, seconds double")
