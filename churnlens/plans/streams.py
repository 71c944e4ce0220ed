"""Streaming jobs over an export folder: the review table is the stream's source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.plans.common import output_dir
from churnlens.streaming import jobs


def review_source(tables_dir: str) -> str:
    """A glob naming exactly the review table of an export folder."""
    return f"{tables_dir.rstrip('/')}/{{review}}.parquet"


def _run(spark: SparkSession, tables_dir: str, job: str, start) -> DataFrame:
    return start(spark, review_source(tables_dir), output_dir(spark, job, tables_dir))


def review_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, merged, restart-safe curated reviews from the review stream."""
    return _run(spark, tables_dir, "review_stream_ingest", jobs.review_ingest)


def user_activity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user first and last review, review count and churn label from the review stream."""
    return _run(spark, tables_dir, "user_activity_stream", jobs.user_activity)


def business_activity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-business review statistics and quiet flag from the review stream."""
    return _run(spark, tables_dir, "business_activity_stream", jobs.business_activity)


def monthly_review_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, reviewers and mean stars per month from the review stream."""
    return _run(spark, tables_dir, "monthly_review_counts_stream", jobs.monthly_review_counts)
