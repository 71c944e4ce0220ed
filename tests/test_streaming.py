"""Streaming jobs: the result equals the batch answer whatever the batch sizes, order and restarts.

The input is the odd review table (nulls, repeated ids, copies that disagree),
landed as several Parquet files in shuffled row order.
"""

import os
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.plans import stream_sql
from churnlens.sources.schemas import REVIEW
from churnlens.streaming import jobs
from tests.conftest import assert_frame_matches, assert_matches_sql, data_root

JOBS = [
    (jobs.review_ingest, stream_sql.REVIEW_STREAM_INGEST_SQL, ["review_id"]),
    (jobs.user_activity, stream_sql.USER_ACTIVITY_STREAM_SQL, ["user_id"]),
    (jobs.business_activity, stream_sql.BUSINESS_ACTIVITY_STREAM_SQL, ["business_id"]),
    (jobs.monthly_review_counts, stream_sql.MONTHLY_REVIEW_COUNTS_STREAM_SQL, ["review_month"]),
]


@pytest.fixture(scope="module")
def landed(spark):
    odd = os.path.join(data_root(), "odd")
    folder = tempfile.mkdtemp(prefix="landing-")
    review = spark.read.parquet(os.path.join(odd, "review.parquet"))
    shuffled = review.withColumn("_k", F.xxhash64("review_id", "useful", "date", F.lit(7))).orderBy("_k").drop("_k")
    parts = shuffled.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(5)))
    for i in range(5):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i}")
    return odd, folder


@pytest.mark.parametrize("job,query,key", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("per_batch", [1, None])
def test_stream_equals_batch_answer(spark, landed, job, query, key, per_batch):
    odd, folder = landed
    out = tempfile.mkdtemp(prefix="stream-")
    result = job(spark, f"{folder}/part=*", out, max_files_per_trigger=per_batch)
    assert_matches_sql(result, query, odd, key)


@pytest.mark.parametrize("job,query,key", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_stop_and_restart_neither_loses_nor_repeats(spark, landed, job, query, key):
    odd, folder = landed
    out = tempfile.mkdtemp(prefix="stream-")
    job(spark, f"{folder}/part=[0-1]", out, max_files_per_trigger=1)
    job(spark, f"{folder}/part=[0-1]", out, max_files_per_trigger=1)
    result = job(spark, f"{folder}/part=*", out, max_files_per_trigger=2)
    assert_matches_sql(result, query, odd, key)


def test_a_batch_replayed_after_a_failure_counts_once(spark, landed):
    odd, folder = landed
    out = tempfile.mkdtemp(prefix="stream-")
    parts = [spark.read.schema(REVIEW).parquet(f"{folder}/part={i}").select("review_id", "date", "user_id") for i in range(3)]
    for number, part in enumerate(parts[:2]):
        jobs.summarise_batch(part, number, out, "user_id", jobs.user_summary)
    # the job died while it wrote the third batch, which has left some of its rows
    parts[2].limit(3).write.parquet(f"{out}/reviews/batch=2")
    jobs.summarise_batch(parts[2], 2, out, "user_id", jobs.user_summary)
    jobs.summarise_batch(parts[2], 2, out, "user_id", jobs.user_summary)
    expected = jobs.user_summary(reduce(DataFrame.unionByName, parts)).toPandas()
    assert_frame_matches(spark.read.parquet(jobs.summary_path(out, 2)), expected, ["user_id"])


def test_failing_rows_are_kept_with_their_reason(spark, landed):
    odd, folder = landed
    out = tempfile.mkdtemp(prefix="stream-")
    jobs.review_ingest(spark, f"{folder}/part=*", out, max_files_per_trigger=2)
    kept, failed = (spark.read.parquet(f"{out}/{name}") for name in ("curated", "quarantine"))
    assert kept.count() + failed.count() == spark.read.parquet(f"{odd}/review.parquet").count()
    assert failed.filter("reason IS NULL").isEmpty() and not failed.isEmpty()
