"""Streaming jobs over the review feed.

Each micro-batch is written as it came to ``reviews/batch=<number>``, and the users,
businesses or months that it touches are computed anew from all reviews so far. Late
rows of any age so revise the rows they belong to, and no watermark drops them.

Two versions of a summary take turns: a batch reads the one that the batch before it
wrote and overwrites the other. Spark keeps the progress in the checkpoint folder, and a
batch replayed after a failure overwrites what it had left and starts from the same rows,
so that stops and restarts neither lose nor repeat a review.

``run`` processes everything available and stops (``availableNow``), which is how a
scheduled job drains a landing folder; pass ``processing_time`` for a continuously running
query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens import params
from churnlens.functions.columns import parse_event_time, year_month
from churnlens.operators.businesses import business_review_stats, quiet_flag
from churnlens.operators.refresh import refreshed
from churnlens.operators.reviews import merge_repeated_reviews, review_failure_reason
from churnlens.operators.users import churn_label
from churnlens.sources.schemas import REVIEW


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Review rows as a stream from Parquet files at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(REVIEW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        processing_time: str | None = None) -> StreamingQuery:
    """Start ``handler`` on every micro-batch; without ``processing_time``, drain and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


CURATED_COLUMNS = ("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "review_time")


def ingest_batch(batch: DataFrame, number: int, folder: str) -> None:
    """Write the passing rows of a batch to ``curated`` and the others, with the reason, to ``quarantine``."""
    reasoned = batch.withColumn("reason", review_failure_reason())
    reasoned.filter("reason IS NULL").drop("reason").write.mode("overwrite").parquet(f"{folder}/curated/batch={number}")
    reasoned.filter("reason IS NOT NULL").write.mode("overwrite").parquet(f"{folder}/quarantine/batch={number}")


def curated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table: one current row per review id over all batches.

    Copies are merged when the table is read, so a batch costs no more than its own rows.
    """
    return merge_repeated_reviews(spark.read.parquet(f"{folder}/curated")).select(*CURATED_COLUMNS)


def review_ingest(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None,
                  processing_time: str | None = None) -> DataFrame:
    """Validate streamed reviews, quarantine failures, keep one current row per review id."""
    run(review_stream(spark, source, max_files_per_trigger),
        lambda batch, number: ingest_batch(batch, number, folder), f"{folder}/checkpoint", processing_time)
    return curated_reviews(spark, folder)


def summary_path(folder: str, number: int) -> str:
    """Where the summary as of batch ``number`` is stored."""
    return f"{folder}/summary/{number % 2}"


def summarise_batch(batch: DataFrame, number: int, folder: str, key: str,
                    summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Store a batch, with ``key`` among its columns, and the summary as of it."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{folder}/reviews/batch={number}")
    review = spark.read.parquet(f"{folder}/reviews").filter(F.col("batch") <= number)
    if number:
        stored = spark.read.parquet(summary_path(folder, number - 1))
        now = refreshed(stored, review.filter(F.col("batch") == number), review, key, lambda copies, _: summarise(copies))
    else:
        now = summarise(review)
    now.write.mode("overwrite").parquet(summary_path(folder, number))


def _summary(spark: SparkSession, source: str, folder: str, columns: list, key: str,
             summarise: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None,
             processing_time: str | None) -> DataFrame:
    """Keep a summary of the stream up to date; returns it as of the last batch."""
    stream = review_stream(spark, source, max_files_per_trigger).select("review_id", "date", *columns)
    run(stream, lambda batch, number: summarise_batch(batch, number, folder, key, summarise),
        f"{folder}/checkpoint", processing_time)
    last = spark.read.parquet(f"{folder}/reviews").agg(F.max("batch")).first()[0]
    return spark.read.parquet(summary_path(folder, last or 0))


def user_summary(review: DataFrame) -> DataFrame:
    """First and last review, distinct review count and churn label per user."""
    merged = merge_repeated_reviews(review, ("user_id",)).filter("user_id IS NOT NULL AND review_time IS NOT NULL")
    per_user = merged.groupBy("user_id").agg(F.min("review_time").alias("first_review_date"),
                                             F.max("review_time").alias("last_review_date"),
                                             F.count("*").alias("review_cnt"))
    return per_user.withColumn("churn_label", churn_label(F.col("last_review_date"), params.AS_OF, params.INACTIVE_DAYS))


def user_activity(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None,
                  processing_time: str | None = None) -> DataFrame:
    """Maintain per-user first and last review time, review count and churn label."""
    return _summary(spark, source, folder, ["user_id"], "user_id", user_summary, max_files_per_trigger, processing_time)


def business_summary(review: DataFrame) -> DataFrame:
    """Review statistics and the quiet flag per business."""
    return business_review_stats(review).withColumn("no_review_recent", quiet_flag(F.col("date_last")))


def business_activity(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None,
                      processing_time: str | None = None) -> DataFrame:
    """Maintain per-business review statistics and the quiet flag."""
    return _summary(spark, source, folder, ["business_id", "stars"], "business_id", business_summary,
                    max_files_per_trigger, processing_time)


def month_summary(review: DataFrame) -> DataFrame:
    """Reviews, distinct reviewers and mean stars per month."""
    merged = merge_repeated_reviews(review, ("user_id", "stars")).filter("review_time IS NOT NULL")
    return merged.groupBy(year_month("review_time").alias("review_month")).agg(
        F.count("*").alias("reviews"), F.countDistinct("user_id").alias("reviewers"), F.avg("stars").alias("mean_stars"))


def monthly_review_counts(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None,
                          processing_time: str | None = None) -> DataFrame:
    """Maintain reviews, reviewers and mean stars per month; late rows revise their month."""
    month = year_month(parse_event_time("date")).alias("review_month")
    return _summary(spark, source, folder, ["user_id", "stars", month], "review_month", month_summary,
                    max_files_per_trigger, processing_time)
