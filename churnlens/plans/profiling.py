"""Profiling and ingest jobs: first looks at an export, checks, and curated tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import STATE_PATTERN, parse_event_time
from churnlens.operators import quality
from churnlens.operators.reviews import REVIEW_FIELDS, review_failure_reason
from churnlens.plans.common import Tables, output_dir
from churnlens.sources.sinks import write_csv, write_parquet
from churnlens.sources.tables import read_table

RAW_ORDER = ("business", "reviewer", "review", "tip", "checkin")
PROFILED = ("business", "reviewer", "review")


def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in RAW_ORDER}


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per raw table, repeated rows counted every time."""
    return quality.row_counts(_raw(spark, tables_dir))


def review_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest usable review time, and the count of unusable dates."""
    return quality.time_range(Tables(spark, tables_dir).review)


def analysis_anchor_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest review time, its day and its month end."""
    return quality.anchor_date(Tables(spark, tables_dir).review)


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three rows of every raw table by key, as JSON, with the column list."""
    raw = _raw(spark, tables_dir)
    return reduce(DataFrame.unionByName, [quality.preview(df, name) for name, df in raw.items()])


def column_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten columns with most missing values in each main table."""
    raw = _raw(spark, tables_dir)
    return reduce(DataFrame.unionByName, [quality.null_rates(raw[name], name) for name in PROFILED])


def invalid_state_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business state values that are not two capital letters, with their counts."""
    return quality.invalid_codes(Tables(spark, tables_dir).business)


def star_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows whose stars are missing or outside 1 to 5."""
    return quality.range_violations(Tables(spark, tables_dir).review).select("review_id", "business_id", "stars")


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows naming no existing business."""
    t = Tables(spark, tables_dir)
    return quality.orphan_keys(t.review, t.business, "business_id").select("review_id", "business_id")


def duplicate_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids delivered more than once, and whether their copies agree."""
    return quality.duplicate_ids(Tables(spark, tables_dir).review)


def describe_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the review table's numeric columns."""
    return quality.describe_numeric(Tables(spark, tables_dir).review, ["stars", "useful", "funny", "cool"])


def _check(table: str, check: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                     F.col("subject").cast("string"), F.col("value").cast("double"))


def raw_data_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile report over whole tables: counts, null rates and faulty values, each table read once for them.

    Written as a single CSV report; returns the stored report.
    """
    raw = _raw(spark, tables_dir)
    review, business = raw["review"], raw["business"]
    faults = {"review": {"bad_stars": quality.outside("stars"), "bad_dates": parse_event_time("date").isNull()}}
    checks = [quality.table_checks(df, name, faults.get(name), top=10 if name in PROFILED else 0) for name, df in raw.items()]
    states = quality.invalid_codes(business, "state", STATE_PATTERN)
    checks.append(_check("business", "invalid_state", states.select(
        F.col("state").alias("subject"), F.col("businesses").alias("value"))))
    orphans = quality.orphan_keys(review, business, "business_id").agg(F.count("*").alias("value"))
    checks.append(_check("review", "orphan_reviews", orphans.select(F.lit(None).alias("subject"), "value")))
    report = reduce(DataFrame.unionByName, checks)
    folder = output_dir(spark, "raw_data_profile", tables_dir)
    stored = write_parquet(report, f"{folder}/table")
    write_csv(stored, f"{folder}/csv", single_file=True)
    return stored


def curated_reviews(review: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw reviews into merged curated reviews and quarantined rows with their reason.

    Passing rows sharing a review id become one review whose fields are the
    largest non-null values; the date is stored as a zone-less timestamp.
    """
    reasoned = review.withColumn("reason", review_failure_reason())
    quarantined = reasoned.filter(F.col("reason").isNotNull())
    passing = reasoned.filter(F.col("reason").isNull()).withColumn("_t", parse_event_time("date"))
    curated = passing.groupBy("review_id").agg(*[F.max(c).alias(c) for c in REVIEW_FIELDS],
                                               F.max("_t").alias("date"))
    return curated, quarantined


def raw_ingest_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw tables with declared schemas, validate and merge reviews, write curated
    tables and a review quarantine (overwriting, so reruns write the same tables).

    Returns rows in, curated and quarantined per table, counted from what was written.
    """
    raw = _raw(spark, tables_dir)
    folder = output_dir(spark, "raw_ingest_validate", tables_dir)
    summary = []
    for name in ("review", "reviewer", "business", "checkin", "tip"):
        df = raw[name]
        if name == "review":
            curated, quarantined = curated_reviews(df)
            q = write_parquet(quarantined, f"{folder}/quarantine/review")
            q_count = q.agg(F.count("*")).scalar()
        else:
            curated = df if name == "business" else df.distinct()
            q_count = F.lit(0).cast("bigint")
        c = write_parquet(curated, f"{folder}/curated/{name}")
        summary.append(spark.range(1).select(
            F.lit(name).alias("table_name"), df.agg(F.count("*")).scalar().alias("rows_in"),
            c.agg(F.count("*")).scalar().alias("rows_curated"), q_count.alias("rows_quarantined")))
    return reduce(DataFrame.unionByName, summary)
