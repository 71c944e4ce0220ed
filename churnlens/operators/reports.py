"""Dashboard summary tables over the business profile, the inactivity table and user features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens import params
from churnlens.functions.columns import activity_band, primary_category, quartile_bin, ratio
from churnlens.operators.relational import calendar_parts, densify_months, ranked_top_k


def rate_by(df: DataFrame, dims: Sequence[str | Column], flag: Column, total: str = "total_business",
            churned: str = "churned", rate: str = "churn_rate") -> DataFrame:
    """Rows, flagged rows and their ratio per group; null group keys form their own group."""
    return (df.groupBy(*dims)
            .agg(F.count("*").alias(total), F.sum(flag.cast("bigint")).cast("bigint").alias(churned))
            .withColumn(rate, ratio(churned, total)))


def churn_by_category(profile: DataFrame) -> DataFrame:
    """Businesses and flagged businesses per main category, most flagged first."""
    out = rate_by(profile.withColumn("main_cat", primary_category("categories")), ["main_cat"],
                  F.col("churn_flag"))
    return out.orderBy(F.col("churned").desc(), F.col("main_cat"))


def churn_by_state(profile: DataFrame) -> DataFrame:
    """Businesses and flagged businesses per cleaned state."""
    return rate_by(profile, ["state"], F.col("churn_flag")).orderBy("state")


def churn_by_first_review_year(profile: DataFrame) -> DataFrame:
    """Churn rate by the year of each business's first review, by ascending year."""
    dated = profile.filter(F.col("date_first").isNotNull()).withColumn(
        "open_year", F.year("date_first").cast("int"))
    return rate_by(dated, ["open_year"], F.col("churn_flag"), total="total").orderBy("open_year")


def churn_timeline(profile: DataFrame) -> DataFrame:
    """Flagged businesses by year and month of their last review, on a full month grid."""
    flagged = calendar_parts(profile.filter(F.col("churn_flag")), "date_last")
    counts = flagged.groupBy("year", "month").agg(F.count("*").alias("churned_count"))
    return densify_months(counts).orderBy("year", "month")


def churn_totals(profile: DataFrame) -> DataFrame:
    """One row of headline counts over the business profile."""
    return profile.agg(
        F.count("*").alias("businesses"),
        F.count_if(F.col("is_open") == 1).alias("open_businesses"),
        F.count_if(F.col("no_review_recent")).alias("quiet"),
        F.count_if(F.col("rating_drop")).alias("rating_drop"),
        F.count_if(F.col("churn_flag")).alias("churn_flagged"))


def category_state_churn(profile: DataFrame) -> DataFrame:
    """Businesses and flagged businesses per (main category, cleaned state)."""
    return rate_by(profile.withColumn("main_cat", primary_category("categories")),
                   ["main_cat", "state"], F.col("churn_flag"))


def churn_share_by_category(by_category: DataFrame) -> DataFrame:
    """Each category's share of all flagged businesses; null when nothing is flagged."""
    total = by_category.agg(F.sum("churned").alias("t")).scalar()
    return by_category.select("main_cat", "churned", ratio(F.col("churned"), total).alias("share"))


def top_churn_states(profile: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the most flagged businesses, ties to the smaller state."""
    counts = (profile.filter(F.col("churn_flag")).groupBy("state")
              .agg(F.count("*").alias("churned")))
    return ranked_top_k(counts, [F.col("churned").desc(), F.col("state")], k).select(
        F.col("rank").cast("int"), "state", "churned")


def top_by(report: DataFrame, by: str, key: str, k: int) -> DataFrame:
    """The first ``k`` rows of a report by ``by`` descending, ties to the smaller ``key``."""
    ranked = ranked_top_k(report, [F.col(by).desc(), F.col(key)], k)
    return ranked.select(F.col("rank").cast("int"), *[c for c in report.columns])


def inactivity_rate_by(inactivity: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Reviewed businesses and inactive ones per group (inactivity alone counts as churn)."""
    return rate_by(inactivity, dims, F.col("churned"))


def last_activity_by_month(inactivity: DataFrame) -> DataFrame:
    """Reviewed businesses by the month of their last review; no gap filling."""
    return (inactivity.filter(F.col("last_review_date").isNotNull())
            .groupBy(F.date_format("last_review_date", "yyyy-MM").alias("ym"))
            .agg(F.count("*").alias("count")).orderBy("ym"))


def _bands(spark, labels: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(i, label) for i, label in enumerate(labels)], "ord int, bin string")


def retention_by_activity_band(features: DataFrame, column: str = "review_count") -> DataFrame:
    """Users, churned users and retention per right-closed activity band; all bands kept."""
    banded = (features.withColumn("bin", activity_band(column)).filter(F.col("bin").isNotNull())
              .groupBy("bin").agg(F.count("*").alias("users"),
                                  F.sum("churn_label").cast("bigint").alias("churned")))
    grid = _bands(features.sparkSession, params.ACTIVITY_LABELS)
    out = grid.join(F.broadcast(banded), "bin", "left")
    return out.select(
        F.col("bin").alias("act_bin"),
        F.coalesce(F.col("users"), F.lit(0)).alias("users"),
        F.coalesce(F.col("churned"), F.lit(0)).cast("bigint").alias("churned"),
        (F.lit(1.0) - ratio(F.col("churned"), F.col("users"))).alias("retention"),
        "ord").orderBy("ord").drop("ord")


def _quartile_report(features: DataFrame, edges: Column, column: str) -> DataFrame:
    binned = (features.filter(F.col(column).isNotNull())
              .withColumn("bin", quartile_bin(column, edges[0], edges[1], edges[2]))
              .groupBy("bin").agg(F.count("*").alias("users"),
                                  F.sum(F.lit(1) - F.col("churn_label")).cast("bigint").alias("retained")))
    grid = _bands(features.sparkSession, ("Q1", "Q2", "Q3", "Q4"))
    out = grid.join(F.broadcast(binned), "bin", "left")
    return out.select(
        F.col("bin").alias("activity_bin"),
        F.coalesce(F.col("users"), F.lit(0)).alias("users"),
        F.coalesce(F.col("retained"), F.lit(0)).cast("bigint").alias("retained"),
        ratio(F.col("retained"), F.col("users")).alias("retention_rate"),
        "ord").orderBy("ord").drop("ord")


QUARTILES = (0.25, 0.5, 0.75)


def retention_by_activity_quartile(features: DataFrame, column: str = "review_count") -> DataFrame:
    """Retention per quartile of ``column`` with exact, linearly interpolated edges.

    The exact percentile keeps one counter per distinct value, which suits
    counts; ``approx_retention_by_activity_quartile`` is the sketch variant.
    """
    edges = features.agg(F.percentile(F.col(column).cast("double"),
                                      F.array(*[F.lit(q) for q in QUARTILES]))).scalar()
    return _quartile_report(features, edges, column)


def approx_retention_by_activity_quartile(features: DataFrame, column: str = "review_count",
                                          accuracy: int = 10000) -> DataFrame:
    """Retention per quartile with edges from a quantile sketch (rank error 1 / accuracy)."""
    edges = features.agg(F.percentile_approx(F.col(column), F.array(*[F.lit(q) for q in QUARTILES]),
                                             accuracy)).scalar()
    return _quartile_report(features, edges, column)
