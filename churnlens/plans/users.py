"""User jobs: churn labels, activity spans, the two feature tables, splits and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import params
from churnlens.functions.columns import parse_event_time, ratio
from churnlens.operators import history, relational
from churnlens.operators.friends import friend_churn
from churnlens.operators.quality import value_counts
from churnlens.operators.relational import restrict_to_ids
from churnlens.operators import users as ops
from churnlens.operators.split import stratified_split, time_split
from churnlens.plans.common import Tables, output_dir
from churnlens.sources.sinks import write_ids, write_parquet
from churnlens.sources.tables import read_ids


def user_churn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churned (1) when the latest review is over a year before the analysis date."""
    return ops.churn_labels(Tables(spark, tables_dir).review)


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last usable review time of every reviewing user."""
    return ops.activity_span(Tables(spark, tables_dir).review, "user_id", parse_event_time("date"))


def user_profile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile features per member."""
    return ops.user_profile_features(Tables(spark, tables_dir).reviewer)


def user_behavior_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote sums, star statistics and text length per reviewing user."""
    return ops.user_behavior_features(Tables(spark, tables_dir).review)


def features_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18-column feature table over an export folder (lazy)."""
    t = Tables(spark, tables_dir)
    return ops.user_features(t.review, t.reviewer)


def _store_with_split(features: DataFrame, folder: str, fraction: float) -> DataFrame:
    stored = write_parquet(features, f"{folder}/features")
    split = stratified_split(stored.select("user_id", "churn_label"), "user_id", "churn_label", fraction,
                             params.SEED)
    split = write_parquet(split, f"{folder}/split")
    write_ids(split.filter(F.col("split") == "train"), "user_id", f"{folder}/train_ids")
    write_ids(split.filter(F.col("split") == "test"), "user_id", f"{folder}/test_ids")
    return stored


def user_churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the feature table, with train and test id lists (15 % test, stratified)."""
    folder = output_dir(spark, "user_churn_features", tables_dir)
    return _store_with_split(features_of(spark, tables_dir), folder, params.TEST_FRACTION)


def user_churn_features_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the compact feature table, with an 80/20 stratified id split."""
    t = Tables(spark, tables_dir)
    folder = output_dir(spark, "user_churn_features_compact", tables_dir)
    return _store_with_split(ops.user_features_compact(t.review, t.reviewer), folder,
                             params.COMPACT_TEST_FRACTION)


def recency_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since last review, account age and mean recent review length per user."""
    t = Tables(spark, tables_dir)
    return ops.recency_features(t.review, t.reviewer)


def user_churn_by_join_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate of reviewing users per year of joining."""
    t = Tables(spark, tables_dir)
    return ops.churn_by_join_year(t.review, t.reviewer)


def latest_review_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most recent review and its business."""
    return relational.latest_review_per_user(Tables(spark, tables_dir).review)


def home_state_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most-reviewed state."""
    t = Tables(spark, tables_dir)
    return relational.home_state_per_user(t.review, t.business)


def labelled_split(spark: SparkSession, tables_dir: str, fraction: float = params.TEST_FRACTION) -> DataFrame:
    """``user_id, churn_label, split`` over the labelled users (lazy)."""
    labels = ops.churn_labels(Tables(spark, tables_dir).review).select("user_id", "churn_label")
    return stratified_split(labels, "user_id", "churn_label", fraction, params.SEED)


def stratified_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-size, label-proportional train/test split of labelled users.

    The id lists are written one id per line, then reloaded to select rows by
    membership, which is how a later stage picks its training users.
    """
    folder = output_dir(spark, "stratified_test_split", tables_dir)
    split = write_parquet(labelled_split(spark, tables_dir), f"{folder}/split")
    for name in ("train", "test"):
        write_ids(split.filter(F.col("split") == name), "user_id", f"{folder}/{name}_ids")
    labels = split.drop("split")
    chosen = [restrict_to_ids(labels, read_ids(spark, f"{folder}/{name}_ids"), "user_id")
              .withColumn("split", F.lit(name)) for name in ("train", "test")]
    return chosen[0].unionByName(chosen[1]).select("user_id", "churn_label", "split")


def time_based_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold out the 20 % of labelled users who started reviewing last."""
    review = Tables(spark, tables_dir).review
    first = ops.activity_span(review, "user_id", parse_event_time("date")).select(
        "user_id", "first_review_date")
    users = ops.churn_labels(review).select("user_id", "churn_label").join(first, "user_id", "left")
    out = time_split(users, "user_id", "first_review_date", params.TIME_HOLDOUT_FRACTION)
    return out.select("user_id", "first_review_date", "churn_label", "split")


def churn_label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per label overall and within the train and test split, with shares."""
    split = labelled_split(spark, tables_dir)
    tagged = split.select("churn_label", F.explode(F.array(F.lit("all"), F.col("split"))).alias("split"))
    counts = value_counts(tagged, "churn_label", by=["split"]).withColumnRenamed("count", "users")
    grid = spark.createDataFrame([(s, lab) for s in ("all", "train", "test") for lab in (0, 1)],
                                 "split string, churn_label int")
    full = grid.join(F.broadcast(counts), ["split", "churn_label"], "left").withColumn(
        "users", F.coalesce(F.col("users"), F.lit(0)))
    totals = full.groupBy("split").agg(F.sum("users").alias("_n"))
    return (full.join(F.broadcast(totals), "split")
            .select("split", "churn_label", "users",
                    F.coalesce(ratio("users", "_n"), F.lit(0.0)).alias("share")))


def fit_validation_split(split: DataFrame, fraction: float = params.VALIDATION_FRACTION) -> DataFrame:
    """Split the training rows again into ``fit`` and ``validation`` by the same exact rule."""
    train = split.filter(F.col("split") == "train").drop("split")
    return stratified_split(train, "user_id", "churn_label", fraction, params.SEED,
                            held_out="validation", kept="fit")


def class_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negatives over positives among the fit users (validation and test excluded)."""
    fit = fit_validation_split(labelled_split(spark, tables_dir)).filter(F.col("split") == "fit")
    counts = fit.agg(F.count("*").alias("fit_rows"),
                     F.count_if(F.col("churn_label") == 1).alias("positives"),
                     F.count_if(F.col("churn_label") != 1).alias("negatives"))
    return counts.withColumn("pos_weight", ratio("negatives", "positives"))


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType, T.BooleanType)


def feature_array(features: DataFrame, predictors=ops.PREDICTORS, keep=("user_id", "churn_label")) -> DataFrame:
    """The columns to ``keep`` and ``features``: the predictors as an array of doubles.

    Raises ``TypeError`` when a predictor column is not numeric or boolean.
    """
    types = {f.name: f.dataType for f in features.schema.fields}
    missing = [c for c in predictors if c not in types]
    if missing:
        raise ValueError(f"feature table lacks predictors {missing}")
    bad = [c for c in predictors if not isinstance(types[c], _NUMERIC)]
    if bad:
        raise TypeError(f"predictors must be numeric or boolean, got {[(c, types[c].simpleString()) for c in bad]}")
    values = [F.col(c).cast("int").cast("double") if isinstance(types[c], T.BooleanType)
              else F.col(c).cast("double") for c in predictors]
    return features.select(*keep, F.array(*values).alias("features"))


def model_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user feature table as a 15-double predictor array and the label."""
    return feature_array(ops.drop_leakage(features_of(spark, tables_dir)))


def user_churn_history(spark: SparkSession, tables_dir: str, dates=None) -> DataFrame:
    """Active, churned, newly churned and returning users on the first day of every month, or on other ``dates``."""
    return history.churn_history(Tables(spark, tables_dir).review, dates or history.first_days(*params.HISTORY_MONTHS))


def churn_forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store what was known of active users at each snapshot, with what they did in the year after."""
    t = Tables(spark, tables_dir)
    folder = output_dir(spark, "churn_forecast_features", tables_dir)
    return write_parquet(history.features_at(t.review, t.reviewer, params.FORECAST_SNAPSHOTS), f"{folder}/features")


def friend_churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's friends, those who review and those who have churned."""
    t = Tables(spark, tables_dir)
    return friend_churn(t.reviewer, ops.churn_labels(t.review))
