"""Churn model jobs: training with early stopping, scoring, importance, persistence.

All jobs share one trained model per feature table, stored under the workspace
with its metadata (predictor order, best round, threshold and positive weight).
Its folder is named by the table's content, so changed input is trained on anew
and unchanged input finds its model.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import params
from churnlens.operators import explain, metrics
from churnlens.operators import model as gbt
from churnlens.operators.relational import fill_missing, home_state_per_user, ranked_top_k
from churnlens.operators.split import stratified_split
from churnlens.operators.users import PREDICTORS
from churnlens.plans.common import Tables, output_dir, publish
from churnlens.plans.users import churn_forecast_features, feature_array, features_of
from churnlens.sources.sinks import write_csv, write_parquet
from churnlens.sources.workspace import fresh_dir

FIRST_BUDGET = 100

# Up to so many fit users, a fit of FIRST_BUDGET rounds is tried before one of all rounds. With more, the validation curve
# still rises after those rounds, so they would only be fitted twice.
FEW_USERS = 100_000

# Predictors of the one-year forecast, in the order of the feature vector.
FORECAST_PREDICTORS = ("reviews", "reviews_last_year", "days_since_last_review", "days_since_first_review",
                       "account_age_days", "stars_mean", "avg_len")


@dataclass
class ChurnModel:
    """A trained churn model: MLlib trees, their node table and metadata.

    ``fitted`` is the model in memory that was saved, when it was trained just now.
    """

    path: str
    model: GBTClassificationModel
    table: gbt.TreeTable
    meta: dict
    fitted: GBTClassificationModel | None = None

    @property
    def best_round(self) -> int:
        return int(self.meta["best_round"])

    @property
    def threshold(self) -> float:
        return float(self.meta.get("threshold", params.THRESHOLD))

    def score(self, rows: DataFrame, keep=("user_id",)) -> DataFrame:
        """Probability from the trees up to the best round, and the thresholded label."""
        if self.best_round == self.table.rounds:
            whole = gbt.whole_scores(rows, self.model, keep, "_whole")
            scored = whole.select(*keep, F.col("_whole.probability").alias("churn_probability"))
        else:
            scored = gbt.score(rows, self.table, self.best_round, list(keep))
        return scored.withColumn("pred", (F.col("churn_probability") >= F.lit(self.threshold)).cast("int"))


def model_rows(features: DataFrame, folder: str, fraction: float = params.TEST_FRACTION,
               validation: float = params.VALIDATION_FRACTION) -> DataFrame:
    """Feature rows with predictor arrays and ``split`` = fit, validation or test, stored under ``folder``.

    The features and the split membership are written once each, so neither is
    recomputed by the branches that use them.
    """
    stored = write_parquet(features, f"{folder}/features")
    labels = stored.select("user_id", "churn_label")
    test = write_parquet(stratified_split(labels, "user_id", "churn_label", fraction, params.SEED),
                         f"{folder}/test_split")
    train = stratified_split(test.filter(F.col("split") == "train").drop("split"), "user_id", "churn_label",
                             validation, params.SEED, held_out="validation", kept="fit")
    membership = write_parquet(test.filter(F.col("split") == "test").unionByName(train), f"{folder}/split")
    rows = feature_array(stored).join(stored.select("user_id", "last_review_date"), "user_id")
    return rows.join(membership.drop("churn_label"), "user_id")


def staged_curve(rows: DataFrame, table: gbt.TreeTable) -> DataFrame:
    """Exact ROC-AUC and average precision of every tree prefix on fit and validation rows."""
    return metrics.areas_from_ranges(gbt.score_ranges(rows, table, "split"), ["split", "round"])


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def content_key(features: DataFrame) -> str:
    """A short key of the rows' content, whatever their order.

    Means differ in their last digits with the order of the rows, so numbers count to nine decimals.
    """
    kinds = dict(features.dtypes)
    columns = [F.round(c, 9) if kinds[c] == "double" else F.col(c) for c in sorted(features.columns)]
    rows, total = features.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{rows} {total}".encode()).hexdigest()[:12]


def bounded(rows: DataFrame, most: int = params.MAX_TRAINING_USERS) -> DataFrame:
    """The rows that a model is fitted on: all of them, or about ``most`` chosen by a hash of the user."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.filter(F.pmod(F.xxhash64("user_id", F.lit(params.SEED)), F.lit(1_000_000)) < share * 1_000_000)


def early_stopped(spark: SparkSession, rows: DataFrame, folder: str, metric: str = "roc_auc",
                  settings: gbt.BoostingSettings | None = None, patience: int = params.PATIENCE,
                  max_rounds: int = params.MAX_ROUNDS):
    """Fit until the patience rule stops on validation ``metric``: with a small round budget, then with the whole.

    More than ``FEW_USERS`` fit users get the whole budget at once, which gives the same trees.
    The fit users are bounded; every validation user is scored. Returns the fit's path,
    its per-round log, the best and the last round run, the positive weight, and the model in
    memory (None when an earlier call stored the fit). Each budget's fit and log are stored, so
    a second metric reuses them.
    """
    settings = settings or gbt.BoostingSettings()
    fit_rows = bounded(rows.filter(F.col("split") == "fit"))
    scored_rows = fit_rows.unionByName(rows.filter(F.col("split") == "validation"))
    users, pos_weight = fit_rows.agg(F.count("*"), F.coalesce(F.try_divide(
        F.count_if(F.col("churn_label") != 1).cast("double"),
        F.count_if(F.col("churn_label") == 1).cast("double")), F.lit(1.0))).first()
    budget = min(FIRST_BUDGET, max_rounds) if users <= FEW_USERS else max_rounds
    while True:
        path = f"{folder}/fits/{budget}"
        meta, model = gbt.load_metadata(spark, path), None
        if meta is None or meta.get("pos_weight") != pos_weight:
            model = gbt.fit(fit_rows, budget, settings, pos_weight)
            gbt.save(model, path, {"budget": budget, "pos_weight": pos_weight})
            log = None
        else:
            log = _stored(spark, f"{path}/curve")
        if log is None:
            _, table, _ = gbt.load(spark, path)
            log = write_parquet(staged_curve(scored_rows, table), f"{path}/curve")
        valid = [(r["round"], r[metric]) for r in
                 log.filter(F.col("split") == "validation").orderBy("round").collect()]
        best, last = gbt.first_stop(valid, patience)
        if best is not None or budget >= max_rounds:
            if best is None:
                best, last = gbt.best_of(valid), budget
            return path, log, best, last, pos_weight, model
        budget = max_rounds


def trained_churn_model(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> ChurnModel:
    """The shared churn model for ``tables_dir``: loaded when stored, else trained and stored.

    ``features`` is the user feature table of ``tables_dir`` when a caller has it stored already.
    """
    source = features if features is not None else features_of(spark, tables_dir)
    folder = f"{output_dir(spark, 'churn_model', tables_dir)}/{content_key(source)}"
    return stored_model(spark, folder, lambda: model_rows(source, folder), PREDICTORS)


def stored_model(spark: SparkSession, folder: str, rows: Callable[[], DataFrame], order: Sequence[str]) -> ChurnModel:
    """The model of ``folder``, trained first on ``rows()`` (predictors in ``order``) when there is none."""
    fitted = None
    if gbt.load_metadata(spark, f"{folder}/final") is None:
        path, log, best, last, pos_weight, fitted = early_stopped(
            spark, write_parquet(gbt.spread(rows()), f"{folder}/rows"), folder)
        write_parquet(_training_log(log, best, last), f"{folder}/final/log")
        gbt.save_metadata(f"{folder}/final", {
            "feature_order": list(order), "best_round": best, "rounds_run": last, "threshold": params.THRESHOLD,
            "pos_weight": pos_weight, "metric": "roc_auc", "model_path": f"{path}/gbt"})
    model, table, meta = gbt.load(spark, f"{folder}/final")
    return ChurnModel(f"{folder}/final", model, table, meta, fitted)


def _training_log(log: DataFrame, best: int, last: int) -> DataFrame:
    wide = (log.filter(F.col("round") <= last)
            .groupBy("round").agg(F.max(F.when(F.col("split") == "fit", F.col("roc_auc"))).alias("train_auc"),
                                  F.max(F.when(F.col("split") == "validation", F.col("roc_auc"))).alias("valid_auc")))
    return wide.select(F.col("round").cast("int"), "train_auc", "valid_auc",
                       (F.col("round") == best).alias("is_best"))


def _rows(spark: SparkSession, cm: ChurnModel) -> DataFrame:
    """The rows that the model was trained and tested on."""
    return spark.read.parquet(f"{cm.path.removesuffix('/final')}/rows")


def churn_model_train_evaluate(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Train (or reuse) the churn model, score the held-out test users and report metrics.

    Writes the test metrics (accuracy, precision, recall, F1, ROC-AUC, average
    precision) beside the model; returns the test predictions.
    """
    return evaluated(spark, trained_churn_model(spark, tables_dir, features))


def evaluated(spark: SparkSession, cm: ChurnModel) -> DataFrame:
    """Predictions for the model's test users, stored beside it with their metrics."""
    test = _rows(spark, cm).filter(F.col("split") == "test")
    scored = cm.score(test, keep=("user_id", "churn_label"))
    stored = write_parquet(scored.select("user_id", "churn_label", "churn_probability", "pred"),
                           f"{cm.path}/test_scores")
    as_scored = stored.select(F.col("churn_label").alias("label"), F.col("churn_probability").alias("score"))
    report = (metrics.classification_metrics(as_scored, cm.threshold)
              .select("accuracy", "precision", "recall", "f1",
                      metrics.roc_auc(as_scored).select("roc_auc").scalar().alias("roc_auc"),
                      metrics.average_precision(as_scored).select("average_precision").scalar()
                      .alias("average_precision")))
    write_parquet(report, f"{cm.path}/test_metrics")
    return stored


def churn_model_early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-round fit and validation ROC-AUC of the model and the round early stopping chose."""
    cm = trained_churn_model(spark, tables_dir)
    return spark.read.parquet(f"{cm.path}/log").orderBy("round")


def churn_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability, predicted label and split of every labelled user."""
    return labelled_scores(spark, trained_churn_model(spark, tables_dir))


def labelled_scores(spark: SparkSession, cm: ChurnModel) -> DataFrame:
    """What the model gives for all users that it was trained and tested on, with their split."""
    rows = _rows(spark, cm).withColumn(
        "split", F.when(F.col("split") == "fit", F.lit("train")).otherwise(F.col("split")))
    return cm.score(rows, keep=("user_id", "churn_label", "split")).select(
        "user_id", "churn_label", "churn_probability", "pred", "split")


def feature_importance(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The most important predictors of the model at its best round, by split count and by gain.

    Both are restricted to the trees that the model scores with; the gains of all predictors add up to 1.
    """
    cm = trained_churn_model(spark, tables_dir)
    found = gbt.split_importance(cm.table, cm.best_round, cm.meta["feature_order"])
    wide = spark.createDataFrame(found, "feature string, weight double, gain double")
    long = wide.unpivot(["feature"], ["weight", "gain"], "kind", "importance").filter(F.col("importance") > 0)
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.col("importance").desc(), "feature"))
    return (long.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)
            .select("kind", "rank", "feature", "importance"))


def churn_model_persist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the model trained in memory to a fresh folder, reload it and compare both on every user.

    A model that was stored by an earlier call is in no memory, so it is trained again.

    ``same`` holds when the reloaded trees put the user into the same leaf of every tree
    as the trees in memory, and give the same probability.
    """
    cm = trained_churn_model(spark, tables_dir)
    rows = _rows(spark, cm)
    fitted = cm.fitted or gbt.fit(bounded(rows.filter(F.col("split") == "fit")), cm.table.rounds,
                                  gbt.BoostingSettings(), cm.meta["pos_weight"])
    folder = fresh_dir(spark, "churn_model_persist")
    gbt.save(fitted, folder, cm.meta)
    model, table, meta = gbt.load(spark, folder)
    both = gbt.whole_scores(rows, fitted, ("user_id", "features"), "_before")
    both = gbt.whole_scores(both, model, ("user_id", "features", "_before"), "_after")
    compared = both.select("user_id", "features", (F.col("_after") == F.col("_before")).alias("same"))
    scored = ChurnModel(folder, model, table, meta).score(compared, keep=("user_id", "same"))
    return scored.select(
        "user_id", "churn_probability", "same",
        F.array(*[F.lit(c) for c in meta["feature_order"]]).alias("feature_order"),
        F.lit(int(meta["best_round"])).alias("best_round"),
        F.lit(float(meta.get("threshold", params.THRESHOLD))).alias("threshold"))


def batch_score(spark: SparkSession, model_path: str, features: DataFrame, output: str | None = None) -> DataFrame:
    """Score a feature table with a saved model; write ``user_id, churn_probability, pred`` as CSV.

    The predictors are taken in the saved order; a table missing one is rejected.
    """
    model, table, meta = gbt.load(spark, model_path)
    order = meta.get("feature_order", list(PREDICTORS))
    missing = [c for c in order if c not in features.columns]
    if missing:
        raise ValueError(f"feature table lacks predictors {missing}")
    rows = feature_array(features, order)
    scored = ChurnModel(model_path, model, table, meta).score(rows).select("user_id", "churn_probability", "pred")
    if output is None:
        return scored
    stored = write_parquet(scored, f"{output}/table")
    write_csv(stored, f"{output}/csv")
    return stored


def batch_score_users(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Score every user of the feature table with the saved model and write the scores."""
    features = features if features is not None else features_of(spark, tables_dir)
    cm = trained_churn_model(spark, tables_dir, features)
    return batch_score(spark, cm.path, features, output_dir(spark, "batch_score_users", tables_dir))


def churn_model_refit_full(spark: SparkSession, tables_dir: str, metric: str = "average_precision") -> DataFrame:
    """Pick the round count on validation ``metric``, refit on all training users, score test users.

    Beyond ``params.MAX_TRAINING_USERS`` training users the refit takes a share of them, chosen by a hash.
    """
    cm = trained_churn_model(spark, tables_dir)
    folder = cm.path.removesuffix("/final")
    rows = _rows(spark, cm)
    _, _, best, *_ = early_stopped(spark, rows, folder, metric=metric)
    train = bounded(rows.filter(F.col("split") != "test"))
    settings = gbt.BoostingSettings()
    refit = gbt.fit(train, best, settings)
    path = f"{output_dir(spark, 'churn_model_refit_full', tables_dir)}/model"
    gbt.save(refit, path, {"feature_order": list(PREDICTORS), "best_round": best,
                           "threshold": params.THRESHOLD, "metric": metric})
    model, table, meta = gbt.load(spark, path)
    scored = ChurnModel(path, model, table, meta).score(rows.filter(F.col("split") == "test"),
                                                        keep=("user_id", "churn_label"))
    return scored.select("user_id", "churn_label", "churn_probability", "pred",
                         F.lit(best).cast("int").alias("best_round"))


def churn_risk_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted risk and at-risk count of still-active users per home state."""
    t = Tables(spark, tables_dir)
    active = churn_model_scores(spark, tables_dir).filter(F.col("churn_label") == 0)
    homes = home_state_per_user(t.review, t.business).select("user_id", "home_state")
    placed = active.join(homes, "user_id", "left").withColumn(
        "state", F.coalesce("home_state", F.lit(params.UNKNOWN_STATE)))
    return placed.groupBy("state").agg(F.count("*").alias("users"),
                                       F.avg("churn_probability").alias("mean_probability"),
                                       F.sum("pred").cast("bigint").alias("at_risk"))


def high_risk_users_top_k(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` still-active users most likely to churn, ranked, with their last review."""
    cm = trained_churn_model(spark, tables_dir)
    active = labelled_scores(spark, cm).filter(F.col("churn_label") == 0)
    top = ranked_top_k(active.select("user_id", "churn_probability"),
                       [F.col("churn_probability").desc(), F.col("user_id")], k)
    last = _rows(spark, cm).select("user_id", "last_review_date")
    return top.join(last, "user_id", "left").select(
        F.col("rank").cast("int"), "user_id", "churn_probability", "last_review_date")


def churn_score_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each predictor raised or lowered every user's churn score, as Shapley values.

    Each predictor's mean absolute contribution is reported beside the model.
    """
    cm = trained_churn_model(spark, tables_dir)
    found = explain.contributions(cm.score(_rows(spark, cm), keep=("user_id", "features")), cm.table, cm.best_round,
                                  ("user_id", "churn_probability"))
    probability = F.col("churn_probability")
    stored = write_parquet(found.select("user_id", "churn_probability", F.ln(probability / (1 - probability)).alias("score"),
                                        "base_score", "contributions"), f"{cm.path}/explanations")
    names = F.array(*[F.lit(c) for c in cm.meta["feature_order"]])
    each = stored.select(F.explode(F.arrays_zip(names.alias("feature"), F.col("contributions").alias("c"))).alias("f"))
    report = each.groupBy(F.col("f.feature").alias("feature")).agg(F.avg(F.abs("f.c")).alias("mean_abs_contribution"))
    publish(report, f"{cm.path}/explanation_report", order=[F.col("mean_abs_contribution").desc()])
    return stored


def churn_threshold_tune(spark: SparkSession, tables_dir: str, min_precision: float = params.TARGET_PRECISION) -> DataFrame:
    """Choose the threshold of best recall at the target precision and save it with a copy of the model.

    The copy in ``tuned`` beside the model refers to the same trees, and ``batch_score``
    uses its threshold. The original keeps its own.
    """
    cm = trained_churn_model(spark, tables_dir)
    rows = _rows(spark, cm).filter(F.col("split").isin("validation", "test"))
    scored = write_parquet(cm.score(rows, keep=("split", "churn_label")), f"{cm.path}/tuning_scores").select(
        "split", F.col("churn_label").alias("label"), F.col("churn_probability").alias("score"))
    threshold = metrics.tuned_threshold(scored.filter(F.col("split") == "validation"), min_precision)
    gbt.save_metadata(f"{cm.path}/tuned", {**cm.meta, "threshold": threshold, "min_precision": min_precision})
    return reduce(DataFrame.unionByName, [
        metrics.classification_metrics(scored.filter(F.col("split") == split), threshold).select(
            F.lit(split).alias("split"), F.lit(threshold).alias("threshold"), "tp", "fp", "fn", "tn", "precision", "recall")
        for split in ("validation", "test")])


def forecast_rows(features: DataFrame, fitted: date, tested: date) -> DataFrame:
    """Rows to fit, validate (10 %, stratified) and test the one-year forecast on, each from its own snapshot.

    Unknown values count as 0.
    """
    known = fill_missing(features).withColumnRenamed("will_churn", "churn_label")
    earlier = stratified_split(known.filter(F.col("snapshot") == fitted).select("user_id", "churn_label"), "user_id",
                               "churn_label", params.VALIDATION_FRACTION, params.SEED, held_out="validation", kept="fit")
    fit = known.filter(F.col("snapshot") == fitted).join(earlier.drop("churn_label"), "user_id")
    both = fit.unionByName(known.filter(F.col("snapshot") == tested).withColumn("split", F.lit("test")))
    return feature_array(both, FORECAST_PREDICTORS, ("user_id", "churn_label", "split"))


def churn_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast who will write no review in the next year: fitted on one year's users, tested on the next year's.

    The model and its test metrics are stored like those of the churn model.
    """
    features = churn_forecast_features(spark, tables_dir)
    folder = f"{output_dir(spark, 'churn_forecast_model', tables_dir)}/{content_key(features)}"
    cm = stored_model(spark, folder, lambda: forecast_rows(features, *params.FORECAST_SNAPSHOTS), FORECAST_PREDICTORS)
    return evaluated(spark, cm).withColumnRenamed("churn_label", "will_churn")
