"""The model jobs keep their laws: exact split sizes, early-stopping log, persistence, scoring."""

import math
import os

import pytest
from pyspark.sql import functions as F

from churnlens.operators import metrics
from churnlens.operators.users import PREDICTORS
from churnlens.plans import modelling, users
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def test_test_predictions_follow_the_split_rules(spark, sf001):
    preds = modelling.churn_model_train_evaluate(spark, sf001).toPandas()
    labels = users.user_churn_labels(spark, sf001).toPandas()
    n = len(labels)
    assert len(preds) == math.ceil(15 * n / 100)
    for lab in (0, 1):
        share = (labels.churn_label == lab).sum() * len(preds) / n
        assert abs((preds.churn_label == lab).sum() - share) <= 1
    assert preds.churn_probability.between(0, 1).all()
    assert ((preds.churn_probability >= 0.5).astype(int) == preds["pred"]).all()


def test_early_stopping_log(spark, sf001):
    log = modelling.churn_model_early_stopping(spark, sf001).toPandas().sort_values("round")
    assert log["round"].tolist() == list(range(1, len(log) + 1))
    best = log[log.is_best]
    assert len(best) == 1
    b = int(best["round"].iloc[0])
    assert len(log) <= b + 50 and 1 <= b <= 800
    assert best.valid_auc.iloc[0] == log.valid_auc.max()
    assert (log[log["round"] < b].valid_auc < log.valid_auc.max()).all()


def test_scores_importance_and_persistence(spark, sf001):
    scores = modelling.churn_model_scores(spark, sf001)
    assert scores.count() == users.features_of(spark, sf001).count()
    assert set(r.split for r in scores.select("split").distinct().collect()) == {"train", "validation", "test"}
    imp = modelling.feature_importance(spark, sf001).toPandas()
    for kind, rows in imp.groupby("kind"):
        rows = rows.sort_values("rank")
        assert (rows.importance > 0).all() and rows.importance.is_monotonic_decreasing
        assert rows["rank"].tolist() == list(range(1, len(rows) + 1)) and len(rows) <= 10
    persisted = modelling.churn_model_persist(spark, sf001).toPandas()
    assert persisted.same.all() and len(persisted) == scores.count()
    assert list(persisted.feature_order.iloc[0]) == list(PREDICTORS)


def test_batch_scores_equal_model_scores(spark, sf001):
    batch = modelling.batch_score_users(spark, sf001).select("user_id", "churn_probability")
    model = modelling.churn_model_scores(spark, sf001).select("user_id", F.col("churn_probability").alias("p"))
    joined = batch.join(model, "user_id")
    assert joined.count() == batch.count() == model.count()
    assert joined.filter(F.col("p") != F.col("churn_probability")).count() == 0


def test_batch_score_rejects_missing_predictors(spark, sf001):
    cm = modelling.trained_churn_model(spark, sf001)
    with pytest.raises(ValueError):
        modelling.batch_score(spark, cm.path, users.features_of(spark, sf001).drop("fans"))


def test_campaign_reports(spark, sf001):
    risk = modelling.churn_risk_by_state(spark, sf001).toPandas()
    active = modelling.churn_model_scores(spark, sf001).filter(F.col("churn_label") == 0).count()
    assert risk.users.sum() == active
    assert risk.mean_probability.between(0, 1).all() and (risk.at_risk <= risk.users).all()
    top = modelling.high_risk_users_top_k(spark, sf001).toPandas().sort_values("rank")
    assert len(top) == min(1000, active)
    assert top.churn_probability.is_monotonic_decreasing


def test_refit_full(spark, sf001):
    out = modelling.churn_model_refit_full(spark, sf001).toPandas()
    assert out.best_round.nunique() == 1 and 1 <= out.best_round.iloc[0] <= 800
    assert out.churn_probability.between(0, 1).all()


def test_auc_law_on_the_larger_tables(spark):
    sf = os.path.join(data_root(), "sf0.1")
    preds = modelling.churn_model_train_evaluate(spark, sf)
    scored = preds.select(F.col("churn_label").alias("label"), F.col("churn_probability").alias("score"))
    assert preds.count() >= 500
    assert metrics.roc_auc(scored).collect()[0].roc_auc >= 0.70


def test_model_key_follows_the_content(spark):
    rows = [("a", 1, 0.5), ("b", 0, 1.5), ("c", 0, None)]
    schema = "user_id string, churn_label int, mean double"
    key = modelling.content_key(spark.createDataFrame(rows, schema))
    assert key == modelling.content_key(spark.createDataFrame(rows[::-1], schema))
    changed = [("a", 0, 0.5), ("b", 1, 1.5), ("c", 0, None)]
    assert key != modelling.content_key(spark.createDataFrame(changed, schema))


def test_explanations_add_up_to_the_scores(spark, sf001):
    found = modelling.churn_score_explanations(spark, sf001)
    gap = F.abs(F.col("base_score") + F.aggregate("contributions", F.lit(0.0), lambda a, b: a + b) - F.col("score"))
    assert found.filter(gap > 1e-6).isEmpty() and found.select("base_score").distinct().count() == 1
    scores = modelling.churn_model_scores(spark, sf001).select("user_id", F.col("churn_probability").alias("p"))
    assert found.join(scores, "user_id").filter("p = churn_probability").count() == scores.count() == found.count()


def test_tuned_threshold_is_the_best_of_all(spark):
    # made-up scores with ties
    rows = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.7), (1, 0.7), (1, 0.6), (0, 0.5), (1, 0.4), (0, 0.3)]
    scored = spark.createDataFrame(rows, "label int, score double")

    def best(target):
        found = []
        for t in {s for _, s in rows}:
            tp, n = sum(y for y, s in rows if s >= t), sum(s >= t for _, s in rows)
            found += [(tp, t)] if tp / n >= target else []
        return max(found)[1] if found else 0.5

    for target in (0.5, 0.7, 0.75, 0.8, 0.9, 1.0):
        assert metrics.tuned_threshold(scored, target) == best(target)
    assert metrics.tuned_threshold(scored.filter("label = 0"), 0.8) == 0.5


def test_tuning_saves_a_copy_that_batch_scoring_uses(spark, sf001):
    rows = {r.split: r for r in modelling.churn_threshold_tune(spark, sf001).collect()}
    threshold = rows["validation"].threshold
    assert threshold == rows["test"].threshold and (threshold == 0.5 or rows["validation"].precision >= 0.8)
    cm = modelling.trained_churn_model(spark, sf001)
    assert cm.threshold == 0.5
    tuned = modelling.batch_score(spark, f"{cm.path.removesuffix('/final')}/final/tuned", users.features_of(spark, sf001))
    assert tuned.filter((F.col("churn_probability") >= threshold).cast("int") != F.col("pred")).isEmpty()


def test_forecast_rows_keep_the_snapshots_apart(spark, sf001):
    found = modelling.churn_forecast_backtest(spark, sf001)
    later = users.churn_forecast_features(spark, sf001).filter("snapshot = DATE '2021-01-19'")
    assert sorted(found.select("user_id", "will_churn").collect()) == sorted(later.select("user_id", "will_churn").collect())


def test_every_validation_user_is_scored_however_few_are_fitted(spark):
    rows = spark.range(4000).select(F.col("id").cast("string").alias("user_id"))
    assert 300 < modelling.bounded(rows, most=400).count() < 500
    assert modelling.bounded(rows, most=4000).count() == 4000
