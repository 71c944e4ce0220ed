"""Evaluation of a churn score: counts at a threshold, curves and areas.

Every function takes a table of scored rows with an integer ``label`` (1 =
churned) and a double ``score``, so a model's output and any stand-in score
are evaluated the same way.

Curves start from one row per distinct score (per group), holding its
positives and negatives; running totals over descending scores come from
``churnlens.operators.ordering.running_sums``, which never sorts in one task.
The ROC-AUC is exact: ties count one half, with no binning or sampling.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import params
from churnlens.functions.columns import ratio, ratio_or_zero
from churnlens.operators.ordering import running_sums


def _counts(scored: DataFrame, threshold: float, label: str, score: str) -> list:
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    return [F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
            F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn")]


def _rates(df: DataFrame) -> DataFrame:
    precision = ratio_or_zero("tp", F.col("tp") + F.col("fp"))
    recall = ratio_or_zero("tp", F.col("tp") + F.col("fn"))
    df = df.withColumns({"precision": precision, "recall": recall})
    return df.withColumn("f1", ratio_or_zero(2 * F.col("precision") * F.col("recall"),
                                             F.col("precision") + F.col("recall")))


def classification_metrics(scored: DataFrame, threshold: float = params.THRESHOLD,
                           label: str = "label", score: str = "score") -> DataFrame:
    """One row: tp, fp, fn, tn, accuracy, precision, recall, F1; zero denominators give 0."""
    counts = scored.agg(*_counts(scored, threshold, label, score))
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    out = _rates(counts.withColumn("accuracy", ratio_or_zero(F.col("tp") + F.col("tn"), total)))
    return out.select("tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def confusion_matrix(scored: DataFrame, threshold: float = params.THRESHOLD,
                     label: str = "label", score: str = "score") -> DataFrame:
    """Four rows (actual, predicted) in {0, 1} x {0, 1}; empty cells hold 0."""
    cells = scored.groupBy(F.col(label).cast("int").alias("actual"),
                           (F.col(score) >= F.lit(threshold)).cast("int").alias("predicted")).count()
    grid = scored.sparkSession.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)],
                                               "actual int, predicted int")
    return (grid.join(F.broadcast(cells), ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).alias("users"))
            .orderBy("actual", "predicted"))


def score_curve(scored: DataFrame, by: Sequence[str] = (), label: str = "label",
                score: str = "score") -> DataFrame:
    """One row per distinct score (per group) with its positives, negatives and the
    running ``tp``/``fp`` (rows scoring at least that much) and rank from the top.
    """
    per_score = scored.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(F.col(label).cast("bigint")).alias("pos"),
        F.sum((F.col(label) != 1).cast("bigint")).alias("neg"))
    per_score = per_score.withColumn("one", F.lit(1).cast("bigint"))
    curve = running_sums(per_score, [F.col("score").desc()], ["pos", "neg", "one"], by=by)
    return curve.select(*by, "score", "pos", "neg", F.col("cum_pos").alias("tp"),
                        F.col("cum_neg").alias("fp"), F.col("cum_one").alias("k"))


def auc_from_curve(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC-AUC per group from a score curve; null when a class is empty."""
    per = curve.groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_area"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return per.select(*by, "positives", "negatives",
                      ratio("_area", F.col("positives") * F.col("negatives")).alias("roc_auc"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: class sizes and the exact area under the ROC curve."""
    return auc_from_curve(score_curve(scored, label=label, score=score))


def _second_difference(c: str):
    return F.col(f"{c}_next") - 2 * F.col(c) + F.col(f"{c}_prev")


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """ROC points from the origin, interior collinear points dropped.

    A point is dropped when both second differences of ``fp`` and ``tp`` are 0
    at it; the first and last distinct scores are always kept.
    """
    curve = score_curve(scored, label=label, score=score)
    prev = curve.select((F.col("k") + 1).alias("k"), F.col("tp").alias("tp_prev"), F.col("fp").alias("fp_prev"))
    nxt = curve.select((F.col("k") - 1).alias("k"), F.col("tp").alias("tp_next"), F.col("fp").alias("fp_next"))
    linked = curve.join(prev, "k", "left").join(nxt, "k", "left")
    keep = (F.col("tp_prev").isNull() | F.col("tp_next").isNull()
            | (_second_difference("fp") != 0) | (_second_difference("tp") != 0))
    kept = linked.filter(keep).select("score", "tp", "fp", F.lit(1).cast("bigint").alias("one"))
    totals = curve.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    p, n = totals.select("P").scalar(), totals.select("N").scalar()
    numbered = running_sums(kept, [F.col("score").desc()], ["one"])
    points = numbered.select(F.col("cum_one").cast("int").alias("point"), F.col("score").alias("threshold"),
                             ratio("fp", n).alias("fpr"), ratio("tp", p).alias("tpr"))
    origin = scored.sparkSession.range(1).select(
        F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        ratio(F.lit(0), n).alias("fpr"), ratio(F.lit(0), p).alias("tpr"))
    return origin.unionByName(points)


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall at every distinct score, plus the (recall 0, precision 1) end."""
    curve = score_curve(scored, label=label, score=score)
    p = curve.agg(F.sum("pos")).scalar()
    points = curve.select(F.col("score").alias("threshold"),
                          ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
                          F.coalesce(ratio("tp", p), F.lit(1.0)).alias("recall"))
    end = scored.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"))
    return points.unionByName(end)


def average_precision_from_curve(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Step-wise area under the precision-recall curve; null without positives."""
    per = curve.groupBy(*by).agg(
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_s"),
        F.sum("pos").alias("_p"))
    return per.select(*by, ratio("_s", "_p").alias("average_precision"))


def average_precision(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: average precision, ``sum(recall step * precision)`` over descending scores."""
    return average_precision_from_curve(score_curve(scored, label=label, score=score))


def areas_from_ranges(packed: DataFrame, by: Sequence[str], most: int = 1_000_000) -> DataFrame:
    """Exact ``roc_auc`` and ``average_precision`` per group, null as those of a score curve.

    ``packed`` has the columns ``by``, ``range`` (0 holds the highest scores), and the scores of positives
    and negatives as packed doubles in ``pos`` and ``neg``. A group's ranges pass one after the other, so a
    task holds the scores of one range, and equal ones only once when there are more than ``most``.
    """
    keys = list(by)
    schema = T.StructType([*[packed.schema[c] for c in keys],
                           *[T.StructField(c, T.DoubleType()) for c in ("roc_auc", "average_precision")]])

    def distinct(parts):
        score, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return (score, *[np.bincount(place, np.concatenate([p[i] for p in parts]), len(score)) for i in (1, 2)])

    def counted(pieces):
        parts, size = [], 0
        for *_, pos, neg in pieces:
            for scores, positive in ((np.frombuffer(pos), 1.0), (np.frombuffer(neg), 0.0)):
                parts.append((scores, np.full(len(scores), positive), np.full(len(scores), 1 - positive)))
                size += len(scores)
            if size > most:
                parts, size = [distinct(parts)], 0
        return distinct(parts)

    def run(batches):
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for key, ranges in groupby(rows, lambda row: row[:-3]):
            tp = fp = area = steps = 0.0
            for _, pieces in groupby(ranges, lambda row: row[-3]):
                _, pos, neg = (x[::-1] for x in counted(pieces))
                above, below = tp + np.cumsum(pos), fp + np.cumsum(neg)
                area += (neg * (above - pos / 2)).sum()
                steps += (pos * above / (above + below)).sum()
                tp, fp = above[-1], below[-1]
            yield pd.DataFrame([(*key, area / (tp * fp) if tp and fp else None, steps / tp if tp else None)],
                               columns=schema.names)

    ordered = packed.select(*keys, "range", "pos", "neg").repartition(*keys).sortWithinPartitions(*keys, "range")
    return ordered.mapInPandas(run, schema)


# Threshold grid of the sweep: 0.05, 0.10, ..., 0.95, each the double nearest its decimal.
SWEEP_THRESHOLDS = tuple(float(Decimal(i) / Decimal(100)) for i in range(5, 100, 5))


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS,
                    min_precision: float = 0.8, label: str = "label", score: str = "score") -> DataFrame:
    """Counts and rates at every threshold in one pass, marking the best recall at the target.

    ``best`` is the row meeting ``precision >= min_precision`` with the highest
    recall, ties to the larger threshold; the window is over the grid only.
    """
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [c.alias(f"{c_name}_{i}") for c, c_name in zip(
            _counts(scored, t, label, score), ("tp", "fp", "fn", "tn"))]
    wide = scored.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(
        F.lit(t).alias("threshold"), *[F.col(f"{c}_{i}").alias(c) for c in ("tp", "fp", "fn", "tn")])
        for i, t in enumerate(thresholds)])).alias("r")
    long = _rates(wide.select(rows).select("r.*"))
    long = long.withColumn("meets_target", F.col("precision") >= F.lit(min_precision))
    best = Window.orderBy(F.col("meets_target").desc(), F.col("recall").desc(), F.col("threshold").desc())
    return (long.withColumn("best", (F.row_number().over(best) == 1) & F.col("meets_target"))
            .select("threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1",
                    "meets_target", "best").orderBy("threshold"))


def tuned_threshold(scored: DataFrame, min_precision: float, default: float = params.THRESHOLD,
                    label: str = "label", score: str = "score") -> float:
    """The score from which on precision is at least ``min_precision`` and recall is highest.

    Every distinct score is a candidate, ties go to the larger one, and ``default`` is
    returned when none reaches the precision.
    """
    curve = score_curve(scored, label=label, score=score)
    enough = curve.filter(ratio_or_zero("tp", F.col("tp") + F.col("fp")) >= min_precision)
    best = enough.orderBy(F.col("tp").desc(), F.col("score").desc()).select("score").first()
    return best["score"] if best else default
