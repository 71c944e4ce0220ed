"""Bring a stored table up to date with newer reviews by computing anew only the rows they touch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.reviews import matching
from churnlens.sources.workspace import ensure_checkpoint_dir


def touched_by(newer: DataFrame, review: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The values of ``key`` that ``newer`` reviews touch, and every row of ``review`` that decides about them.

    ``review`` holds all rows so far, the newer ones included. A re-sent review can move
    to another user or business, so all values that its copies ever named are touched,
    and all copies of every review of theirs are returned.
    """
    ensure_checkpoint_dir(review.sparkSession)
    sent = newer.select("review_id").distinct().checkpoint()
    touched = matching(review, sent, "review_id").select(key).filter(F.col(key).isNotNull()).distinct().checkpoint()
    own = matching(review, touched, key).select("review_id").distinct().checkpoint()
    return touched, matching(review, own, "review_id")


def refreshed(stored: DataFrame, newer: DataFrame, review: DataFrame, key: str,
              summarise: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """``stored`` with the rows of all touched keys replaced by ``summarise(copies, touched)``.

    Refreshing twice with the same reviews changes nothing.
    """
    touched, copies = touched_by(newer, review, key)
    fresh = summarise(copies, touched).join(touched, key, "left_semi")
    return stored.join(touched, key, "left_anti").unionByName(fresh)
