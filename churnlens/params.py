"""Default parameters of the churn jobs.

Every operator takes these as arguments; the values here are the defaults the
jobs use when nothing else is given.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

# Analysis date and windows: a user or business is quiet when its last review is
# more than ``INACTIVE_DAYS`` before ``AS_OF``; "recent" reviews are those in the
# last ``RECENT_DAYS`` (30 x 12) days.
AS_OF = datetime(2022, 1, 19, 0, 0, 0)
INACTIVE_DAYS = 365
RECENT_DAYS = 360

# Rating-drop rule: at least MIN_REVIEWS reviews and a recent mean more than
# MIN_DROP stars below the all-time mean (or no recent review at all).
MIN_REVIEWS = 10
MIN_DROP = 0.3

# Fallback labels for unusable state and category values.
UNKNOWN_STATE = "XX"
UNKNOWN_CATEGORY = "Unknown"

# Valid star range of a review.
STARS_LO = 1.0
STARS_HI = 5.0

# Activity bands over the profile review count: right-closed edges and labels.
ACTIVITY_EDGES = (0, 5, 20, 50, 1e9)
ACTIVITY_LABELS = ("Low (≤5 reviews)", "Medium (6–20)", "High (21–50)", "Very High (>50)")

# Splits.
TEST_FRACTION = 0.15
COMPACT_TEST_FRACTION = 0.20
VALIDATION_FRACTION = 0.10
TIME_HOLDOUT_FRACTION = 0.20
SEED = 42

# Boosting settings of the churn model.
LEARNING_RATE = 0.08
MAX_DEPTH = 6
SUBSAMPLE = 0.8
COLSAMPLE = 0.8
MAX_ROUNDS = 800
PATIENCE = 50
THRESHOLD = 0.5

# Precision on validation users that a tuned threshold must reach.
TARGET_PRECISION = 0.80


def cutoff(as_of: datetime = AS_OF, days: int = INACTIVE_DAYS) -> datetime:
    """The instant ``days`` whole days before ``as_of``."""
    return as_of - timedelta(days=days)

# Users that a model is fitted and validated on at most; beyond it, a share of them chosen by a hash of their id.
MAX_TRAINING_USERS = 1_000_000

# Dates at which the history of churn is judged, and snapshots of the one-year forecast: fit on the first, test on the second.
HISTORY_MONTHS = (date(2005, 4, 1), date(2022, 1, 1))
FORECAST_SNAPSHOTS = (date(2020, 1, 20), date(2021, 1, 19))
