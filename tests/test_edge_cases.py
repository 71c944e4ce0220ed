"""Hand-computed edge cases of the churn rules, on small rows built here.

All ids, names and values below are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from churnlens.functions import columns as C
from churnlens.operators import businesses, metrics, reports, users
from churnlens.operators.relational import home_state_per_user, latest_review_per_user
from churnlens.sources.schemas import BUSINESS, CHECKIN, REVIEW, REVIEWER

OLD, NEW = "2020-06-01 12:00:00", "2021-12-01 12:00:00"


def _business(spark, rows):
    full = [(bid, f"name {bid}", None, "city", state, None, 30.0, -80.0, 4.0, 10, is_open, None, cats, None, None)
            for bid, state, is_open, cats in rows]
    return spark.createDataFrame(full, BUSINESS)


def _reviews(spark, rows):
    return spark.createDataFrame(
        [(rid, uid, bid, stars, 0, 0, 0, text, date) for rid, uid, bid, stars, text, date in rows], REVIEW)


def test_business_flags(spark):
    cases = {
        "quiet": (1, [4.0] * 10, []),
        "few": (1, [4.0] * 9, []),
        "closed": (0, [4.0] * 10, []),
        "declining": (1, [5.0] * 9, [(1.0, NEW)]),
        "between": (1, [4.0] * 9, [(4.0, "2021-01-21 00:00:00")]),
        "on_cutoff": (1, [4.0] * 9, [(4.0, "2021-01-19 00:00:00")]),
        "drop_03": (1, [5.0] * 3 + [4.0] * 6, [(4.0, NEW)]),
        "never": (1, [], []),
    }
    biz_rows, rev_rows = [], []
    for bid, (is_open, old, new) in cases.items():
        biz_rows.append((bid, "CA", is_open, "Food"))
        rev_rows += [(f"{bid}-o{i}", "u", bid, s, "x", OLD) for i, s in enumerate(old)]
        rev_rows += [(f"{bid}-n{i}", "u", bid, s, "x", d) for i, (s, d) in enumerate(new)]
    profile = businesses.business_profile(_business(spark, biz_rows), _reviews(spark, rev_rows),
                                          spark.createDataFrame([], CHECKIN))
    got = {r.business_id: (r.no_review_recent, r.rating_drop, r.churn_flag) for r in profile.collect()}
    assert got == {
        "quiet": (True, True, True), "few": (True, False, False), "closed": (True, True, False),
        "declining": (False, True, False), "between": (False, True, False),
        "on_cutoff": (False, True, False), "drop_03": (False, False, False), "never": (False, False, False),
    }


def test_labels_at_the_cutoff(spark):
    review = _reviews(spark, [("r1", "a", "b", 4.0, "x", "2021-01-18 23:59:59"),
                              ("r2", "b", "b", 4.0, "x", "2021-01-19 00:00:00"),
                              ("r3", "c", "b", 4.0, "x", "2021-02-30 10:00:00")])
    got = {r.user_id: r.churn_label for r in users.churn_labels(review).collect()}
    assert got == {"a": 1, "b": 0, "c": 0}


def test_behaviour_statistics(spark):
    review = _reviews(spark, [("r1", "a", "b", 1.0, "ab", OLD), ("r2", "a", "b", 3.0, "abcd", OLD),
                              ("r3", "a", "b", 5.0, None, OLD), ("r4", "s", "b", 4.0, "abc", OLD)])
    got = {r.user_id: r for r in users.user_behavior_features(review).collect()}
    assert got["a"].stars_mean == 3.0 and got["a"].avg_len == 2.0
    assert got["a"].rating_std == pytest.approx(1.154701, abs=1e-6)
    assert got["s"].rating_std == 0.0


def test_profile_counts_and_membership(spark):
    rows = [("u1", "x", 1, "2021-12-31 10:00:00", 0, 0, 0, None, None, 0, 4.0, 0),
            ("u2", "x", 1, "not a date", 0, 0, 0, "", "", 0, 4.0, 0),
            ("u3", "x", 1, "2010-01-01 00:00:00", 0, 0, 0, "2019,2020", "None", 0, 4.0, 0),
            ("u4", "x", 1, "2010-01-01T00:00:00", 0, 0, 0, "20,20", "a, b", 0, 4.0, 0)]
    got = {r.user_id: (r.friends_count, r.elite_years, r.member_years)
           for r in users.user_profile_features(spark.createDataFrame(rows, REVIEWER)).collect()}
    assert got == {"u1": (1, 0, 2), "u2": (1, 1, None), "u3": (1, 2, 13), "u4": (2, 2, 13)}


def test_state_and_category_cleaning(spark):
    df = spark.createDataFrame([("CA", " Food , Bars"), ("ca", None), ("XMS", ""), (None, "\tShops\n,x"),
                                (" PA", "food")], "state string, categories string")
    got = [(r.s, r.c) for r in df.select(C.clean_state("state").alias("s"),
                                          C.primary_category("categories").alias("c")).collect()]
    assert got == [("CA", "Food"), ("XX", "Unknown"), ("XX", ""), ("XX", "Shops"), ("XX", "food")]


def test_event_time_parsing(spark):
    texts = ["2019-02-29 10:00:00", "2020-02-29 10:00:00", "2019-13-45 25:61:00", "0000-00-00 00:00:00",
             "2021-01-19T08:00:00", "2027-05-01 00:00:00", "2021-01-19 00:00:00\n", "2021-01-19 00:00:00.5",
             "2021-01-19", "", "N/A", None]
    got = [r.t for r in spark.createDataFrame([(t,) for t in texts], "d string")
           .select(C.parse_event_time("d").alias("t")).collect()]
    assert got == [None, datetime(2020, 2, 29, 10), None, None, datetime(2021, 1, 19, 8), datetime(2027, 5, 1),
                   None, None, None, None, None, None]


def test_activity_bands(spark):
    df = spark.createDataFrame([(v,) for v in (0, 5, 6, 20, 21, 50, 51)], "v long")
    got = [r.b for r in df.select(C.activity_band("v").alias("b")).collect()]
    assert got == [None, "Low (≤5 reviews)", "Medium (6–20)", "Medium (6–20)", "High (21–50)",
                   "High (21–50)", "Very High (>50)"]


def test_quartile_report_keeps_empty_bins(spark):
    rows = [(f"u{v}", v, 0) for v in (1, 2, 3, 4, 10, 20)]
    features = spark.createDataFrame(rows, "user_id string, review_count long, churn_label int")
    got = {r.activity_bin: r.users for r in reports.retention_by_activity_quartile(features).collect()}
    assert got == {"Q1": 2, "Q2": 1, "Q3": 1, "Q4": 2}
    same = spark.createDataFrame([("a", 3, 1), ("b", 3, 0)], "user_id string, review_count long, churn_label int")
    got = {r.activity_bin: (r.users, r.retention_rate) for r in reports.retention_by_activity_quartile(same).collect()}
    assert got == {"Q1": (2, 0.5), "Q2": (0, None), "Q3": (0, None), "Q4": (0, None)}


def test_timeline_is_a_full_grid(spark):
    profile = spark.createDataFrame([(True, datetime(2018, 3, 5)), (True, datetime(2020, 11, 1)),
                                     (False, datetime(2019, 1, 1))], "churn_flag boolean, date_last timestamp_ntz")
    rows = reports.churn_timeline(profile).collect()
    assert len(rows) == 36 and sum(r.churned_count for r in rows) == 2
    empty = reports.churn_timeline(profile.filter(~F.col("churn_flag")))
    assert empty.count() == 0


def test_last_state_and_home_state(spark):
    biz = _business(spark, [("b1", "AZ", 1, "Food"), ("b2", "NV", 1, "Food")])
    review = _reviews(spark, [("r1", "u", "b1", 4.0, "x", "2019-01-01 00:00:00"),
                              ("r2", "u", "b1", 4.0, "x", "2019-02-01 00:00:00"),
                              ("r3", "u", "b2", 4.0, "x", "2019-03-01 00:00:00")])
    latest = latest_review_per_user(review).collect()[0]
    home = home_state_per_user(review, biz).collect()[0]
    assert (latest.business_id, home.home_state, home.reviews_in_state) == ("b2", "AZ", 2)


def test_metrics_on_six_rows(spark):
    scored = spark.createDataFrame(list(zip([0, 0, 1, 1, 0, 1], [0.1, 0.4, 0.35, 0.8, 0.5, 0.5])),
                                   "label int, score double")
    m = metrics.classification_metrics(scored).collect()[0]
    assert (m.tp, m.fp, m.fn, m.tn) == (2, 1, 1, 2)
    assert m.accuracy == m.precision == m.recall == pytest.approx(2 / 3)
    assert metrics.roc_auc(scored).collect()[0].roc_auc == pytest.approx(0.722222, abs=1e-6)
    assert metrics.average_precision(scored).collect()[0].average_precision == pytest.approx(0.755556, abs=1e-6)
    cells = {(r.actual, r.predicted): r.users for r in metrics.confusion_matrix(scored).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    curve = metrics.roc_curve(scored).orderBy("point").collect()
    assert (curve[0].fpr, curve[0].tpr, curve[0].threshold) == (0.0, 0.0, None)
    assert (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)


def test_auc_of_one_class_is_null(spark):
    scored = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, score double")
    assert metrics.roc_auc(scored).collect()[0].roc_auc is None


def test_users_of_superseded_copies_keep_their_row_and_date(spark):
    review = _reviews(spark, [("r1", "first", "b", 4.0, "aa", NEW), ("r1", "second", "b", 5.0, "b", OLD),
                              ("r2", "second", "b", 2.0, None, None)])
    got = {r.user_id: r for r in users.user_features(review, spark.createDataFrame([], REVIEWER)).collect()}
    assert got.keys() == {"first", "second"}
    assert (got["first"].last_review_date, got["first"].churn_label) == (datetime(2021, 12, 1, 12), 0)
    assert (got["first"].stars_mean, got["first"].avg_len) == (0.0, 0.0)
    assert (got["second"].last_review_date, got["second"].churn_label) == (datetime(2020, 6, 1, 12), 1)
    # the largest text of r1 is "b", and both reviews are rated
    assert (got["second"].stars_mean, got["second"].avg_len) == (3.5, 0.5)
