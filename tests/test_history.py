"""Churn at past dates, forecast features, friends and markets, on small rows made up for the tests."""

import itertools
from datetime import date, datetime, timedelta

from churnlens.operators import friends, history, markets
from churnlens.sources.schemas import BUSINESS, CHECKIN, REVIEW, REVIEWER, TIP


def _reviews(spark, rows):
    return spark.createDataFrame([(f"r{i}", u, "b", 4.0, 0, 0, 0, text, day) for i, (u, day, text) in enumerate(rows)], REVIEW)


# Gaps around a year, spells of a day or two, midnights, unusable dates.
DAYS = {
    "a": ["2018-01-10 10:00:00", "2019-01-12 09:00:00", "2019-01-12 09:00:00", "2021-06-01 00:00:00"],
    "b": ["2018-02-01 00:00:00", "2019-02-02 00:00:00"],
    "c": ["2018-01-31 23:59:59", "2019-02-03 00:00:00", "2020-02-04T12:00:00"],
    "d": ["2019-02-30 10:00:00", None],
}


def test_history_equals_a_recount_at_any_date(spark):
    rows = [(u, d, "x") for u, days in DAYS.items() for d in days]
    times = {u: [datetime.fromisoformat(d) for d in days if d and "02-30" not in d] for u, days in DAYS.items()}
    dates = [date(2018, 1, 1) + timedelta(days=n) for n in range(0, 1300, 1)]

    def churned(user, day):
        at = datetime(day.year, day.month, day.day)
        past = [t for t in times[user] if t < at]
        return bool(past) and max(past) < at - timedelta(days=365)

    got = {r.as_of: r for r in history.churn_history(_reviews(spark, rows), dates).collect()}
    assert len(got) == len(dates)
    for day in dates:
        before = (day.replace(day=1) - timedelta(days=1)).replace(day=1)
        now, then = ({u for u in times if churned(u, d)} for d in (day, before))
        users = sum(any(t < datetime(day.year, day.month, day.day) for t in ts) for ts in times.values())
        r = got[day]
        assert (r.users, r.churned, r.active, r.newly_churned, r.returned) == (
            users, len(now), users - len(now), len(now - then), len(then - now)), day
        assert r.churn_rate == (len(now) / users if users else None)


def test_history_of_no_reviews_has_every_date(spark):
    rows = history.churn_history(spark.createDataFrame([], REVIEW), history.first_days(date(2020, 11, 1), date(2021, 2, 1))).collect()
    assert [(r.users, r.churned, r.churn_rate) for r in rows] == [(0, 0, None)] * 4


def test_later_reviews_change_no_predictor(spark):
    known = [("a", "2019-05-01 10:00:00", "abc"), ("a", "2019-12-01 10:00:00", "a"), ("b", "2019-06-01 10:00:00", None)]
    later = [("a", "2020-03-01 10:00:00", "much longer"), ("c", "2020-03-01 10:00:00", "x")]
    nobody, snapshot = spark.createDataFrame([], REVIEWER), [date(2020, 1, 20)]
    first, second = ({r.user_id: r.asDict() for r in history.features_at(_reviews(spark, rows), nobody, snapshot).collect()}
                     for rows in (known, known + later))
    assert first.keys() == second.keys() == {"a", "b"}
    assert (first["a"].pop("will_churn"), second["a"].pop("will_churn")) == (1, 0)
    assert first == second
    assert (first["a"]["reviews"], first["a"]["avg_len"], first["a"]["days_since_last_review"]) == (2, 2.0, 50)


def test_friends_are_distinct_others(spark):
    lists = {"a": "b, b, a, c, None, ", "b": None, "c": "None", "d": "a,b, c", "e": "zz, b"}
    members = spark.createDataFrame([(u, "n", 0, None, 0, 0, 0, None, f, 0, 1.0, 0) for u, f in lists.items()] * 2, REVIEWER)
    labels = spark.createDataFrame([("b", 1), ("c", 0)], "user_id string, churn_label int")
    got = {r.user_id: tuple(r)[1:] for r in friends.friend_churn(members, labels).collect()}
    assert got == {"a": (2, 2, 1, 0.5), "b": (0, 0, 0, None), "c": (0, 0, 0, None), "d": (2, 1, 0, 0.0), "e": (2, 1, 1, 1.0)}


def test_market_years_compare_with_the_year_before_only(spark):
    listing = [("b", "n", None, None, "PA", None, 0.0, 0.0, 4.0, 1, 1, None, " Food , Bars", None, None)]
    review = _reviews(spark, [("u", f"{y}-01-01 00:00:00", "x") for y in (2017, 2018, 2018, 2020)])
    checkin = spark.createDataFrame([("b", "2018-01-01 00:00:00, 2018-01-01 00:00:00, soon")] * 2, CHECKIN)
    tip = spark.createDataFrame([("u", "b", "t", "2021-01-01 00:00:00", 0), ("u", "gone", "t", "2021-01-01 00:00:00", 0)], TIP)
    rows = markets.activity_trend(spark.createDataFrame(listing, BUSINESS), markets.yearly_events(review, checkin, tip)).collect()
    years = [(2017, 1, 0, 0, None), (2018, 2, 2, 0, 1.0), (2020, 1, 0, 0, None), (2021, 0, 0, 1, -1.0)]
    expected = [(d, n, *y) for (d, n), y in itertools.product([("category", "Food"), ("state", "PA")], years)]
    assert sorted(map(tuple, rows), key=lambda r: r[:3]) == expected
