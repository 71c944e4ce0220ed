"""Expected-result SQL (DuckDB) for the user jobs, one constant per job."""

from churnlens.plans.sql_parts import (
    AS_OF, MEMBER_SINCE_TIME, MEMBERS, MERGED_REVIEWS, RECENT_CUT, REVIEW_TIME, USER_FEATURES,
    USER_FEATURES_COMPACT, USER_LABELS,
)
from churnlens.operators.users import PREDICTORS

USER_CHURN_LABELS_SQL = USER_LABELS

USER_ACTIVITY_SPAN_SQL = f"""
SELECT user_id, min({REVIEW_TIME}) AS first_review_date, max({REVIEW_TIME}) AS last_review_date
FROM review WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_PROFILE_FEATURES_SQL = f"""
SELECT user_id, review_count, average_stars, fans, useful, funny, cool,
       CASE WHEN friends IS NULL THEN 1 ELSE len(string_split(friends, ', ')) END AS friends_count,
       CASE WHEN elite IS NULL THEN 0 ELSE len(string_split(elite, ',')) END AS elite_years,
       2022 - year({MEMBER_SINCE_TIME}) + 1 AS member_years
FROM ({MEMBERS}) r"""

USER_BEHAVIOR_FEATURES_SQL = f"""
SELECT user_id, coalesce(sum(useful), 0) AS useful_sum, coalesce(sum(funny), 0) AS funny_sum,
       coalesce(sum(cool), 0) AS cool_sum, count(stars) AS stars_count, avg(stars) AS stars_mean,
       coalesce(sum(length(text)), 0) / nullif(count(stars), 0) AS avg_len,
       CASE WHEN count(stars) = 1 THEN 0.0 ELSE sqrt(var_samp(stars) / nullif(count(stars), 0)) END AS rating_std
FROM ({MERGED_REVIEWS}) m WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_CHURN_FEATURES_SQL = USER_FEATURES

USER_CHURN_FEATURES_COMPACT_SQL = USER_FEATURES_COMPACT

RECENCY_FEATURES_SQL = f"""
WITH l AS ({USER_LABELS}),
p AS (SELECT user_id, {MEMBER_SINCE_TIME} AS joined FROM ({MEMBERS}) r),
r AS (SELECT user_id, avg(length(text)) AS recent_avg_len FROM ({MERGED_REVIEWS}) m
      WHERE user_id IS NOT NULL AND review_time >= {RECENT_CUT} GROUP BY user_id)
SELECT l.user_id,
       CAST(date_diff('day', CAST(l.last_review_date AS DATE), CAST({AS_OF} AS DATE)) AS INTEGER)
         AS days_since_last_review,
       CAST(date_diff('day', CAST(p.joined AS DATE), CAST({AS_OF} AS DATE)) AS INTEGER) AS account_age_days,
       r.recent_avg_len
FROM l LEFT JOIN p ON p.user_id = l.user_id LEFT JOIN r ON r.user_id = l.user_id"""

USER_CHURN_BY_JOIN_YEAR_SQL = f"""
SELECT CAST(year(p.joined) AS INTEGER) AS join_year, count(*) AS users, sum(l.churn_label) AS churned,
       sum(l.churn_label)::DOUBLE / count(*) AS churn_rate
FROM ({USER_LABELS}) l JOIN (SELECT user_id, {MEMBER_SINCE_TIME} AS joined FROM ({MEMBERS}) r) p
  ON p.user_id = l.user_id
WHERE p.joined IS NOT NULL GROUP BY 1"""

# Held-out users per label: t = ceil(fraction * n), floor shares, leftover by largest remainder.
_QUOTAS = """
SELECT churn_label, n_label,
       floor_q + CASE WHEN row_number() OVER (ORDER BY rem DESC, churn_label) <= t - sum(floor_q) OVER ()
                      THEN 1 ELSE 0 END AS quota
FROM (SELECT churn_label, n_label, t, (t * n_label) // n AS floor_q, (t * n_label) % n AS rem
      FROM (SELECT churn_label, n_label, sum(n_label) OVER () AS n,
                   CAST(ceil({fraction} * sum(n_label) OVER ()) AS BIGINT) AS t
            FROM ({counts}) c) a) b"""

_LABEL_COUNTS = f"SELECT churn_label, count(*) AS n_label FROM ({USER_LABELS}) l GROUP BY churn_label"
_TEST_QUOTAS = _QUOTAS.format(fraction="0.15", counts=_LABEL_COUNTS)
_TRAIN_COUNTS = f"SELECT churn_label, n_label - quota AS n_label FROM ({_TEST_QUOTAS}) q"
_VALID_QUOTAS = _QUOTAS.format(fraction="0.10", counts=_TRAIN_COUNTS)

CHURN_LABEL_DISTRIBUTION_SQL = f"""
WITH q AS ({_TEST_QUOTAS}),
g AS (SELECT * FROM (VALUES ('all'), ('train'), ('test')) s(split), (VALUES (0), (1)) l(churn_label)),
c AS (SELECT 'all' AS split, churn_label, n_label AS users FROM q
      UNION ALL SELECT 'train', churn_label, n_label - quota FROM q
      UNION ALL SELECT 'test', churn_label, quota FROM q),
f AS (SELECT g.split, g.churn_label, coalesce(c.users, 0) AS users
      FROM g LEFT JOIN c ON c.split = g.split AND c.churn_label = g.churn_label)
SELECT split, CAST(churn_label AS INTEGER) AS churn_label, users,
       coalesce(users::DOUBLE / nullif(sum(users) OVER (PARTITION BY split), 0), 0) AS share
FROM f"""

CLASS_WEIGHT_SQL = f"""
WITH v AS ({_VALID_QUOTAS})
SELECT sum(n_label - quota) AS fit_rows,
       coalesce(sum(n_label - quota) FILTER (WHERE churn_label = 1), 0) AS positives,
       coalesce(sum(n_label - quota) FILTER (WHERE churn_label = 0), 0) AS negatives,
       coalesce(sum(n_label - quota) FILTER (WHERE churn_label = 0), 0)::DOUBLE
         / nullif(coalesce(sum(n_label - quota) FILTER (WHERE churn_label = 1), 0), 0) AS pos_weight
FROM v"""

TIME_BASED_SPLIT_SQL = f"""
WITH u AS (SELECT l.user_id, s.first_review_date, l.churn_label FROM ({USER_LABELS}) l
           LEFT JOIN (SELECT user_id, min({REVIEW_TIME}) AS first_review_date FROM review
                      WHERE user_id IS NOT NULL GROUP BY user_id) s ON s.user_id = l.user_id),
r AS (SELECT *, row_number() OVER (ORDER BY first_review_date ASC NULLS FIRST, user_id) AS rn,
             count(*) OVER () AS n FROM u)
SELECT user_id, first_review_date, churn_label,
       CASE WHEN rn > n - CAST(ceil(0.2 * n) AS BIGINT) THEN 'holdout' ELSE 'train' END AS split
FROM r"""

MODEL_FEATURE_MATRIX_SQL = f"""
SELECT user_id, churn_label, [{", ".join(f"CAST({c} AS DOUBLE)" for c in PREDICTORS)}] AS features
FROM ({USER_FEATURES}) f"""

USER_CHURN_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, {REVIEW_TIME} AS t FROM review WHERE user_id IS NOT NULL AND {REVIEW_TIME} IS NOT NULL),
d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2005-03-01', DATE '2022-01-02', INTERVAL 1 MONTH)),
s AS (SELECT day, user_id, max(t) < day - INTERVAL 365 DAY AS churned FROM d JOIN r ON t < day GROUP BY day, user_id),
c AS (SELECT s.day, s.churned, coalesce(b.churned, false) AS before
      FROM s LEFT JOIN s b ON b.user_id = s.user_id AND b.day = s.day - INTERVAL 1 MONTH)
SELECT d.day AS as_of, count(c.day) AS users, count(c.day) FILTER (WHERE NOT churned) AS active,
       count(c.day) FILTER (WHERE churned) AS churned, count(c.day) FILTER (WHERE churned AND NOT before) AS newly_churned,
       count(c.day) FILTER (WHERE before AND NOT churned) AS returned,
       count(c.day) FILTER (WHERE churned)::DOUBLE / nullif(count(c.day), 0) AS churn_rate
FROM d LEFT JOIN c ON c.day = d.day WHERE d.day > DATE '2005-03-01' GROUP BY d.day"""

CHURN_FORECAST_FEATURES_SQL = f"""
WITH m AS (SELECT * FROM ({MERGED_REVIEWS}) x WHERE user_id IS NOT NULL AND review_time IS NOT NULL),
s AS (SELECT * FROM (VALUES (DATE '2020-01-20'), (DATE '2021-01-19')) v(snapshot)),
p AS (SELECT user_id, CAST({MEMBER_SINCE_TIME} AS DATE) AS joined FROM ({MEMBERS}) r),
k AS (SELECT snapshot, user_id, count(*) AS reviews,
             count(*) FILTER (WHERE review_time >= snapshot - INTERVAL 365 DAY) AS reviews_last_year,
             snapshot - CAST(max(review_time) AS DATE) AS days_since_last_review,
             snapshot - CAST(min(review_time) AS DATE) AS days_since_first_review,
             avg(stars) AS stars_mean, avg(length(text)) AS avg_len
      FROM m JOIN s ON review_time < snapshot GROUP BY snapshot, user_id)
SELECT snapshot, k.user_id,
       CASE WHEN EXISTS (SELECT 1 FROM m WHERE m.user_id = k.user_id AND m.review_time >= k.snapshot
                         AND m.review_time < k.snapshot + INTERVAL 365 DAY) THEN 0 ELSE 1 END AS will_churn,
       reviews, reviews_last_year, days_since_last_review, days_since_first_review,
       snapshot - joined AS account_age_days, stars_mean, avg_len
FROM k LEFT JOIN p ON p.user_id = k.user_id WHERE reviews_last_year > 0"""

FRIEND_CHURN_FEATURES_SQL = f"""
WITH f AS (SELECT DISTINCT user_id, unnest(string_split(friends, ', ')) AS friend FROM reviewer),
c AS (SELECT f.user_id, count(*) AS friends, count(l.user_id) AS friends_reviewing,
             coalesce(sum(l.churn_label), 0) AS friends_churned
      FROM f LEFT JOIN ({USER_LABELS}) l ON l.user_id = f.friend
      WHERE friend NOT IN ('', 'None') AND friend <> f.user_id GROUP BY f.user_id)
SELECT r.user_id, coalesce(friends, 0) AS friends, coalesce(friends_reviewing, 0) AS friends_reviewing,
       coalesce(friends_churned, 0) AS friends_churned,
       friends_churned / nullif(friends_reviewing, 0) AS friends_churn_rate
FROM (SELECT DISTINCT user_id FROM reviewer) r LEFT JOIN c ON c.user_id = r.user_id"""
