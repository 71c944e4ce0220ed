"""Expected-result SQL (DuckDB) for the streaming jobs: each equals the batch answer over the whole table."""

from churnlens.plans.sql_parts import CUTOFF, REVIEW_STATS, REVIEW_TIME

_PASSING = f"""
SELECT * FROM review WHERE user_id IS NOT NULL AND business_id IS NOT NULL
  AND coalesce(stars BETWEEN 1 AND 5, false) AND {REVIEW_TIME} IS NOT NULL"""

REVIEW_STREAM_INGEST_SQL = f"""
SELECT review_id, max(user_id) AS user_id, max(business_id) AS business_id, max(stars) AS stars,
       max(useful) AS useful, max(funny) AS funny, max(cool) AS cool, max(text) AS text,
       max({REVIEW_TIME}) AS review_time
FROM ({_PASSING}) p GROUP BY review_id"""

_MERGED = f"""
SELECT review_id, max(user_id) AS user_id, max(business_id) AS business_id, max(stars) AS stars,
       max({REVIEW_TIME}) AS review_time
FROM review GROUP BY review_id"""

USER_ACTIVITY_STREAM_SQL = f"""
SELECT user_id, min(review_time) AS first_review_date, max(review_time) AS last_review_date,
       count(*) AS review_cnt, CASE WHEN max(review_time) < {CUTOFF} THEN 1 ELSE 0 END AS churn_label
FROM ({_MERGED}) m WHERE user_id IS NOT NULL AND review_time IS NOT NULL GROUP BY user_id"""

BUSINESS_ACTIVITY_STREAM_SQL = f"""
SELECT *, coalesce(date_last < {CUTOFF}, false) AS no_review_recent FROM ({REVIEW_STATS}) s"""

MONTHLY_REVIEW_COUNTS_STREAM_SQL = f"""
SELECT strftime(review_time, '%Y-%m') AS review_month, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
       avg(stars) AS mean_stars
FROM ({_MERGED}) m WHERE review_time IS NOT NULL GROUP BY 1"""
