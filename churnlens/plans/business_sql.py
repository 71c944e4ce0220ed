"""Expected-result SQL (DuckDB) for the business and dashboard jobs, one constant per job."""

from churnlens.plans.sql_parts import (
    CHECKIN_TOTALS, CLEAN_STATE, CUTOFF, INACTIVITY, MAIN_CAT, MERGED_REVIEWS, PROFILE, REVIEW_STATS,
    REVIEW_TIME, USER_FEATURES, USER_FEATURES_COMPACT,
)

BUSINESS_CHURN_PROFILE_SQL = PROFILE

BUSINESS_REVIEW_STATS_SQL = REVIEW_STATS

CHECKIN_TOTALS_SQL = CHECKIN_TOTALS

BUSINESS_ACTIVITY_SPAN_SQL = f"""
SELECT business_id, min({REVIEW_TIME}) AS first_review_date, max({REVIEW_TIME}) AS last_review_date
FROM review WHERE business_id IS NOT NULL GROUP BY business_id"""

QUIET_BUSINESSES_SQL = f"""
SELECT b.business_id, b.is_open, l.date_last, coalesce(l.date_last < {CUTOFF}, false) AS no_review_recent
FROM business b LEFT JOIN (SELECT business_id, max({REVIEW_TIME}) AS date_last FROM review
                           WHERE business_id IS NOT NULL GROUP BY business_id) l
  ON l.business_id = b.business_id"""

RATING_DROP_BUSINESSES_SQL = f"""
SELECT b.business_id, s.cnt_hist, s.cnt_recent, s.star_hist, s.star_recent,
       coalesce(s.cnt_hist >= 10 AND (s.cnt_recent = 0 OR s.star_recent + 0.3 < s.star_hist), false) AS rating_drop
FROM business b LEFT JOIN ({REVIEW_STATS}) s ON s.business_id = b.business_id"""

BUSINESS_INACTIVITY_SQL = INACTIVITY

BUSINESS_DIMENSION_CLEAN_SQL = f"""
SELECT business_id, {CLEAN_STATE} AS state_clean, {MAIN_CAT} AS main_cat FROM business"""

BUSINESS_OPENING_YEAR_SQL = f"""
WITH f AS (SELECT business_id, min({REVIEW_TIME}) AS first_time FROM review
           WHERE business_id IS NOT NULL GROUP BY business_id),
any_open AS (SELECT count(open_date) > 0 AS listed FROM business)
SELECT b.business_id,
       CAST(CASE WHEN (SELECT listed FROM any_open)
            THEN year(CASE WHEN regexp_full_match(b.open_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                           THEN try_strptime(b.open_date, '%Y-%m-%d') END)
            ELSE year(f.first_time) END AS INTEGER) AS open_year,
       CASE WHEN (SELECT listed FROM any_open) THEN 'open_date' ELSE 'first_review' END AS source
FROM business b LEFT JOIN f ON f.business_id = b.business_id"""

RATING_DROP_LAST_N_SQL = f"""
WITH r AS (SELECT * FROM ({MERGED_REVIEWS}) m
           WHERE business_id IS NOT NULL AND review_time IS NOT NULL AND stars IS NOT NULL),
o AS (SELECT business_id, count(*) AS reviews, avg(stars) AS star_hist, max(review_time) AS last_time
      FROM r GROUP BY business_id),
n AS (SELECT business_id, avg(stars) AS last_n_mean FROM (
        SELECT business_id, stars, row_number() OVER (PARTITION BY business_id
               ORDER BY review_time DESC, review_id) AS rn FROM r) x WHERE rn <= 5 GROUP BY business_id)
SELECT b.business_id, o.reviews, o.star_hist, n.last_n_mean,
       coalesce(o.last_time < {CUTOFF}, false) AS no_review_recent,
       coalesce(n.last_n_mean <= o.star_hist - 0.3, false) AS declining,
       coalesce(o.last_time < {CUTOFF}, false) AND coalesce(n.last_n_mean <= o.star_hist - 0.3, false)
         AS quiet_and_declining
FROM business b LEFT JOIN o ON o.business_id = b.business_id LEFT JOIN n ON n.business_id = b.business_id"""

BUSINESS_MONTHLY_RATING_TREND_SQL = f"""
SELECT business_id, month, reviews, mean_stars,
       sum(reviews) OVER (PARTITION BY business_id ORDER BY month) AS cum_reviews
FROM (SELECT business_id, strftime(review_time, '%Y-%m') AS month, count(*) AS reviews, avg(stars) AS mean_stars
      FROM ({MERGED_REVIEWS}) m WHERE business_id IS NOT NULL AND review_time IS NOT NULL
      GROUP BY 1, 2) t"""

BUSINESS_CHURN_BY_CATEGORY_SQL = f"""
SELECT {MAIN_CAT} AS main_cat, count(*) AS total_business, count(*) FILTER (WHERE churn_flag) AS churned,
       (count(*) FILTER (WHERE churn_flag))::DOUBLE / count(*) AS churn_rate
FROM ({PROFILE}) p GROUP BY 1"""

BUSINESS_CHURN_BY_STATE_SQL = f"""
SELECT state, count(*) AS total_business, count(*) FILTER (WHERE churn_flag) AS churned,
       (count(*) FILTER (WHERE churn_flag))::DOUBLE / count(*) AS churn_rate
FROM ({PROFILE}) p GROUP BY 1"""

BUSINESS_CHURN_BY_OPEN_YEAR_SQL = f"""
SELECT CAST(year(date_first) AS INTEGER) AS open_year, count(*) AS total,
       count(*) FILTER (WHERE churn_flag) AS churned,
       (count(*) FILTER (WHERE churn_flag))::DOUBLE / count(*) AS churn_rate
FROM ({PROFILE}) p WHERE date_first IS NOT NULL GROUP BY 1"""

BUSINESS_CHURN_TIMELINE_SQL = f"""
WITH f AS (SELECT year(date_last) AS y, month(date_last) AS m FROM ({PROFILE}) p WHERE churn_flag),
g AS (SELECT y.year, mo.month FROM (SELECT unnest(range(min(y), max(y) + 1)) AS year FROM f) y,
      (SELECT unnest(range(1, 13)) AS month) mo)
SELECT CAST(g.year AS INTEGER) AS year, CAST(g.month AS INTEGER) AS month,
       (SELECT count(*) FROM f WHERE f.y = g.year AND f.m = g.month) AS churned_count
FROM g"""

BUSINESS_CHURN_TOTALS_SQL = f"""
SELECT count(*) AS businesses, count(*) FILTER (WHERE is_open = 1) AS open_businesses,
       count(*) FILTER (WHERE no_review_recent) AS quiet, count(*) FILTER (WHERE rating_drop) AS rating_drop,
       count(*) FILTER (WHERE churn_flag) AS churn_flagged
FROM ({PROFILE}) p"""

TOP_CHURN_STATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, state) AS INTEGER) AS rank, state, count(*) AS churned
FROM ({PROFILE}) p WHERE churn_flag GROUP BY state ORDER BY rank LIMIT 5"""

TOP_CHURN_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY churned DESC, main_cat) AS INTEGER) AS rank, *
FROM ({BUSINESS_CHURN_BY_CATEGORY_SQL}) c ORDER BY rank LIMIT 10"""

TOP_STATES_BY_CHURN_RATE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY churn_rate DESC, state) AS INTEGER) AS rank, *
FROM ({BUSINESS_CHURN_BY_STATE_SQL}) c ORDER BY rank LIMIT 5"""

CHURN_SHARE_BY_CATEGORY_SQL = f"""
SELECT main_cat, churned, churned::DOUBLE / nullif(sum(churned) OVER (), 0) AS share
FROM ({BUSINESS_CHURN_BY_CATEGORY_SQL}) c"""

CATEGORY_STATE_CHURN_SQL = f"""
SELECT {MAIN_CAT} AS main_cat, state, count(*) AS total_business, count(*) FILTER (WHERE churn_flag) AS churned,
       (count(*) FILTER (WHERE churn_flag))::DOUBLE / count(*) AS churn_rate
FROM ({PROFILE}) p GROUP BY 1, 2"""

LAST_ACTIVITY_BY_MONTH_SQL = f"""
SELECT strftime(last_review_date, '%Y-%m') AS ym, count(*) AS count
FROM ({INACTIVITY}) i WHERE last_review_date IS NOT NULL GROUP BY 1"""

BUSINESS_CHURN_BY_CATEGORY_SCRIPT_SQL = f"""
SELECT main_cat, count(*) AS total_business, sum(churned) AS churned, sum(churned)::DOUBLE / count(*) AS churn_rate
FROM ({INACTIVITY}) i GROUP BY 1"""

BUSINESS_CHURN_BY_STATE_SCRIPT_SQL = f"""
SELECT state, count(*) AS total_business, sum(churned) AS churned, sum(churned)::DOUBLE / count(*) AS churn_rate
FROM ({INACTIVITY}) i GROUP BY 1"""

BUSINESS_CHURN_BY_OPEN_YEAR_SCRIPT_SQL = f"""
SELECT open_year, count(*) AS total_business, sum(churned) AS churned,
       sum(churned)::DOUBLE / count(*) AS churn_rate
FROM ({INACTIVITY}) i WHERE open_year IS NOT NULL GROUP BY 1"""

_BANDS = """
SELECT * FROM (VALUES (0, 'Low (≤5 reviews)', 0, 5), (1, 'Medium (6–20)', 5, 20),
                      (2, 'High (21–50)', 20, 50), (3, 'Very High (>50)', 50, 1000000000)) t(ord, act_bin, lo, hi)"""

RETENTION_BY_ACTIVITY_BAND_SQL = f"""
WITH f AS ({USER_FEATURES})
SELECT b.act_bin, count(f.user_id) AS users, coalesce(sum(f.churn_label), 0) AS churned,
       1 - sum(f.churn_label)::DOUBLE / nullif(count(f.user_id), 0) AS retention
FROM ({_BANDS}) b LEFT JOIN f ON f.review_count > b.lo AND f.review_count <= b.hi
GROUP BY b.ord, b.act_bin ORDER BY b.ord"""

_QUARTILE_EDGES = "quantile_cont(review_count, [0.25, 0.5, 0.75])"

RETENTION_BY_ACTIVITY_QUARTILE_SQL = f"""
WITH f AS (SELECT * FROM ({USER_FEATURES_COMPACT}) c WHERE review_count IS NOT NULL),
e AS (SELECT {_QUARTILE_EDGES} AS q FROM f),
b AS (SELECT f.*, CASE WHEN review_count <= e.q[1] THEN 'Q1' WHEN review_count <= e.q[2] THEN 'Q2'
                       WHEN review_count <= e.q[3] THEN 'Q3' ELSE 'Q4' END AS bin FROM f, e),
g AS (SELECT * FROM (VALUES ('Q1'), ('Q2'), ('Q3'), ('Q4')) t(activity_bin))
SELECT g.activity_bin, count(b.user_id) AS users, coalesce(sum(1 - b.churn_label), 0) AS retained,
       sum(1 - b.churn_label)::DOUBLE / nullif(count(b.user_id), 0) AS retention_rate
FROM g LEFT JOIN b ON b.bin = g.activity_bin GROUP BY g.activity_bin"""

_LATEST = f"""
SELECT user_id, review_id, business_id, review_time FROM (
  SELECT user_id, review_id, review_time, max(business_id) AS business_id,
         row_number() OVER (PARTITION BY user_id ORDER BY review_time DESC, review_id) AS rn
  FROM (SELECT user_id, review_id, business_id, {REVIEW_TIME} AS review_time FROM review) r
  WHERE user_id IS NOT NULL AND review_time IS NOT NULL
  GROUP BY user_id, review_id, review_time) x WHERE rn = 1"""

LATEST_REVIEW_PER_USER_SQL = _LATEST

USER_CHURN_BY_LAST_STATE_SQL = f"""
WITH l AS ({_LATEST}), f AS ({USER_FEATURES}),
s AS (SELECT business_id, {CLEAN_STATE} AS state FROM business)
SELECT coalesce(s.state, 'XX') AS state, count(*) AS total_users, sum(f.churn_label) AS churned,
       sum(f.churn_label)::DOUBLE / count(*) AS churn_rate
FROM l JOIN f ON f.user_id = l.user_id LEFT JOIN s ON s.business_id = l.business_id
GROUP BY 1"""

HOME_STATE_PER_USER_SQL = f"""
WITH m AS (SELECT * FROM ({MERGED_REVIEWS}) x WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
s AS (SELECT m.user_id, coalesce(b.state, 'XX') AS state, count(*) AS n
      FROM m LEFT JOIN (SELECT DISTINCT ON (business_id) business_id, state FROM business) b
        ON b.business_id = m.business_id GROUP BY 1, 2)
SELECT user_id, state AS home_state, n AS reviews_in_state FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, state) AS rn FROM s) x WHERE rn = 1"""

USER_CHURN_BY_HOME_STATE_SQL = f"""
WITH c AS ({USER_FEATURES_COMPACT}), h AS ({HOME_STATE_PER_USER_SQL})
SELECT coalesce(h.home_state, 'XX') AS state, count(*) AS users, sum(c.churn_label) AS churned,
       sum(c.churn_label)::DOUBLE / count(*) AS churn_rate
FROM c LEFT JOIN h ON h.user_id = c.user_id GROUP BY 1"""

MONTHLY_ACTIVE_REVIEWERS_SQL = f"""
WITH m AS (SELECT user_id, review_time, strftime(review_time, '%Y-%m') AS month
           FROM ({MERGED_REVIEWS}) x WHERE user_id IS NOT NULL AND review_time IS NOT NULL),
n AS (SELECT month, count(*) AS new_users FROM (
        SELECT user_id, strftime(min(review_time), '%Y-%m') AS month FROM m GROUP BY user_id) f GROUP BY month)
SELECT a.month, a.reviews, a.active_users, coalesce(n.new_users, 0) AS new_users
FROM (SELECT month, count(*) AS reviews, count(DISTINCT user_id) AS active_users FROM m GROUP BY month) a
LEFT JOIN n ON n.month = a.month"""

MARKET_ACTIVITY_TREND_SQL = f"""
WITH e AS (
  SELECT business_id, year(review_time) AS year, 'r' AS kind FROM ({MERGED_REVIEWS}) m
  UNION ALL SELECT business_id, year({REVIEW_TIME}), 'c'
  FROM (SELECT business_id, unnest(string_split(date, ', ')) AS date FROM (SELECT DISTINCT * FROM checkin) d) x
  UNION ALL SELECT business_id, year({REVIEW_TIME}), 't' FROM (SELECT DISTINCT * FROM tip) d),
b AS (SELECT DISTINCT ON (business_id) business_id, {CLEAN_STATE} AS state_clean, {MAIN_CAT} AS main_cat FROM business),
y AS (SELECT dimension, name, year, count(*) FILTER (WHERE kind = 'r') AS reviews,
             count(*) FILTER (WHERE kind = 'c') AS checkins, count(*) FILTER (WHERE kind = 't') AS tips
      FROM (SELECT 'category' AS dimension, main_cat AS name, year, kind FROM e JOIN b USING (business_id)
            UNION ALL SELECT 'state', state_clean, year, kind FROM e JOIN b USING (business_id)) u
      WHERE year IS NOT NULL GROUP BY ALL)
SELECT y.dimension, y.name, CAST(y.year AS INTEGER) AS year, y.reviews, y.checkins, y.tips,
       y.reviews / nullif(p.reviews, 0) - 1 AS reviews_change
FROM y LEFT JOIN y p ON p.dimension = y.dimension AND p.name = y.name AND p.year = y.year - 1"""
