"""SQL building blocks shared by the expected-result queries (DuckDB dialect).

The expected-result queries restate what each job returns in plain SQL over the raw
tables, registered as views under their table names; the test suite runs them
in DuckDB and compares the results with the Spark jobs.
"""

# A usable time: exactly yyyy-MM-dd HH:mm:ss (T allowed for the space) and a real calendar time.
REVIEW_TIME = ("(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') "
               "THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)")
MEMBER_SINCE_TIME = REVIEW_TIME.replace("date", "member_since")

# One row per review_id, every field its largest non-null value.
MERGED_REVIEWS = f"""
SELECT review_id, max(user_id) AS user_id, max(business_id) AS business_id, max(stars) AS stars,
       max(useful) AS useful, max(funny) AS funny, max(cool) AS cool, max(text) AS text,
       max({REVIEW_TIME}) AS review_time
FROM review GROUP BY review_id"""

# State kept when exactly two capitals, else XX.
CLEAN_STATE = "(CASE WHEN regexp_full_match(state, '[A-Z]{2}') THEN state ELSE 'XX' END)"

# Text before the first comma, whitespace stripped; Unknown for null.
MAIN_CAT = ("coalesce(regexp_replace(regexp_replace(split_part(categories, ',', 1), "
            "'^[\\s\\x{85}\\x{a0}\\x{3000}]+', ''), '[\\s\\x{85}\\x{a0}\\x{3000}]+$', ''), 'Unknown')")

AS_OF = "TIMESTAMP '2022-01-19 00:00:00'"
CUTOFF = "TIMESTAMP '2021-01-19 00:00:00'"
RECENT_CUT = "TIMESTAMP '2021-01-24 00:00:00'"

# Business review statistics over merged reviews with a usable time.
REVIEW_STATS = f"""
SELECT business_id, min(review_time) AS date_first, max(review_time) AS date_last,
       count(*) AS cnt_hist,
       count(*) FILTER (WHERE review_time >= {RECENT_CUT}) AS cnt_recent,
       coalesce(sum(stars), 0) / count(*) AS star_hist,
       coalesce(sum(stars) FILTER (WHERE review_time >= {RECENT_CUT}), 0)
         / nullif(count(*) FILTER (WHERE review_time >= {RECENT_CUT}), 0) AS star_recent
FROM ({MERGED_REVIEWS}) m
WHERE business_id IS NOT NULL AND review_time IS NOT NULL
GROUP BY business_id"""

CHECKIN_TOTALS = """
SELECT business_id,
       CAST(sum(CASE WHEN date IS NULL THEN 0 ELSE len(string_split(date, ', ')) END) AS BIGINT) AS checkins_total
FROM (SELECT DISTINCT business_id, date FROM checkin) d
GROUP BY business_id"""

# The business profile: every business row, statistics, check-ins and flags.
PROFILE = f"""
SELECT p.*,
       coalesce(date_last < {CUTOFF}, false) AS no_review_recent,
       coalesce(cnt_hist >= 10 AND (cnt_recent = 0 OR star_recent + 0.3 < star_hist), false) AS rating_drop,
       coalesce(is_open = 1, false) AND coalesce(date_last < {CUTOFF}, false)
         AND coalesce(cnt_hist >= 10 AND (cnt_recent = 0 OR star_recent + 0.3 < star_hist), false) AS churn_flag
FROM (
  SELECT b.business_id, b.name, b.city, {CLEAN_STATE.replace('state', 'b.state')} AS state, b.categories, b.stars,
         b.review_count, b.is_open, b.latitude, b.longitude,
         s.date_first, s.date_last, s.cnt_hist, s.cnt_recent, s.star_hist, s.star_recent, c.checkins_total
  FROM business b
  LEFT JOIN ({REVIEW_STATS}) s ON s.business_id = b.business_id
  LEFT JOIN ({CHECKIN_TOTALS}) c ON c.business_id = b.business_id
) p"""

# Labels over raw review rows.
USER_LABELS = f"""
SELECT user_id, max({REVIEW_TIME}) AS last_review_date,
       CASE WHEN max({REVIEW_TIME}) < {CUTOFF} THEN 1 ELSE 0 END AS churn_label
FROM review WHERE user_id IS NOT NULL GROUP BY user_id"""

# One row per member.
MEMBERS = "SELECT DISTINCT ON (user_id) * FROM reviewer ORDER BY user_id"

# The 18-column user feature table.
USER_FEATURES = f"""
WITH m AS ({MERGED_REVIEWS}),
l AS ({USER_LABELS}),
u AS (
  SELECT user_id, coalesce(sum(useful), 0) AS useful_sum, coalesce(sum(funny), 0) AS funny_sum,
         coalesce(sum(cool), 0) AS cool_sum, count(stars) AS stars_count, avg(stars) AS stars_mean,
         coalesce(sum(length(text)), 0) / nullif(count(stars), 0) AS avg_len,
         CASE WHEN count(stars) = 1 THEN 0.0 ELSE sqrt(var_samp(stars) / nullif(count(stars), 0)) END AS rating_std
  FROM m WHERE user_id IS NOT NULL GROUP BY user_id),
p AS (
  SELECT user_id, review_count, average_stars, fans, useful, funny, cool,
         CASE WHEN friends IS NULL THEN 1 ELSE len(string_split(friends, ', ')) END AS friends_count,
         CASE WHEN elite IS NULL THEN 0 ELSE len(string_split(elite, ',')) END AS elite_years,
         2022 - year({MEMBER_SINCE_TIME}) + 1 AS member_years
  FROM ({MEMBERS}) r)
SELECT l.user_id, l.last_review_date, l.churn_label,
       coalesce(p.review_count, 0) AS review_count, coalesce(p.average_stars, 0) AS average_stars,
       coalesce(p.fans, 0) AS fans, coalesce(p.useful, 0) AS useful, coalesce(p.funny, 0) AS funny,
       coalesce(p.cool, 0) AS cool, coalesce(p.friends_count, 0) AS friends_count,
       coalesce(p.elite_years, 0) AS elite_years, coalesce(p.member_years, 0) AS member_years,
       coalesce(u.useful_sum, 0) AS useful_sum, coalesce(u.funny_sum, 0) AS funny_sum,
       coalesce(u.cool_sum, 0) AS cool_sum, coalesce(u.stars_mean, 0) AS stars_mean,
       coalesce(u.avg_len, 0) AS avg_len, coalesce(u.rating_std, 0) AS rating_std
FROM l LEFT JOIN u ON u.user_id = l.user_id LEFT JOIN p ON p.user_id = l.user_id"""

# The compact feature table.
USER_FEATURES_COMPACT = f"""
WITH m AS ({MERGED_REVIEWS}),
u AS (SELECT user_id, max(review_time) AS last_review_date, coalesce(avg(stars), 0) AS review_mean_stars,
             count(*) AS review_cnt FROM m WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.last_review_date, CASE WHEN u.last_review_date < {CUTOFF} THEN 1 ELSE 0 END AS churn_label,
       p.review_count, p.average_stars, u.review_mean_stars, u.review_cnt
FROM u LEFT JOIN ({MEMBERS}) p ON p.user_id = u.user_id"""

# Business inactivity over raw review rows.
INACTIVITY = f"""
WITH s AS (SELECT business_id, min({REVIEW_TIME}) AS first_time, max({REVIEW_TIME}) AS last_review_date
           FROM review WHERE business_id IS NOT NULL GROUP BY business_id),
j AS (SELECT s.*, b.state, b.categories, b.is_open, b.review_count, b.stars, b.open_date
      FROM s LEFT JOIN business b ON b.business_id = s.business_id)
SELECT business_id, last_review_date,
       CASE WHEN last_review_date < {CUTOFF} THEN 1 ELSE 0 END AS churned,
       coalesce(state, 'XX') AS state, categories, is_open, review_count, stars, open_date,
       {MAIN_CAT} AS main_cat,
       CAST(CASE WHEN (SELECT count(open_date) FROM j) > 0
            THEN year(CASE WHEN regexp_full_match(open_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                           THEN try_strptime(open_date, '%Y-%m-%d') END)
            ELSE year(first_time) END AS INTEGER) AS open_year
FROM j"""
