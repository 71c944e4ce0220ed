"""Expected-result SQL (DuckDB) for the profiling and ingest jobs, one constant per job."""

from pyspark.sql import types as T

from churnlens.plans.sql_parts import REVIEW_TIME
from churnlens.sources.schemas import RAW_TABLES

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in ("business", "reviewer", "review", "tip", "checkin"))

REVIEW_TIME_RANGE_SQL = f"""
SELECT min({REVIEW_TIME}) AS min_date, max({REVIEW_TIME}) AS max_date,
       count(*) FILTER (WHERE {REVIEW_TIME} IS NULL) AS unparsed
FROM review"""

ANALYSIS_ANCHOR_DATE_SQL = f"""
SELECT latest, CAST(latest AS DATE) AS anchor_day, last_day(CAST(latest AS DATE)) AS anchor_month_end
FROM (SELECT max({REVIEW_TIME}) AS latest FROM review) t"""


def _missing(name: str, field: T.StructField) -> str:
    c = f'"{field.name}"'
    test = f"{c} IS NULL OR isnan({c})" if isinstance(field.dataType, T.DoubleType) else f"{c} IS NULL"
    return (f"SELECT '{name}' AS table_name, '{field.name}' AS column_name, "
            f"(count(*) FILTER (WHERE {test}))::DOUBLE / count(*) AS null_rate FROM {name}")


_RATES = " UNION ALL ".join(_missing(name, f) for name in ("business", "reviewer", "review")
                            for f in RAW_TABLES[name].fields)

COLUMN_NULL_RATES_SQL = f"""
SELECT table_name, column_name, null_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY null_rate DESC, column_name) AS rn
  FROM ({_RATES}) r) x WHERE rn <= 10"""

INVALID_STATE_CODES_SQL = """
SELECT state, count(*) AS businesses FROM business
WHERE NOT coalesce(regexp_full_match(state, '[A-Z]{2}'), false) GROUP BY state"""

STAR_RANGE_VIOLATIONS_SQL = """
SELECT review_id, business_id, stars FROM review WHERE NOT coalesce(stars BETWEEN 1 AND 5, false)"""

ORPHAN_REVIEWS_SQL = """
SELECT review_id, business_id FROM review r
WHERE NOT EXISTS (SELECT 1 FROM business b WHERE b.business_id = r.business_id)"""

DUPLICATE_REVIEW_IDS_SQL = """
SELECT review_id, sum(n) AS copies, count(*) AS variants, count(*) = 1 AS identical
FROM (SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, count(*) AS n
      FROM review GROUP BY ALL) v
GROUP BY review_id HAVING sum(n) >= 2"""

DESCRIBE_NUMERIC_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM review"""
    for c in ("stars", "useful", "funny", "cool"))

RAW_DATA_PROFILE_SQL = f"""
SELECT table_name, 'rows' AS "check", NULL::VARCHAR AS subject, row_count::DOUBLE AS value
FROM ({TABLE_ROW_COUNTS_SQL}) c
UNION ALL SELECT table_name, 'null_rate', column_name, null_rate FROM ({COLUMN_NULL_RATES_SQL}) n
UNION ALL SELECT 'business', 'invalid_state', state, businesses::DOUBLE FROM ({INVALID_STATE_CODES_SQL}) s
UNION ALL SELECT 'review', 'bad_stars', NULL, count(*)::DOUBLE FROM ({STAR_RANGE_VIOLATIONS_SQL}) b
UNION ALL SELECT 'review', 'bad_dates', NULL, (count(*) FILTER (WHERE {REVIEW_TIME} IS NULL))::DOUBLE FROM review
UNION ALL SELECT 'review', 'orphan_reviews', NULL, count(*)::DOUBLE FROM ({ORPHAN_REVIEWS_SQL}) o"""

RAW_INGEST_VALIDATE_SQL = f"""
WITH p AS (SELECT * FROM review WHERE user_id IS NOT NULL AND business_id IS NOT NULL
           AND coalesce(stars BETWEEN 1 AND 5, false) AND {REVIEW_TIME} IS NOT NULL)
SELECT 'review' AS table_name, (SELECT count(*) FROM review) AS rows_in,
       (SELECT count(DISTINCT review_id) FROM p) AS rows_curated,
       (SELECT count(*) FROM review) - (SELECT count(*) FROM p) AS rows_quarantined
UNION ALL SELECT 'reviewer', (SELECT count(*) FROM reviewer), (SELECT count(*) FROM (SELECT DISTINCT * FROM reviewer)), 0
UNION ALL SELECT 'business', (SELECT count(*) FROM business), (SELECT count(*) FROM business), 0
UNION ALL SELECT 'checkin', (SELECT count(*) FROM checkin), (SELECT count(*) FROM (SELECT DISTINCT * FROM checkin)), 0
UNION ALL SELECT 'tip', (SELECT count(*) FROM tip), (SELECT count(*) FROM (SELECT DISTINCT * FROM tip)), 0"""
