"""Expected-result SQL (DuckDB) for the rating-feed queries."""

from __future__ import annotations

from tablewise.plans import ratings
from tablewise.plans.sql_common import decimal, int64, strip, uniform

_U = uniform(
    ratings.BUCKET_SEED, "user_id", "profile_id", "CAST(round(rating * 1000000) AS BIGINT)", "epoch_us(rated_at)"
)
BUCKETED_CTE = f"""
b AS (SELECT *, CAST(floor({_U} * 10) + 1 AS INTEGER) AS bucket FROM profile_ratings WHERE rating IS NOT NULL)
"""

RATING_BUCKETS_SQL = f"""
WITH {BUCKETED_CTE}
SELECT user_id, profile_id, rating, rated_at, bucket,
       CASE WHEN bucket <= {ratings.TRAIN_BUCKETS} THEN 'train' ELSE 'validation' END AS split FROM b
"""

ALS_MEAN_BASELINE_RMSE_SQL = f"""
WITH {BUCKETED_CTE},
m AS (SELECT count(*) FILTER (WHERE bucket <= 6) AS n_train, count(*) FILTER (WHERE bucket > 6) AS n_validation,
             avg(rating) FILTER (WHERE bucket <= 6) AS train_mean FROM b)
SELECT CAST(m.n_train AS BIGINT) AS n_train, CAST(m.n_validation AS BIGINT) AS n_validation, m.train_mean,
       sqrt(avg((b.rating - m.train_mean) * (b.rating - m.train_mean))) AS rmse
FROM b, m WHERE b.bucket > 6 GROUP BY m.n_train, m.n_validation, m.train_mean
"""

RATINGS_UPSERT_SQL = """
WITH r AS (SELECT * FROM profile_ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY user_id, profile_id ORDER BY rated_at DESC, rating DESC) AS rn,
             count(*) OVER (PARTITION BY user_id, profile_id) AS n_events FROM r)
SELECT user_id, profile_id, rating, rated_at, CAST(n_events AS BIGINT) AS n_events FROM w WHERE rn = 1
"""

MOST_RATED_PROFILES_SQL = """
WITH p AS (SELECT profile_id, count(*) AS n_ratings, avg(rating) AS avg_rating
           FROM profile_ratings WHERE rating IS NOT NULL GROUP BY profile_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, profile_id) AS INTEGER) AS rank, profile_id,
       CAST(n_ratings AS BIGINT) AS n_ratings, avg_rating
FROM p ORDER BY n_ratings DESC, profile_id LIMIT 10
"""

PROFILE_RATING_SUMMARY_SQL = """
SELECT profile_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(rating) AS BIGINT) AS n_ratings,
       CAST(count(DISTINCT user_id) FILTER (WHERE rating IS NOT NULL) AS BIGINT) AS n_raters,
       avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM profile_ratings GROUP BY profile_id
"""

RATING_VALUE_COUNTS_SQL = """
SELECT rating, CAST(count(*) AS BIGINT) AS n, CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM profile_ratings GROUP BY rating
"""

RATINGS_DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_ratings,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_raters, avg(rating) AS avg_rating
FROM profile_ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""

RATING_LINES_INGEST_SQL = f"""
WITH p AS (SELECT line_no, string_split({strip('line')}, ',') AS parts FROM rating_lines),
q AS (SELECT line_no, len(parts) AS n, {strip('parts[1]')} AS a, {strip('parts[2]')} AS b, {strip('parts[3]')} AS c FROM p),
t AS (SELECT line_no, n, {int64('a')} AS user_id, {int64('b')} AS profile_id, {decimal('c')} AS rating FROM q)
SELECT line_no, user_id, profile_id, rating FROM t
WHERE n >= 3 AND user_id IS NOT NULL AND profile_id IS NOT NULL AND rating IS NOT NULL
"""

RATING_LINES_QUARANTINE_SQL = f"""
WITH p AS (SELECT line_no, line, string_split({strip('line')}, ',') AS parts FROM rating_lines),
q AS (SELECT line_no, line, len(parts) AS n, {strip('parts[1]')} AS a, {strip('parts[2]')} AS b, {strip('parts[3]')} AS c FROM p),
t AS (SELECT line_no, line, n, {int64('a')} AS user_id, {int64('b')} AS profile_id, {decimal('c')} AS rating FROM q)
SELECT line_no, line,
       CASE WHEN n < 3 THEN 'fewer than three fields'
            WHEN user_id IS NULL THEN 'user id is not a 64-bit integer'
            WHEN profile_id IS NULL THEN 'profile id is not a 64-bit integer'
            ELSE 'rating is not a finite number' END AS reason
FROM t WHERE NOT (n >= 3 AND user_id IS NOT NULL AND profile_id IS NOT NULL AND rating IS NOT NULL)
"""

MUTUAL_RATINGS_SQL = """
WITH current AS (
    SELECT user_id, profile_id, rating, rated_at FROM profile_ratings
    WHERE rating IS NOT NULL AND rated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, profile_id ORDER BY rated_at DESC, rating DESC) = 1
)
SELECT a.user_id AS member_a, b.user_id AS member_b, a.rating AS rating_by_a, b.rating AS rating_by_b,
       greatest(a.rated_at, b.rated_at) AS mutual_since
FROM current a JOIN current b ON a.profile_id = b.user_id AND b.profile_id = a.user_id
WHERE a.user_id < b.user_id
"""
