"""Expected-result SQL (DuckDB) for the churn queries whose result SQL can state."""

from __future__ import annotations

from tablewise.operators.validate import SUBSCRIBER_NON_NEGATIVE
from tablewise.plans import churn
from tablewise.plans.sql_common import column_profile, correlations, strip, uniform
from tablewise.sources.tables import SCHEMAS

_COLS = [f.name for f in SCHEMAS["subscribers"].fields]
_NUMERIC = [(f.name, f.dataType.simpleString()) for f in SCHEMAS["subscribers"].fields
            if f.dataType.simpleString() in ("int", "double")]


def _flag(c: str) -> str:
    return f"CASE lower({strip(c)}) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END"


_VALID_WHERE = " AND ".join(
    [f"{c} IS NOT NULL" for c in _COLS]
    + [f"{_flag(c)} IS NOT NULL" for c in ("international_plan", "voice_mail_plan")]
    + [f"{c} >= 0" for c in SUBSCRIBER_NON_NEGATIVE]
)
_VALID_SELECT = ", ".join(
    f"{_flag(c)} AS {c}" if c in ("international_plan", "voice_mail_plan") else c for c in _COLS
)
VALID_SUBSCRIBERS_CTE = (
    f"valid AS (SELECT {_VALID_SELECT} FROM (SELECT DISTINCT * FROM subscribers) WHERE {_VALID_WHERE})"
)

SUBSCRIBERS_VALIDATE_SQL = f"WITH {VALID_SUBSCRIBERS_CTE} SELECT * FROM valid"

_MODEL_COLS = ", ".join(
    f"CASE WHEN {c} = 'Yes' THEN 1.0 ELSE 0.0 END AS {c}" if c in ("international_plan", "voice_mail_plan")
    else f"CAST({c} AS DOUBLE) AS {c}"
    for c in churn.FEATURES
)
SUBSCRIBER_MODEL_TABLE_SQL = (
    f"WITH {VALID_SUBSCRIBERS_CTE} SELECT subscriber_id, batch, {_MODEL_COLS}, CAST(churn AS DOUBLE) AS churn FROM valid"
)

CHURN_CLASS_COUNTS_SQL = """
WITH c AS (SELECT batch, churn, count(*) AS n FROM (SELECT DISTINCT * FROM subscribers) GROUP BY batch, churn)
SELECT batch, churn, CAST(n AS BIGINT) AS n, CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY batch) AS DOUBLE) AS share
FROM c
"""

CHURN_RATE_BY_SERVICE_CALLS_SQL = """
SELECT customer_service_calls, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE churn) AS BIGINT) AS n_churn,
       CAST(count(*) FILTER (WHERE churn) AS DOUBLE) / count(*) AS churn_rate
FROM (SELECT DISTINCT * FROM subscribers) GROUP BY customer_service_calls
"""

CHURN_RATE_BY_STATE_SQL = """
SELECT state, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE churn) AS BIGINT) AS n_churn,
       CAST(count(*) FILTER (WHERE churn) AS DOUBLE) / count(*) AS churn_rate
FROM (SELECT DISTINCT * FROM subscribers) GROUP BY state
"""

SUBSCRIBER_FLAG_ERRORS_SQL = """
WITH l AS (
  SELECT subscriber_id, 'international_plan' AS column_name, international_plan AS value FROM subscribers
  UNION ALL
  SELECT subscriber_id, 'voice_mail_plan' AS column_name, voice_mail_plan AS value FROM subscribers)
SELECT subscriber_id, column_name, value, CAST(count(*) AS BIGINT) AS n_rows FROM l
WHERE value IS NULL OR value NOT IN ('Yes', 'No') GROUP BY subscriber_id, column_name, value
"""

SUBSCRIBER_SPLIT_80_20_SQL = f"""
WITH {VALID_SUBSCRIBERS_CTE}
SELECT subscriber_id, CASE WHEN {uniform(churn.SPLIT_SEED, 'subscriber_id')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM valid WHERE batch = 'main'
"""

CHURN_STRATIFIED_SAMPLE_SQL = f"""
WITH {VALID_SUBSCRIBERS_CTE}
SELECT subscriber_id, churn FROM valid WHERE batch = 'main' AND
  {uniform(churn.STRATIFY_SEED, 'subscriber_id')} < CASE WHEN churn THEN 1.0 ELSE CAST(388 AS DOUBLE) / CAST(2278 AS DOUBLE) END
"""

CHURN_BALANCED_SAMPLE_SQL = f"""
WITH {VALID_SUBSCRIBERS_CTE},
main AS (SELECT subscriber_id, churn FROM valid WHERE batch = 'main'),
c AS (SELECT churn, count(*) AS n FROM main GROUP BY churn),
m AS (SELECT min(n) AS m FROM c)
SELECT main.subscriber_id, main.churn FROM main JOIN c ON main.churn = c.churn, m
WHERE {uniform(churn.BALANCE_SEED, 'main.subscriber_id')} < CAST(m.m AS DOUBLE) / CAST(c.n AS DOUBLE)
"""

SUBSCRIBER_NUMERIC_COLUMNS_SQL = """
SELECT CAST(ordinal_position - 1 AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type
FROM information_schema.columns WHERE table_name = 'subscribers' AND data_type IN ('INTEGER', 'DOUBLE')
"""

SUBSCRIBER_COLUMN_PROFILE_SQL = column_profile("subscribers", _NUMERIC, with_type=True)

SUBSCRIBER_CORRELATIONS_SQL = correlations("subscribers", [n for n, _ in _NUMERIC])

SUBSCRIBER_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY subscriber_id) AS INTEGER) AS row_number, *
FROM (SELECT DISTINCT * FROM subscribers) ORDER BY subscriber_id LIMIT 5
"""

CHURN_RATE_BY_PLAN_SQL = f"""
WITH {VALID_SUBSCRIBERS_CTE}
SELECT international_plan, voice_mail_plan, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE churn) AS BIGINT) AS n_churn,
       CAST(count(*) FILTER (WHERE churn) AS DOUBLE) / count(*) AS churn_rate
FROM valid GROUP BY international_plan, voice_mail_plan
"""
