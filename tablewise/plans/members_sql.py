"""Expected-result SQL (DuckDB) for the member queries."""

from __future__ import annotations

from tablewise.plans.sql_common import int64, strip

PARSED_MEMBERS_CTE = f"""
p AS (SELECT line_no, string_split({strip('line')}, ',') AS parts FROM member_lines),
q AS (SELECT line_no, len(parts) AS n, {strip('parts[1]')} AS id_text, {strip('parts[2]')} AS gender FROM p),
v AS (SELECT line_no, {int64('id_text')} AS member_id, gender FROM q WHERE n >= 2 AND {int64('id_text')} IS NOT NULL),
latest AS (SELECT member_id, arg_max(gender, line_no) AS gender, max(line_no) AS line_no FROM v GROUP BY member_id)
"""

MEMBER_LINES_INGEST_SQL = f"WITH {PARSED_MEMBERS_CTE} SELECT member_id, gender, line_no FROM latest"

MEMBER_GENDER_COUNTS_SQL = f"WITH {PARSED_MEMBERS_CTE} SELECT gender, CAST(count(*) AS BIGINT) AS n_members FROM latest GROUP BY gender"

MEMBER_GENDER_CONFLICTS_SQL = f"""
WITH {PARSED_MEMBERS_CTE}
SELECT member_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT gender) AS BIGINT) AS n_genders,
       arg_max(gender, line_no) AS final_gender
FROM v GROUP BY member_id HAVING count(DISTINCT gender) >= 2
"""

REQUESTER_CANDIDATES_SQL = f"""
WITH {PARSED_MEMBERS_CTE}
SELECT CAST(1 AS BIGINT) AS requester_id, member_id AS profile_id FROM latest WHERE upper({strip('gender')}) = 'F'
"""

REQUEST_CANDIDATE_COUNTS_SQL = f"""
WITH {PARSED_MEMBERS_CTE},
g AS (SELECT upper({strip('gender')}) AS wanted, count(*) AS n FROM latest GROUP BY 1),
r AS (SELECT request_id, member_id, upper({strip('wanted_gender')}) AS wanted FROM match_requests)
SELECT r.request_id, r.member_id, r.wanted, CAST(COALESCE(g.n, 0) AS BIGINT) AS n_candidates
FROM r LEFT JOIN g ON r.wanted = g.wanted
"""

MEMBER_LINES_QUARANTINE_SQL = f"""
WITH p AS (SELECT line_no, line, string_split({strip('line')}, ',') AS parts FROM member_lines),
q AS (SELECT line_no, line, len(parts) AS n, {strip('parts[1]')} AS id_text FROM p)
SELECT line_no, line,
       CASE WHEN n < 2 THEN 'fewer than two fields' ELSE 'member id is not a 64-bit integer' END AS reason
FROM q WHERE NOT (n >= 2 AND {int64('id_text')} IS NOT NULL)
"""
