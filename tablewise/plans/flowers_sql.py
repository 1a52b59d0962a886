"""Expected-result SQL (DuckDB) for the flower queries with a fixed answer."""

from __future__ import annotations

from tablewise.plans.sql_common import DECIMAL_RE, strip

POINTS_CTE = f"""
b AS (SELECT line_no, string_split({strip('line')}, ',') AS parts FROM flower_lines WHERE NOT contains(line, 'sepallength')),
v AS (SELECT line_no, len(parts) AS n, list_transform(parts[1:len(parts) - 1], lambda x: {strip('x')}) AS vals FROM b),
pts AS (SELECT line_no, list_transform(vals, lambda x: TRY_CAST(x AS DOUBLE)) AS point FROM v
        WHERE n >= 2 AND list_aggregate(list_transform(vals, lambda x:
              regexp_full_match(x, {DECIMAL_RE}) AND COALESCE(isfinite(TRY_CAST(x AS DOUBLE)), false)), 'bool_and'))
"""

FLOWER_LINES_INGEST_SQL = f"WITH {POINTS_CTE} SELECT line_no, point FROM pts"

FLOWER_POINT_WIDTHS_SQL = f"WITH {POINTS_CTE} SELECT CAST(len(point) AS INTEGER) AS width, CAST(count(*) AS BIGINT) AS n_points FROM pts GROUP BY 1"

_SQ = " + ".join(f"(p.point[{i}] - c.center[{i}]) * (p.point[{i}] - c.center[{i}])" for i in range(1, 5))
ASSIGNED_CTE = f"""
{POINTS_CTE},
four AS (SELECT * FROM pts WHERE len(point) = 4),
c AS (SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS cluster, point AS center
      FROM four ORDER BY line_no LIMIT 3),
d AS (SELECT p.line_no, c.cluster, {_SQ} AS sq FROM four p, c),
best AS (SELECT line_no, cluster, sq, row_number() OVER (PARTITION BY line_no ORDER BY sq, cluster) AS rn FROM d)
"""

FLOWER_ASSIGN_FIXED_CENTRES_SQL = f"""
WITH {ASSIGNED_CTE}
SELECT line_no, cluster, sqrt(sq) AS distance, sq AS squared_distance FROM best WHERE rn = 1
"""

FLOWER_COSTS_FIXED_CENTRES_SQL = f"""
WITH {ASSIGNED_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_points, COALESCE(sum(sqrt(sq)), 0.0) AS sum_distance,
       COALESCE(sum(sq), 0.0) AS sum_squared_distance
FROM best WHERE rn = 1
"""
