"""Expected-result SQL (DuckDB) for the wine queries whose result SQL can state."""

from __future__ import annotations

from tablewise.operators.validate import WINE_MEASUREMENTS
from tablewise.plans import wine
from tablewise.plans.sql_common import column_profile, correlations, uniform

_REQUIRED = [*WINE_MEASUREMENTS, "quality"]
VALID_WINE_CTE = (
    "valid AS (SELECT DISTINCT * FROM wine_samples WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in _REQUIRED)
    + ")"
)
_FEATURES = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in WINE_MEASUREMENTS) + "]"

WINE_SAMPLES_VALIDATE_SQL = f"WITH {VALID_WINE_CTE} SELECT * FROM valid"

WINE_FEATURE_VECTORS_SQL = f"WITH {VALID_WINE_CTE} SELECT sample_id, {_FEATURES} AS features, quality FROM valid"

WINE_SPLIT_70_30_SQL = f"""
WITH {VALID_WINE_CTE}
SELECT sample_id, CASE WHEN {uniform(wine.SPLIT_SEED, 'sample_id')} < 0.7 THEN 'train' ELSE 'test' END AS split FROM valid
"""

WINE_LABEL_INDEX_SQL = f"""
WITH {VALID_WINE_CTE}, c AS (SELECT quality, count(*) AS n FROM valid GROUP BY quality)
SELECT quality, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY n DESC, CAST(quality AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM c
"""

WINE_QUALITY_COUNTS_SQL = """
WITH a AS (SELECT quality, count(*) AS n FROM wine_samples GROUP BY quality),
d AS (SELECT quality, count(*) AS nd FROM (SELECT DISTINCT * FROM wine_samples) GROUP BY quality)
SELECT a.quality, CAST(a.n AS BIGINT) AS n, CAST(d.nd AS BIGINT) AS n_distinct,
       CAST(d.nd AS DOUBLE) / CAST(sum(d.nd) OVER () AS DOUBLE) AS share
FROM a JOIN d ON a.quality IS NOT DISTINCT FROM d.quality
"""

WINE_DUPLICATE_MEASUREMENTS_SQL = f"""
SELECT min(sample_id) AS first_sample_id, CAST(count(DISTINCT sample_id) AS BIGINT) AS n_samples, quality
FROM (SELECT DISTINCT * FROM wine_samples)
GROUP BY {", ".join(_REQUIRED)}
HAVING count(DISTINCT sample_id) >= 2
"""

WINE_SAMPLE_10PCT_SQL = f"SELECT * FROM wine_samples WHERE {uniform(wine.SAMPLE_SEED, 'sample_id')} < 0.1"

WINE_COLUMN_PROFILE_SQL = column_profile(
    "wine_samples", [(c, "double") for c in WINE_MEASUREMENTS] + [("quality", "int")], with_type=False
)

WINE_CORRELATIONS_SQL = correlations("wine_samples", list(WINE_MEASUREMENTS))

# Closed form of the one-feature elastic-net fit (regularisation 0.3, L1 share 0.8,
# penalty on the standardised coefficient).
WINE_ALCOHOL_SLOPE_SQL = f"""
WITH {VALID_WINE_CTE},
s AS (SELECT count(*) AS n, corr(alcohol, CAST(quality AS DOUBLE)) AS r, stddev_pop(alcohol) AS sx,
             stddev_pop(CAST(quality AS DOUBLE)) AS sy, avg(alcohol) AS mx, avg(CAST(quality AS DOUBLE)) AS my FROM valid),
b AS (SELECT n, sign(r) * greatest(abs(r) - 0.3 * 0.8 / sy, 0) / (1 + 0.3 * 0.2 / sy) * sy / sx AS slope, mx, my FROM s)
SELECT CAST(n AS BIGINT) AS n, slope, my - slope * mx AS intercept FROM b
"""

WINE_QUARANTINE_SQL = (
    "SELECT *, CASE "
    + " ".join(f"WHEN {c} IS NULL THEN '{c} is null'" for c in _REQUIRED)
    + " END AS reason FROM (SELECT DISTINCT * FROM wine_samples) WHERE "
    + " OR ".join(f"{c} IS NULL" for c in _REQUIRED)
)
