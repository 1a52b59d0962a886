"""Expected-result SQL (DuckDB) for the duplicate-row report."""

from __future__ import annotations

from tablewise.plans.inputs import RAW_TABLES
from tablewise.sources.tables import SCHEMAS


def _one(table: str) -> str:
    cols = [f.name for f in SCHEMAS[table].fields]
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
        f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS n_distinct, "
        f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS n_repeated, "
        f"CAST(count(*) FILTER (WHERE {any_null}) AS BIGINT) AS n_null_rows FROM {table}"
    )


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(_one(t) for t in RAW_TABLES)
