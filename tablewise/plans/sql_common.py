"""Building blocks for the expected-result SQL (DuckDB dialect) that states what
several queries return; the tests compare each query with its SQL.

The SQL reads the raw tables as views named after the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

# Outer white space: space, tab, carriage return, line feed.
WS = "(' ' || chr(9) || chr(13) || chr(10))"
INTEGER_RE = "'[+-]?[0-9]+'"
DECIMAL_RE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def uniform(seed: int, *exprs: str) -> str:
    """The seeded uniform number of :func:`tablewise.functions.hashing.uniform`."""
    parts = " || ':' || ".join([f"'{int(seed)}'"] + [f"COALESCE(CAST({e} AS VARCHAR), '\\N')" for e in exprs])
    return f"(CAST(('0x' || substr(md5({parts}), 1, 8)) AS BIGINT) / CAST(4294967296 AS DOUBLE))"


def int64(expr: str) -> str:
    """The 64-bit value of an integer text, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, {INTEGER_RE}) THEN TRY_CAST({expr} AS BIGINT) END)"


def decimal(expr: str) -> str:
    """The value of a finite decimal text, else NULL."""
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, {DECIMAL_RE}) AND isfinite({value}) THEN {value} END)"


def column_profile(table: str, cols: Sequence[tuple[str, str]], with_type: bool) -> str:
    parts = []
    for name, dtype in cols:
        x = f"CAST({name} AS DOUBLE)"
        typ = f"'{dtype}' AS data_type, " if with_type else ""
        parts.append(
            f"SELECT '{name}' AS column_name, {typ}CAST(count({name}) AS BIGINT) AS n, avg({x}) AS mean, "
            f"stddev_samp({x}) AS stddev, min({x}) AS min, max({x}) AS max FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def correlations(table: str, cols: Sequence[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            n = f"regr_count({y}, {x})"
            sxx, syy, sxy = f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})", f"regr_sxy({y}, {x})"
            ok = f"{n} >= 2 AND {sxx} > 0 AND {syy} > 0"
            r = "1.0" if a == b else f"{sxy} / sqrt({sxx} * {syy})"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({n} AS BIGINT) AS n_pairs, "
                f"CAST(CASE WHEN {ok} THEN {r} END AS DOUBLE) AS r FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)
