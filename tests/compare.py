"""Compare a Spark DataFrame with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "daily_raw", "condition_codes", "api_responses", "locations", "daily_versions", "pilot_locations", "pilot_daily", "service_answers",
)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    # A zone with daylight saving, so any statement that depends on the session zone fails.
    con.execute("SET TimeZone = 'America/New_York'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "as_tuple"):
        return float(value)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and value == 0.0:
        return 0.0
    return value


def _utc(value):
    """Spark returns timestamps as naive datetimes in the machine's zone."""
    return value.astimezone(dt.timezone.utc) if isinstance(value, dt.datetime) else value


def _sort_key(row):
    exact = tuple((v is None, "" if v is None or isinstance(v, float) else repr(v)) for v in row)
    approx = tuple(round(v, 4) if isinstance(v, float) and not math.isnan(v) else 0.0 for v in row)
    return exact, approx


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(df, base_dir: str, sql: str, tol: float = 1e-9, max_report: int = 5) -> int:
    """Assert that ``df`` and the SQL return the same multiset of rows; returns the row count.

    Floats agree within ``tol`` (absolute or relative), which absorbs different summation
    orders; everything else must be equal.
    """
    cols, expected = duckdb_rows(base_dir, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    actual = sorted((tuple(_norm(_utc(v)) for v in r) for r in df.collect()), key=_sort_key)
    wanted = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    bad = [(w, a) for w, a in zip(wanted, actual) if not _close(w, a, tol)]
    if len(actual) != len(wanted) or bad:
        exact_w = Counter(wanted)
        exact_a = Counter(actual)
        report = [f"{len(wanted)} expected rows, {len(actual)} actual, {len(bad)} differ"]
        report += ["missing: " + repr(r) for r in list(exact_w - exact_a)[:max_report]]
        report += ["extra:   " + repr(r) for r in list(exact_a - exact_w)[:max_report]]
        raise AssertionError("\n".join(report))
    return len(wanted)
