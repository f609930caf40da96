"""Ingest and load queries against reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from isobar import schemas
from isobar.operators import ingest as ing
from isobar.plans import load as load_plans


def _raw(spark, rows):
    full = []
    for city, day, tmean in rows:
        full.append((city, Decimal("1.000000"), Decimal("2.000000"), "UTC", dt.date(2026, 1, day), None, None, tmean, None, None,
                     None, None, None, False, "old", dt.datetime(2026, 1, 1)))
    df = spark.createDataFrame(full, schemas.RAW)
    return df


def test_forecast_flag_uses_local_today(spark):
    # Made-up response bodies for the test.
    body = {
        "timezone": "America/Denver", "utc_offset_seconds": -25200,
        "daily": {"time": ["2026-09-18", "2026-09-19", "2026-09-20"],
                  **{v: [1.0, None, 3.0] for v in schemas.VARIABLE_NAMES}},
    }
    utc_body = dict(body, utc_offset_seconds=0)
    no_offset = {k: v for k, v in body.items() if k != "utc_offset_seconds"}
    at = dt.datetime(2026, 9, 20, 2, 0)
    rows = [(i, "r", "X", 1.0, 2.0, None, 90, 7, at, 200, json.dumps(b))
            for i, b in enumerate([body, utc_body, no_offset])]
    responses = spark.createDataFrame(rows, schemas.API_RESPONSES)
    out = ing.responses_to_rows(ing.decode_responses(responses))
    flags = {}
    for r in out.collect():
        flags.setdefault(r.response_id, []).append((r.date.day, r.is_forecast))
    assert sorted(flags[0]) == [(18, False), (19, True), (20, True)]
    assert sorted(flags[1]) == [(18, False), (19, False), (20, True)]
    assert sorted(flags[2]) == [(18, False), (19, False), (20, True)]


def test_shape_check_and_null_elements(spark):
    # Made-up response bodies for the test.
    base = {v: [1.0, None] for v in schemas.VARIABLE_NAMES}
    short = dict(base, rain_sum=[1.0])
    absent = {k: v for k, v in base.items() if k != "weather_code"}
    bodies = [base, short, absent]
    at = dt.datetime(2026, 9, 20)
    rows = [(i, "r", "X", 1.0, 2.0, None, 90, 7, at, 200,
             json.dumps({"daily": dict(b, time=["2026-09-01", "2026-09-02"])})) for i, b in enumerate(bodies)]
    rows.append((9, "r", "X", 1.0, 2.0, None, 90, 7, at, 200, "<html>not json</html>"))
    decoded = ing.decode_responses(spark.createDataFrame(rows, schemas.API_RESPONSES))
    bad = {(r.response_id, r.variable, r.actual_length) for r in ing.payload_shape_violations(decoded).collect()}
    assert (1, "rain_sum", 1) in bad and (2, "weather_code", None) in bad
    assert not any(r[0] == 0 for r in bad)
    assert sum(1 for r in bad if r[0] == 9) == 8
    assert {r.response_id for r in ing.responses_to_rows(decoded).collect()} == {0}


def test_audited_load_keeps_table_on_duplicate(spark, tmp_path):
    stored = _raw(spark, [("A", 1, 1.0), ("B", 1, 1.0), ("B", 1, 2.0)])
    batch = _raw(spark, [("A", 2, 5.0)])
    out = load_plans.audited_load(stored, batch, str(tmp_path / "t"))
    assert not out.published and out.failed_gate == "duplicate_keys"
    assert out.table.count() == 3
    empty = load_plans.audited_load(stored, batch.limit(0), str(tmp_path / "t"))
    assert empty.failed_gate == "non_empty_batch"


def test_audited_load_publishes_and_is_idempotent(spark, tmp_path):
    stored = _raw(spark, [("A", 1, 1.0), ("B", 1, 1.0)])
    batch = _raw(spark, [("A", 1, 5.0), ("A", 2, 6.0)])
    first = load_plans.audited_load(stored, batch, str(tmp_path / "t"))
    assert first.published
    second = load_plans.audited_load(first.table, batch, str(tmp_path / "t"))
    assert sorted(map(tuple, first.table.collect())) == sorted(map(tuple, second.table.collect()))


def test_conform_rejects_in_rule_order(spark):
    rows = spark.createDataFrame(
        [("", 1.0, 1.0, None, dt.date(2026, 1, 1), True), ("x" * 51, 1.0, 1.0, "t" * 60, dt.date(2026, 1, 1), True),
         ("ok", 1.0, 1.0, "t" * 60, dt.date(2026, 1, 1), True), ("ok", 1.0, 1.0, "UTC", dt.date(2026, 1, 1), True)],
        "city string, latitude double, longitude double, timezone string, date date, is_forecast boolean",
    )
    for m in schemas.MEASURES:
        rows = rows.withColumn(m, F.lit(None).cast("double"))
    rows = rows.withColumn("weather_code", F.lit(None).cast("int"))
    out = ing.conform_raw(rows, "run", dt.datetime(2026, 1, 2)).collect()
    assert [r.reject_reason for r in out] == ["missing_required", "city_too_long", "timezone_too_long", None]


def test_staged_version_is_invisible_until_committed(spark, tmp_path):
    from isobar.sources import published

    table = str(tmp_path / "t")
    first = published.publish(spark.range(3), table)
    staged = published.stage(spark.range(5), table)
    assert published.read_current(spark, table).count() == 3
    published.commit(spark, staged)
    assert published.complete_versions(spark, table)[-1].endswith(staged.rsplit("/", 1)[1])
    assert published.read_current(spark, table).count() == 5
    assert first != staged
