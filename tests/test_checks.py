"""The data-test suite against reference SQL, plus planted violations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from isobar.operators import quality as q
from isobar.plans import checks


def test_suite_has_22_rows(spark, sf001):
    rows = checks.build_check_suite(spark, sf001).collect()
    assert len(rows) == 22
    assert len({r.check_name for r in rows}) == 22


def test_planted_rule_violations(spark):
    schema = (
        "weather_key string, temp_min_c double, temp_max_c double, precipitation_mm double, "
        "precip_rolling_7d_mm double, precip_rolling_30d_mm double, is_wet_day boolean, "
        "dry_spell_length_days bigint"
    )
    rows = [
        ("A|1", 12.0, 10.0, -1.0, None, None, True, 2),
        ("A|2", 10.0, 10.0, 0.0, 4.0, 3.0, False, 0),
        ("A|3", None, 10.0, 0.0, 4.0, None, None, 5),
        ("A|4", 5.0, 10.0, 0.0, 1.0, 2.0, False, 1),
    ]
    df = spark.createDataFrame(rows, schema)
    assert {r.weather_key for r in q.temperature_order_violations(df).collect()} == {"A|1"}
    assert {r.weather_key for r in q.rainfall_violations(df).collect()} == {"A|1", "A|2"}
    assert {r.weather_key for r in q.dry_spell_violations(df).collect()} == {"A|1", "A|2"}


def test_gate_raises_and_names_test(spark):
    suite = spark.createDataFrame([("a", 0), ("b", 3)], "check_name string, failures bigint")
    with pytest.raises(q.CheckFailed, match="b"):
        q.require_passed(suite)


def test_duplicate_gate_reports_first_five(spark):
    rows = [(f"C{i}", dt.date(2026, 1, 1)) for i in range(7) for _ in range(2)]
    raw = spark.createDataFrame(rows, "city string, date date")
    with pytest.raises(q.CheckFailed) as err:
        q.require_no_duplicate_keys(raw)
    assert "C4" in str(err.value) and "C5" not in str(err.value)


def test_open_versions_counts_zero_and_two(spark):
    ts = dt.datetime(2026, 12, 1)
    rows = [("k1", None), ("k2", ts), ("k3", None), ("k3", None)]
    df = spark.createDataFrame(rows, "weather_key string, valid_to timestamp")
    got = {r.weather_key: r.open_versions for r in q.open_version_violations(df).collect()}
    assert got == {"k2": 0, "k3": 2}
