"""Recovery of a deployment whose loads keep failing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from isobar import schemas
from isobar.operators import quality as q
from isobar.plans import load, recovery
from isobar.sources import tables
from isobar.sources.months import MonthTable

NOW = dt.datetime(2026, 9, 10, tzinfo=dt.timezone.utc)


def _recover(spark, base, state, stored=None):
    responses = tables.read_api_responses(spark, base)
    run = responses.agg(F.max("run_id")).first()[0]
    stored = stored if stored is not None else tables.read_daily_raw(spark, base)
    return recovery.recover_loads(tables.read_locations(spark, base), responses, stored, run, NOW, str(state))


def test_no_raw_row_gets_lost_and_a_repeat_changes_nothing(spark, odd, tmp_path):
    stored = tables.read_daily_raw(spark, odd)
    found = _recover(spark, odd, tmp_path / "a")
    loaded = F.col("loaded_at") == F.lit(NOW)
    aside = found.removed_rows.where(~loaded).select(*schemas.RAW_COLUMNS)
    together = found.table.where(~loaded).unionAll(aside)
    assert together.exceptAll(stored).isEmpty() and stored.exceptAll(together).isEmpty()
    assert {r.reason for r in found.removed_rows.select("reason").distinct().collect()} == {"older_copy", "replaced", "failed_data_test"}
    for state, table in (("a", None), ("b", found.table)):
        again = _recover(spark, odd, tmp_path / state, table).table
        assert again.exceptAll(found.table).isEmpty() and found.table.exceptAll(again).isEmpty()


def _answer(number: int, city: str, status: int = 200, days=("2026-09-10",), maximum: float = 9.0):
    """A made-up answer of the forecast service."""
    daily = {"time": list(days)} | {name: [maximum if name.endswith("max") else 1.0] * len(days) for name in schemas.VARIABLE_NAMES}
    body = json.dumps({"timezone": "UTC", "utc_offset_seconds": 0, "daily": daily})
    return (number, city, status, body)


def test_names_the_cities_left_out_and_why(spark, tmp_path):
    places = [("A", 1.0), ("A", None), ("B", 1.0), ("C", 95.0), ("D", 1.0), ("E", 1.0), ("F", 1.0), ("", 1.0), (None, 1.0)]
    locations = spark.createDataFrame([(city, lat, 2.0, None) for city, lat in places], schemas.LOCATIONS)
    answers = [
        _answer(1, "A"), _answer(2, "A", maximum=8.0), _answer(3, "A", 503), _answer(4, "B", 500), _answer(5, "C"), _answer(6, "Z"),
        _answer(7, "D", days=("2026-09-10", "2026-09-10")), _answer(8, "E", days=()),
    ]
    responses = spark.createDataFrame(answers, "response_id long, city string, http_status int, body string").select(
        "*", F.lit("run").alias("run_id"), F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"), F.lit(NOW).alias("requested_at")
    )
    stored = spark.createDataFrame([], schemas.RAW)
    found = recovery.recover_loads(locations, responses, stored, "run", NOW, str(tmp_path))
    assert [(r.city, r.temp_max_c) for r in found.table.collect()] == [("A", 8.0)]
    assert {(r.city, r.reason) for r in found.left_out.collect()} == {
        ("B", "failed_request"), ("C", "bad_coordinates"), ("D", "repeated_dates"), ("E", "no_usable_days"), ("F", "no_answer"),
        ("", "empty_name"), (None, "empty_name"),
    }
    assert {r.response_id for r in found.unusable_answers.collect()} == {3, 4, 7, 8}


def test_loads_work_again_afterwards(spark, odd, tmp_path, monkeypatch):
    stored, table_dir = tables.read_daily_raw(spark, odd), str(tmp_path / "daily_raw")
    batch = stored.limit(1)
    assert load.audited_load(stored, batch, table_dir).failed_gate == "duplicate_keys"
    with monkeypatch.context() as patched, pytest.raises(q.CheckFailed):
        patched.setattr(recovery, "latest_per_key", lambda rows: rows)
        _recover(spark, odd, tmp_path)
    assert not MonthTable.open(stored, table_dir).parts
    _recover(spark, odd, tmp_path)
    assert load.audited_load(stored, batch, table_dir).published
