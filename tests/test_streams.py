"""Streaming queries against reference SQL, and restart behaviour."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest

from isobar import schemas
from isobar.sources import tables
from isobar.sources.months import MonthTable
from isobar.streaming import conditions, ingest


def test_restart_neither_skips_nor_repeats(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    path = tables.table_path(sf001, "api_responses")
    initial = tables.read_daily_raw(spark, sf001)
    first = ingest.run_response_ingest(spark, path, initial, state)
    rows = sorted(map(repr, first.collect()))
    again = ingest.run_response_ingest(spark, path, initial, state)
    assert sorted(map(repr, again.collect())) == rows


def test_conditions_restart_is_stable(spark, sf001, tmp_path):
    state = str(tmp_path / "cond")
    path = tables.table_path(sf001, "daily_raw")
    first = sorted(map(repr, conditions.run_conditions_stream(spark, path, state).collect()))
    second = sorted(map(repr, conditions.run_conditions_stream(spark, path, state).collect()))
    assert first == second
    assert os.path.isdir(os.path.join(state, "checkpoint"))


def test_order_holds_across_batches_and_replays(spark, tmp_path):
    # Made-up responses for the test: the older one lands later, and one is malformed.
    folder, state = str(tmp_path / "responses"), str(tmp_path / "state")
    for number, day, value in ((3, 20, 5.0), (2, 10, 9.0), (1, 25, None)):
        daily = {name: [value, value] for name in schemas.VARIABLE_NAMES} if value else {}
        body = json.dumps({"daily": {"time": ["2026-09-20", "2026-09-21"], **daily}})
        sent = dt.datetime(2026, 9, day, tzinfo=dt.timezone.utc)
        row = (number, f"run-{day}", "Testville", 1.0, 2.0, None, 1, 1, sent, 200, body)
        spark.createDataFrame([row], schemas.API_RESPONSES).coalesce(1).write.mode("append").parquet(folder)
    initial = spark.createDataFrame([], schemas.RAW)
    table = ingest.run_response_ingest(spark, folder, initial, state, files_per_trigger=1)
    expected = [("2026-09-20", 5.0, "run-20"), ("2026-09-21", 5.0, "run-20")]
    assert sorted((str(r.date), r.temp_max_c, r.load_run_id) for r in table.collect()) == expected
    assert len(os.listdir(os.path.join(state, "rows"))) == 3
    for kind in ("rows", "quarantine"):
        for attempt in os.listdir(os.path.join(state, kind)):
            shutil.copytree(os.path.join(state, kind, attempt), os.path.join(state, kind, f"{attempt}-again"))
    assert ingest.read_ingested(spark, initial, state).count() == 2
    assert [r.response_id for r in ingest.read_quarantine(spark, state).collect()] == [1]


def _land(spark, folder: str, number: int, day: int, dates: list[str], value: float) -> None:
    """Made-up response for the tests: the same value on each of its dates, asked for on a day of September."""
    body = json.dumps({"daily": {"time": dates, **{name: [value] * len(dates) for name in schemas.VARIABLE_NAMES}}})
    sent = dt.datetime(2026, 9, day, tzinfo=dt.timezone.utc)
    row = (number, f"run-{day}", "Testville", 1.0, 2.0, None, 1, 1, sent, 200, body)
    spark.createDataFrame([row], schemas.API_RESPONSES).coalesce(1).write.mode("append").parquet(folder)


def _days(table) -> list[tuple]:
    return sorted((str(r.date), r.temp_max_c, r.load_run_id) for r in table.collect())


def test_folding_the_log_changes_nothing_for_readers(spark, tmp_path):
    folder, state = str(tmp_path / "responses"), str(tmp_path / "state")
    older = [("Testville", "2026-07-01", 1.0), ("Testville", "2026-09-02", 2.0), ("Elsewhere", "2026-09-02", 3.0)]
    initial = spark.createDataFrame(older, "city string, date string, temp_max_c double")
    initial = initial.withColumn("date", initial["date"].cast("date"))
    initial = spark.createDataFrame([], schemas.RAW).unionByName(initial, allowMissingColumns=True)
    # The answer of the 20th covers the 2nd without a row for it.
    _land(spark, folder, 1, 20, ["2026-09-01", "2026-09-03"], 5.0)
    before = _days(ingest.run_response_ingest(spark, folder, initial, state, accepted_only=True))
    assert before == [("2026-07-01", 1.0, None), ("2026-09-01", 5.0, "run-20"), ("2026-09-02", 3.0, None), ("2026-09-03", 5.0, "run-20")]
    assert ingest.fold_log(spark, initial, state)
    assert not ingest.fold_log(spark, initial, state)
    assert _days(ingest.read_ingested(spark, initial, state)) == before
    # An older answer arrives late and only fills the day that the newer one did not cover.
    _land(spark, folder, 2, 10, ["2026-09-02", "2026-09-04"], 9.0)
    late = _days(ingest.run_response_ingest(spark, folder, initial, state, accepted_only=True))
    assert late == before + [("2026-09-04", 9.0, "run-10")]
    assert ingest.fold_log(spark, initial, state)
    assert _days(ingest.read_ingested(spark, initial, state)) == late
    _land(spark, folder, 3, 25, ["2026-09-03", "2026-09-04"], 7.0)
    newest = _days(ingest.run_response_ingest(spark, folder, initial, state, accepted_only=True))
    assert newest == late[:3] + [("2026-09-03", 7.0, "run-25"), ("2026-09-04", 7.0, "run-25")]
    assert set(MonthTable.open(initial, os.path.join(state, "folded")).parts) == {"2026-09"}


def test_folding_landed_responses(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    initial = tables.read_daily_raw(spark, sf001)
    path = tables.table_path(sf001, "api_responses")
    before = sorted(map(repr, ingest.run_response_ingest(spark, path, initial, state, accepted_only=True).collect()))
    assert ingest.fold_log(spark, initial, state)
    assert sorted(map(repr, ingest.read_ingested(spark, initial, state).collect())) == before
