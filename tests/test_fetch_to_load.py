"""From requests to the loaded table and the version history, with restarts; service answers are made up or recorded."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from isobar import schemas
from isobar.operators.history import capture
from isobar.operators.ingest import build_requests
from isobar.operators.staging import stage_daily
from isobar.plans import jobs, load
from isobar.sources import tables
from isobar.sources.fetch import calling_service, fetch_forecasts, recorded_service
from isobar.sources.months import MonthTable
from isobar.sources.versions import VersionTable


def _same_rows(a, b) -> bool:
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*a.columns).collect()))


def _requests(spark, cities):
    return build_requests(spark.createDataFrame([(c, 1.0, 2.0, None) for c in cities], schemas.LOCATIONS))


def _answers(spark, statuses: dict[str, list[int | None]]):
    """Made-up answers: the n-th status of each city answers its n-th request."""
    at = dt.datetime(2026, 9, 10, tzinfo=dt.timezone.utc)
    rows = [(c, n, at, status, "{}") for c, found in statuses.items() for n, status in enumerate(found, 1)]
    return spark.createDataFrame(rows, "city string, attempt int, answered_at timestamp, http_status int, body string")


def test_rounds_ask_only_for_what_failed(spark, tmp_path):
    service = recorded_service(_answers(spark, {"A": [200, 200], "B": [503, 200], "C": [None, 500, None, 503, 200]}))
    out = fetch_forecasts(_requests(spark, "AABCD"), "run", service, str(tmp_path), retry_delay_s=0).collect()
    found = sorted((r.city, r.attempt, r.http_status or 0) for r in out)
    assert found == [
        ("A", 1, 200), ("A", 1, 200), ("B", 1, 503), ("B", 2, 200), ("C", 1, 0), ("C", 2, 500), ("C", 3, 0), ("C", 4, 503),
        *(("D", n, 0) for n in range(1, 5)),
    ]
    assert len({r.response_id for r in out}) == len(out)


def test_a_restart_repeats_no_finished_round(spark, tmp_path):
    recorded = recorded_service(_answers(spark, {"A": [200], "B": [503, 503, 200], "C": [500, 200]}))
    asked: list[tuple[int, int]] = []

    def service(requests, attempt, stop_at=2):
        if attempt == stop_at and len(asked) == 1:
            asked.append((attempt, 0))
            raise KeyboardInterrupt
        asked.append((attempt, requests.count()))
        return recorded(requests, attempt)

    with pytest.raises(KeyboardInterrupt):
        fetch_forecasts(_requests(spark, "ABC"), "run", service, str(tmp_path), retry_delay_s=0)
    for _ in range(2):
        out = fetch_forecasts(_requests(spark, "ABC"), "run", service, str(tmp_path), retry_delay_s=0)
    assert asked == [(1, 3), (2, 0), (2, 2), (3, 1)]
    assert out.count() == 6


def test_calls_run_on_the_executors(spark, tmp_path):
    def transport(request, timeout_s):
        if request["city"] == "B":
            raise TimeoutError("no answer")
        return 200, request["timezone"]

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        begun = time.time()
        out = fetch_forecasts(_requests(spark, "AB"), "run", calling_service(transport), str(tmp_path), attempts=1)
        rows = {r.city: r for r in out.withColumn("at", F.unix_seconds("requested_at")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (rows["A"].http_status, rows["A"].body) == (200, "auto")
    assert (rows["B"].http_status, rows["B"].body) == (None, "TimeoutError: no answer")
    assert all(begun - 1 <= r.at <= time.time() for r in rows.values())


def test_invalid_locations_stop_before_any_request(spark, sf001, tmp_path):
    def service(requests, attempt):
        raise AssertionError("no request may be made")

    locations, stored, _ = load.pilot_tables(spark, sf001)
    outcome = load.fetch_to_load(locations.union(locations), service, stored, "run", str(tmp_path))
    assert (outcome.published, outcome.failed_gate) == (False, "validate_locations")


def test_a_city_without_success_changes_nothing(spark, sf001, tmp_path):
    locations, stored, recorded = load.pilot_tables(spark, sf001)
    lost = locations.first().city
    service = recorded_service(recorded.where(~((F.col("city") == lost) & (F.col("http_status") == 200))))
    outcome = load.fetch_to_load(locations, service, stored, "run", str(tmp_path), retry_delay_s=0)
    assert outcome.failed_gate == "responses" and _same_rows(outcome.table, stored)


def _raw(spark, rows):
    """Made-up raw rows of (city, date, maximum)."""
    out = spark.createDataFrame([(c, dt.date.fromisoformat(d), x) for c, d, x in rows], "city string, date date, temp_max_c double")
    return out.select(*(F.col(f.name) if f.name in out.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RAW.fields))


def test_an_old_duplicate_in_another_month_stops_a_load(spark, tmp_path):
    clean = [("A", "2026-01-05", 1.0), ("A", "2026-03-05", 1.0)]
    batch = _raw(spark, [("A", "2026-03-06", 2.0)])
    outcome = load.audited_load(_raw(spark, [*clean, clean[0]]), batch, str(tmp_path / "a"))
    assert outcome.failed_gate == "duplicate_keys" and "2026, 1, 5" in outcome.detail and outcome.table.count() == 3
    # Published without gates, a repeated key is still found by the next audited load.
    table = MonthTable.open(_raw(spark, clean), str(tmp_path / "b"))
    table.stage(_raw(spark, [clean[0], clean[0]]), ["2026-01"]).publish()
    outcome = load.audited_load(_raw(spark, clean), batch, str(tmp_path / "b"))
    assert outcome.failed_gate == "duplicate_keys" and outcome.table.count() == 3


def test_captures_rewrite_no_closed_version(spark, sf001, tmp_path):
    versions, staged = tables.read_daily_versions(spark, sf001), stage_daily(tables.read_daily_raw(spark, sf001))
    first = dt.datetime(2027, 2, 1, tzinfo=dt.timezone.utc)
    expected = versions
    for day in range(2):
        at, changed = first + dt.timedelta(days=day), staged.withColumn("temp_max_c", F.when(F.day("date") != day + 1, F.col("temp_max_c")))
        expected = capture(expected, changed, at)
        table = VersionTable.open(versions, str(tmp_path))
        new = table.publish(capture(table.open_versions(), changed, at))
        closed = spark.read.schema(schemas.VERSIONS).parquet(f"{tmp_path}/data/{new.closed[-1]}/state=closed")
        assert new.closed[:-1] == table.closed and closed.where(F.col("valid_to") != F.lit(at)).isEmpty()
    assert _same_rows(VersionTable.open(versions, str(tmp_path)).rows(), expected)


def test_full_cycle_goes_on_after_a_stop_at_any_step(spark, data_root, tmp_path, monkeypatch):
    base, state = f"{data_root}/sf0.001", str(tmp_path / "state")
    first = jobs.build_full_daily_cycle(spark, base)

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    for module, name in [(load, "_load_answers"), (load, "repeated_keys"), (jobs, "suite_report"), (jobs, "_mark")]:
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(module, name, stopped)
            jobs.build_full_daily_cycle(spark, base, state_dir=state)
    for _ in range(2):
        assert _same_rows(jobs.build_full_daily_cycle(spark, base, state_dir=state), first)


def test_full_cycle_keeps_the_history_after_a_failed_load(spark, odd):
    history = jobs.build_full_daily_cycle(spark, odd)
    staged = stage_daily(load.pilot_tables(spark, odd)[1])
    assert history.count() == staged.count() and history.select("valid_from").distinct().count() == 1
