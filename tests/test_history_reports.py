"""History, reports and dashboard queries against reference SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from isobar import schemas
from isobar.functions.instants import latest_instant
from isobar.operators import charts
from isobar.operators import history as hist
from isobar.operators.reports import load_differences
from isobar.plans import dashboard, reports
from isobar.plans.models import metrics_from_raw
from isobar.sources import tables


def _versions(spark, rows):
    return spark.createDataFrame(rows, schemas.VERSIONS)


def _staged(spark, mean, precip, forecast, loaded, wind=None):
    return spark.createDataFrame(
        [("A|2026-01-01", "A", dt.date(2026, 1, 1), 12.0, 8.0, mean, precip, forecast, loaded)],
        "weather_key string, city string, date date, temp_max_c double, temp_min_c double, "
        "temp_mean_c double, precipitation_mm double, is_forecast boolean, loaded_at timestamp",
    )


def test_scd2_sequence(spark):
    t = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    v = _versions(spark, [])
    v = hist.capture(v, _staged(spark, 10.0, None, True, t[0]), t[0])
    v = hist.capture(v, _staged(spark, 10.0, None, True, t[1]), t[1])
    rows = v.collect()
    assert len(rows) == 1 and rows[0].loaded_at == t[0] and rows[0].valid_to is None
    v = hist.capture(v, _staged(spark, 10.0, 0.0, True, t[2]), t[2])
    v = hist.capture(v, _staged(spark, 10.0, 0.0, False, t[3]), t[3])
    v = hist.capture(v, _staged(spark, 10.0, 0.0, False, t[3]).limit(0), t[4])
    spans = sorted((r.valid_from, r.valid_to) for r in v.collect())
    assert spans == [(t[0], t[2]), (t[2], t[3]), (t[3], None)]
    again = hist.capture(v, _staged(spark, 10.0, 0.0, False, t[3]), t[4])
    assert sorted(map(repr, again.collect())) == sorted(map(repr, v.collect()))


def test_repair_closes_gaps_and_drops_repeats(spark):
    t = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    spans = [(1.0, t[0], t[1]), (1.0, t[0], t[1]), (1.0, t[1], None), (None, t[2], None), (1.0, t[3], t[4])]
    rows = [("k", "A", dt.date(2026, 1, 1), 1.0, 1.0, mean, None, True, start, start, end) for mean, start, end in spans]
    repaired = hist.repair(_versions(spark, rows))
    found = sorted((r.valid_from, r.valid_to, r.temp_mean_c) for r in repaired.collect())
    assert found == [(t[0], t[2], 1.0), (t[2], t[3], None), (t[3], None, 1.0)]
    assert sorted(map(repr, hist.repair(repaired).collect())) == sorted(map(repr, repaired.collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dashboard_revisions_equal_the_series_of_each_state(spark, request, folder):
    base = request.getfixturevalue(folder)
    versions = tables.read_daily_versions(spark, base)
    newest = latest_instant(versions, "valid_from")
    out = reports.build_dashboard_revisions(spark, base).collect()
    assert len({(r.date, r.city) for r in out}) == len(out)
    for side, at in (("then", newest - dt.timedelta(days=7)), ("now", newest)):
        state = hist.as_of(versions, at)
        # Without a minimum and a maximum, a missing mean stays missing, as it is in the history.
        known = ("city", "date", "temp_mean_c", "precipitation_mm", "is_forecast", "loaded_at")
        raw = state.select(*[(F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.RAW])
        series = charts.dashboard_series(metrics_from_raw(raw, tables.read_condition_codes(spark, base)))
        expected = {(r.date, r.city): tuple(r)[2:] for r in series.collect()}
        names = [c for c in series.columns if c not in ("date", "city")]
        found = {(r.date, r.city): tuple(r[f"{side}_{c}"] for c in names) for r in out}
        assert {k: v for k, v in found.items() if k in expected} == expected
        assert all(set(v) == {None} for k, v in found.items() if k not in expected)


def test_as_of_picks_valid_version(spark):
    t = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    rows = [("k", "A", dt.date(2026, 1, 1), 1.0, 1.0, float(i), None, True, t[i], t[i], t[i + 1] if i < 2 else None)
            for i in range(3)]
    v = _versions(spark, rows)
    got = hist.as_of(v, dt.datetime(2026, 1, 2, 12)).collect()
    assert [r.temp_mean_c for r in got] == [1.0]
    assert hist.as_of(v, dt.datetime(2025, 1, 1)).count() == 0


def test_quantiles_within_rank_bound(spark, sf001):
    out = reports.build_approx_city_temperature_quantiles(spark, sf001).collect()
    from isobar.plans.models import build_staging_daily

    staged = build_staging_daily(spark, sf001).where("NOT is_forecast AND temp_mean_c IS NOT NULL")
    values = {}
    for r in staged.select("city", "temp_mean_c").collect():
        values.setdefault(r.city, []).append(r.temp_mean_c)
    assert len(out) == len(values)
    for r in out:
        vals = sorted(values[r.city])
        n = len(vals)
        assert r.observed_days == n
        for p, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_dashboard_reads_skip_years_and_cities(spark, sf001, tmp_path):
    metrics = metrics_from_raw(tables.read_daily_raw(spark, sf001), tables.read_condition_codes(spark, sf001))
    folder = str(tmp_path / "dashboard")
    dashboard.publish_dashboard(metrics, folder)
    span = metrics.agg(F.min("city").alias("city"), F.max("date").alias("end")).first()
    chosen = {"cities": [span.city], "start": span.end - dt.timedelta(days=40), "end": span.end}
    for name in charts.SERIES:
        found = dashboard.dashboard_window(spark, folder, name, **chosen)
        assert found.collect() == charts.filtered(metrics, name, **chosen).collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.index("FileScan"):]
    assert "year#" in scan.split("PartitionFilters: [")[1].split("]")[0]
    pushed = scan.split("PushedFilters: [")[1].split("ReadSchema")[0]
    assert "EqualTo(city" in pushed and "GreaterThanOrEqual(date" in pushed
    dashboard.publish_dashboard(metrics.limit(0), folder)
    assert dashboard.dashboard_window(spark, folder, name).count() == 0


def test_load_differences_by_hand(spark):
    schema = "city string, date string, a double, b string"
    same, twice = ("X", "2026-01-01", 1.0, None), ("X", "2026-01-02", 2.0, "p")
    answered = [same, twice, ("X", "2026-01-03", 3.0, "p"), ("X", "2026-01-04", None, "p"), ("X", "2026-01-06", 0.0, "p")]
    stored = [same, twice, twice, ("X", "2026-01-03", 3.5, None), ("X", "2026-01-05", 1.0, "p"), ("X", "2026-01-06", -0.0, "p"), (None, None, 1.0, "p")]
    found = load_differences(spark.createDataFrame(answered, schema), spark.createDataFrame(stored, schema), ("a", "b"))
    assert sorted(map(tuple, found.collect()), key=repr) == [
        ("X", "2026-01-02", 1, 2, None), ("X", "2026-01-03", 1, 1, "a,b"), ("X", "2026-01-04", 1, 0, None),
        ("X", "2026-01-05", 0, 1, None), (None, None, 0, 1, None),
    ]
