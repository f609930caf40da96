"""Hand-derived vectors for the daily models: ramps, gaps and edge cases.

Day 1 is 2026-01-01. Every table here is built by the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from isobar import schemas
from isobar.operators import calendar as cal
from isobar.operators import metrics as met
from isobar.operators import summary as summ
from isobar.operators.staging import stage_daily

DAY1 = dt.date(2026, 1, 1)
LOADED = dt.datetime(2026, 3, 1)


def day(n: int) -> dt.date:
    return DAY1 + dt.timedelta(days=n - 1)


def raw_frame(spark, rows):
    """rows: dicts with city, n and any raw measures; the rest default to null."""
    out = []
    for r in rows:
        out.append((
            r.get("city", "A"), Decimal(r.get("lat", "10.000000")), Decimal(r.get("lon", "50.000000")),
            r.get("tz", "UTC"), day(r["n"]), r.get("max"), r.get("min"), r.get("mean"), r.get("precip"),
            r.get("precip"), None, None, r.get("code"), r.get("forecast", False), r.get("run", "r1"),
            r.get("loaded", LOADED),
        ))
    return spark.createDataFrame(out, schemas.RAW)


def codes_frame(spark):
    # The two codes the vectors use, with their labels.
    return spark.createDataFrame([(0, "Clear sky", "Clear"), (61, "Slight rain", "Rain")], schemas.CONDITION_CODES)


def metrics_of(spark, rows, max_days=cal.CALENDAR_MAX_DAYS):
    staged = stage_daily(raw_frame(spark, rows))
    return met.daily_metrics(cal.calendar_gap_fill(staged, max_days), codes_frame(spark))


def by_day(metrics):
    return {(r.date - DAY1).days + 1: r for r in metrics.collect()}


def ramp(n_days=35, skip=(), forecast_from=33):
    rows = []
    for n in range(1, n_days + 1):
        if n in skip:
            continue
        rows.append({"n": n, "mean": float(n), "max": n + 5.0, "min": n - 5.0,
                     "precip": 2.0 if n % 5 == 0 else 0.0, "forecast": n >= forecast_from})
    return rows


RAMP_EXPECTED = {
    6: (None, None, None, None, None, None, None, None, 1),
    7: (4.0, None, None, None, None, 2.0, None, None, 2),
    29: (26.0, None, None, None, None, 2.0, None, None, 4),
    30: (27.0, 15.5, None, None, None, 4.0, 12.0, 6, 0),
    31: (28.0, 16.5, 15.5, 15.5, 1.76, 4.0, 12.0, 6, 1),
    32: (29.0, 17.5, 16.5, 15.5, 1.76, 2.0, 12.0, 6, 2),
    35: (32.0, 20.5, 19.5, 15.5, 1.76, 4.0, 12.0, 6, 0),
}

FIELDS = ("temp_mean_ma_7d_c", "temp_mean_ma_30d_c", "temp_baseline_30d_c", "temp_anomaly_c",
          "temp_anomaly_zscore", "precip_rolling_7d_mm", "precip_rolling_30d_mm", "wet_days_30d",
          "dry_spell_length_days")


def test_ramp_metrics(spark):
    got = by_day(metrics_of(spark, ramp()))
    for n, expected in RAMP_EXPECTED.items():
        assert tuple(got[n][f] for f in FIELDS) == expected, n


def test_ramp_summary(spark):
    metrics = metrics_of(spark, ramp())
    s = summ.city_summary(metrics, dt.datetime(2026, 2, 5)).collect()[0]
    assert (s.first_observed_date, s.last_observed_date, s.observed_days_total) == (day(1), day(32), 32)
    assert s.longest_dry_spell_days == 4
    assert (s.observed_days_30d, s.avg_temp_30d_c, s.max_temp_30d_c, s.min_temp_30d_c) == (30, 17.5, 37.0, -2.0)
    assert (s.total_precip_30d_mm, s.wet_days_30d) == (12.0, 6)
    assert (s.latest_temp_ma_7d_c, s.latest_temp_anomaly_c, s.current_dry_spell_days) == (29.0, 15.5, 2)
    assert (s.forecast_days, s.forecast_avg_temp_c, s.forecast_max_temp_c) == (3, 34.0, 40.0)
    assert (s.forecast_total_precip_mm, s.forecast_max_dry_spell_days) == (2.0, 4)
    assert s.updated_at == dt.datetime(2026, 2, 5)


def test_gaps_and_unknown_days(spark):
    precip = {1: 0.0, 2: 0.9, 3: 1.0, 4: 0.0, 6: None, 7: 0.2, 8: 5.0, 9: 0.0}
    rows = [{"n": n, "mean": 1.0, "precip": p} for n, p in precip.items()]
    got = by_day(metrics_of(spark, rows))
    assert [got[n].is_missing_day for n in range(1, 10)] == [False] * 4 + [True] + [False] * 4
    assert [got[n].is_wet_day for n in range(1, 10)] == [False, False, True, False, None, None, False, True, False]
    assert [got[n].dry_spell_length_days for n in range(1, 10)] == [1, 2, 0, 1, None, None, 2, 0, 1]
    assert [got[n].precip_rolling_7d_mm for n in range(1, 10)] == [None] * 6 + [2.1, 7.1, 6.2]


def test_dedup_keeps_latest_with_its_nulls(spark):
    rows = [{"n": 1, "mean": 5.0, "precip": 1.0, "loaded": dt.datetime(2026, 1, 2)},
            {"n": 1, "mean": None, "precip": None, "loaded": dt.datetime(2026, 1, 3)}]
    staged = stage_daily(raw_frame(spark, rows)).collect()
    assert len(staged) == 1 and staged[0].temp_mean_c is None and staged[0].precipitation_mm is None


def test_imputation_and_range(spark):
    rows = [{"n": 1, "max": 20.0, "min": 11.0}, {"n": 2, "max": 20.0}]
    staged = {r.date: r for r in stage_daily(raw_frame(spark, rows)).collect()}
    assert (staged[day(1)].temp_mean_c, staged[day(1)].diurnal_range_c) == (15.5, 9.0)
    assert (staged[day(2)].temp_mean_c, staged[day(2)].diurnal_range_c) == (None, None)


def test_sparse_week_uses_one_value(spark):
    got = by_day(metrics_of(spark, [{"n": 1, "mean": 10.0}, {"n": 8, "mean": 20.0}]))
    assert got[7].temp_mean_ma_7d_c == 10.0 and got[8].temp_mean_ma_7d_c == 20.0


def test_exactly_twenty_values(spark):
    got = by_day(metrics_of(spark, ramp(skip=range(2, 12))))
    r = got[31]
    assert (r.temp_baseline_30d_c, r.temp_anomaly_c, r.temp_anomaly_zscore) == (20.0, 11.0, 1.56)


def test_nineteen_values_give_no_baseline(spark):
    got = by_day(metrics_of(spark, ramp(skip=range(2, 13))))
    r = got[31]
    assert (r.temp_baseline_30d_c, r.temp_anomaly_c, r.temp_anomaly_zscore) == (None, None, None)


def test_flat_baseline_has_no_zscore(spark):
    rows = [{"n": n, "mean": 10.0} for n in range(1, 31)] + [{"n": 31, "mean": 12.0}]
    r = by_day(metrics_of(spark, rows))[31]
    assert (r.temp_anomaly_c, r.temp_anomaly_zscore) == (2.0, None)


def test_gap_day_has_baseline_but_no_anomaly(spark):
    metrics = metrics_of(spark, ramp(skip=(31,)))
    r = by_day(metrics)[31]
    assert (r.temp_baseline_30d_c, r.temp_anomaly_c) == (15.5, None)
    s = summ.city_summary(metrics, LOADED).collect()[0]
    assert s.observed_days_30d == 29


def test_double_rounding(spark):
    rows = [{"n": 1, "mean": 0.006}, {"n": 2, "mean": 0.006}, {"n": 3, "mean": 0.001}]
    metrics = metrics_of(spark, rows)
    assert [by_day(metrics)[n].temp_mean_c for n in (1, 2, 3)] == [0.01, 0.01, 0.0]
    assert summ.city_summary(metrics, LOADED).collect()[0].avg_temp_30d_c == 0.01


def test_forecast_edge_cases(spark):
    no_fc = summ.city_summary(metrics_of(spark, ramp(32)), LOADED).collect()[0]
    assert (no_fc.forecast_days, no_fc.forecast_avg_temp_c, no_fc.forecast_max_temp_c,
            no_fc.forecast_total_precip_mm, no_fc.forecast_max_dry_spell_days) == (None,) * 5
    only_fc = [r for r in ramp() if r["n"] >= 33]
    assert summ.city_summary(metrics_of(spark, only_fc), LOADED).count() == 0
    gap = summ.city_summary(metrics_of(spark, ramp(skip=(34,))), LOADED).collect()[0]
    assert (gap.forecast_days, gap.observed_days_total) == (2, 32)


def test_moved_city_carries_greatest_coordinates(spark):
    rows = [{"n": 1, "mean": 1.0, "lat": "10.000000", "lon": "50.000000"},
            {"n": 3, "mean": 1.0, "lat": "20.000000", "lon": "40.000000"}]
    coords = {(r.latitude, r.longitude) for r in metrics_of(spark, rows).collect()}
    assert coords == {(Decimal("20.000000"), Decimal("50.000000"))}


@pytest.mark.parametrize("max_days,expected_rows,last_kept", [(None, 3661, 3661), (3660, 3660, 3660)])
def test_long_series_cap(spark, max_days, expected_rows, last_kept):
    rows = [{"n": 1, "mean": 1.0}, {"n": 3661, "mean": 2.0}]
    metrics = metrics_of(spark, rows, max_days)
    assert metrics.count() == expected_rows
    assert metrics.agg(F.max("date")).first()[0] == day(last_kept)


def test_unknown_code_keeps_row(spark):
    rows = [{"n": 1, "mean": 1.0, "code": 4}, {"n": 2, "mean": 1.0, "code": 61}]
    got = by_day(metrics_of(spark, rows))
    assert (got[1].weather_code, got[1].weather_description, got[1].weather_category) == (4, None, None)
    assert (got[2].weather_description, got[2].weather_category) == ("Slight rain", "Rain")


def test_later_dates_never_change_earlier_values(spark):
    short = metrics_of(spark, ramp(30))
    longer = metrics_of(spark, ramp(35))
    cols = ["date", *FIELDS]
    a = {r.date: tuple(r) for r in short.select(*cols).collect()}
    b = {r.date: tuple(r) for r in longer.select(*cols).where(F.col("date") <= day(30)).collect()}
    assert a == b


def _locations(spark, rows):
    return spark.createDataFrame(rows, schemas.LOCATIONS)


def test_location_rules(spark):
    from isobar.operators.ingest import location_violations

    def rules(rows):
        return sorted((r.city, r.rule) for r in location_violations(_locations(spark, rows)).collect())

    good = ("B", 1.0, 1.0, None)
    assert rules([("A", 1.0, 1.0, None)]) == [(None, "too_few")]
    assert rules([("A", 1.0, 1.0, None), ("A", 2.0, 2.0, None)]) == [("A", "duplicate_name")] * 2
    assert rules([("", 1.0, 1.0, None), good]) == [("", "empty_name")]
    assert rules([("   ", 1.0, 1.0, None), good]) == []
    assert rules([("A", 90.1, 1.0, None), good]) == [("A", "bad_coordinates")]
    assert rules([("A", 1.0, None, None), good]) == [("A", "bad_coordinates")]
    assert rules([("A", 90.0, -180.0, None), good]) == []
    assert rules([(None, 1.0, 1.0, None), (None, 1.0, 1.0, None)]) == sorted(
        [(None, "empty_name")] * 2 + [(None, "duplicate_name")] * 2
    )


def test_input_order_is_irrelevant(spark):
    rows = ramp()
    forward = sorted(map(repr, metrics_of(spark, rows).collect()))
    backward = sorted(map(repr, metrics_of(spark, list(reversed(rows))).collect()))
    assert forward == backward


def test_calendar_is_dense(spark):
    metrics = metrics_of(spark, ramp(skip=(3, 4, 10, 20, 21, 22)))
    dates = sorted(r.date for r in metrics.select("date").collect())
    assert dates == [day(n) for n in range(1, 36)]


def test_staging_twice_equals_once(spark):
    from isobar.operators.dedup import latest_per_key

    raw = raw_frame(spark, ramp() + [{"n": 5, "mean": 9.0, "loaded": dt.datetime(2026, 4, 1)}])
    once = latest_per_key(raw)
    twice = latest_per_key(once)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
