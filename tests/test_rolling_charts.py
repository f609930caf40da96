"""Trailing aggregates and chart filters on small tables built by the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from isobar.operators import charts, rolling
from isobar.operators.rolling import rolling_aggregate

DAYS = [dt.date(2026, 1, n) for n in range(1, 9)]
VALUES = [3.0, None, 1.5, 4.0, None, None, None, 2.0]
EXPECTED = {
    "count": lambda seen: float(len(seen)),
    "sum": lambda seen: sum(seen) if seen else None,
    "avg": lambda seen: statistics.fmean(seen) if seen else None,
    "min": lambda seen: min(seen, default=None),
    "max": lambda seen: max(seen, default=None),
    "stddev_samp": lambda seen: statistics.stdev(seen) if len(seen) > 1 else None,
}


@pytest.mark.parametrize("agg", EXPECTED)
def test_trailing_aggregate(spark, agg):
    calendar = spark.createDataFrame([("A", *x) for x in zip(DAYS, VALUES)], "city string, date date, wind double")
    found = {r.date: r.value for r in rolling_aggregate(calendar, "wind", agg, 3).collect()}
    for n, day in enumerate(DAYS):
        expected = EXPECTED[agg]([v for v in VALUES[max(0, n - 2) : n + 1] if v is not None])
        assert found[day] == (None if expected is None else pytest.approx(expected)), (agg, day)


@pytest.mark.parametrize("days", [1, 3, 7, 50])
def test_frames_from_blocks_equal_a_plain_loop(spark, monkeypatch, days):
    monkeypatch.setattr(rolling, "LONGEST_SLIDING_FRAME", 0)
    rng = random.Random(days)
    series = {city: [rng.choice([None, round(rng.gauss(20, 5), 1)]) for _ in range(n)] for city, n in (("A", 40), ("B", 7), ("C", 1))}
    start = dt.date(2026, 1, 1)
    rows = [(city, start + dt.timedelta(days=n), value) for city, values in series.items() for n, value in enumerate(values)]
    calendar = spark.createDataFrame(rows, "city string, date date, wind double")
    for agg, plain in EXPECTED.items():
        for r in rolling_aggregate(calendar, "wind", agg, days).collect():
            n = (r.date - start).days
            expected = plain([v for v in series[r.city][max(0, n - days + 1) : n + 1] if v is not None])
            assert r.value == (None if expected is None else pytest.approx(expected, abs=1e-9)), (agg, r)


def test_chart_filters(spark):
    rows = [(city, day, float(n)) for city in "ABC" for n, day in enumerate(DAYS)]
    metrics = spark.createDataFrame(rows, "city string, date date, temp_mean_c double")
    out = charts.filtered(metrics, "chart_mean_temperature", ["A", "C"], start=DAYS[2], end=DAYS[4]).collect()
    assert [tuple(r) for r in out] == [(DAYS[n], city, float(n)) for n in (2, 3) for city in "AC"]
    assert len(charts.filtered(metrics, "chart_mean_temperature", limit=5).collect()) == 5
