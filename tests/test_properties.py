"""Property tests on small generated tables, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from isobar import schemas
from isobar.operators import history as hist
from isobar.operators.dedup import latest_per_key
from isobar.operators.staging import stage_daily

BASE = dt.datetime(2026, 1, 1)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "a", "A "]),
        st.integers(0, 4),
        st.integers(0, 3),
        st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5])),
        st.one_of(st.none(), st.sampled_from(["r1", "r2"])),
        st.one_of(st.none(), st.floats(-20, 40, allow_nan=False).map(lambda x: round(x, 1))),
    ),
    min_size=1,
    max_size=25,
)


def _raw(spark, rows):
    out = [
        (city, Decimal("1.000000"), Decimal("2.000000"), None, dt.date(2026, 1, 1) + dt.timedelta(days=d),
         None, None, mean, precip, None, None, None, None, False, run, BASE + dt.timedelta(hours=h))
        for city, d, h, precip, run, mean in rows
    ]
    return spark.createDataFrame(out, schemas.RAW)


def _brute_force(rows):
    best = {}
    for city, d, h, precip, run, mean in rows:
        key = (city, d)
        rank = (h, -1e9 if precip is None else precip, "" if run is None else "~" + run)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, {(h, precip, run, mean)})
        elif rank == best[key][0]:
            best[key][1].add((h, precip, run, mean))
    return best


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_latest_per_key_matches_brute_force(spark, rows):
    got = latest_per_key(_raw(spark, rows)).collect()
    expected = _brute_force(rows)
    assert len(got) == len(expected)
    for r in got:
        key = (r.city, (r.date - dt.date(2026, 1, 1)).days)
        hours = int((r.loaded_at - BASE).total_seconds() // 3600)
        assert (hours, r.precipitation_mm, r.load_run_id, r.temp_mean_c) in expected[key][1]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_capture_twice_adds_nothing(spark, rows):
    staged = stage_daily(_raw(spark, rows)).select(*hist.CAPTURED)
    empty = spark.createDataFrame([], schemas.VERSIONS)
    first = hist.capture(empty, staged, dt.datetime(2026, 2, 1))
    second = hist.capture(first, staged, dt.datetime(2026, 2, 2))
    assert sorted(map(repr, first.collect())) == sorted(map(repr, second.collect()))
    open_keys = [r.weather_key for r in second.collect() if r.valid_to is None]
    assert len(open_keys) == len(set(open_keys)) == staged.count()
