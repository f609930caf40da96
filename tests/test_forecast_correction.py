"""Corrected forecasts, and copies of versions in the reports on forecasts and restatements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from isobar import schemas
from isobar.operators import history as hist
from isobar.operators.forecast_correction import correct_forecasts
from isobar.plans import modelling
from isobar.sources import tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corrections_reduce_the_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    versions = tables.read_daily_versions(spark, base)
    corrected = modelling.build_forecast_correction_model(spark, base).cache()
    since = versions.agg(F.max("valid_from") - F.expr("interval 14 days")).first()[0]
    expected = hist.distinct_versions(versions).where("is_forecast and temp_mean_c is not null").where(F.col("first_from") > F.lit(since))
    assert corrected.count() == expected.count() and corrected.where("corrected_temp_mean_c is null").isEmpty()
    observed = versions.where("not is_forecast").groupBy("weather_key").agg(F.max_by("temp_mean_c", "valid_from").alias("observed"))
    errors = [F.sqrt(F.avg(F.pow(F.col(c) - F.col("observed"), 2))) for c in ("corrected_temp_mean_c", "forecast_temp_mean_c")]
    model, service = corrected.join(observed, "weather_key").agg(*errors).first()
    assert model <= 0.7 * service


def test_later_rows_change_no_earlier_correction(spark, sf001):
    versions = tables.read_daily_versions(spark, sf001)
    until = versions.agg(F.max("valid_from") - F.expr("interval 5 days")).first()[0]
    known = versions.where(F.col("valid_from") <= F.lit(until))
    before = {(r.weather_key, r.valid_from): r.corrected_temp_mean_c for r in correct_forecasts(known, days=5).collect()}
    after = {(r.weather_key, r.valid_from): r.corrected_temp_mean_c for r in correct_forecasts(versions, days=14).collect()}
    assert len(before) > 500
    assert all(after[key] == pytest.approx(value, abs=1e-6) for key, value in before.items())


def test_copied_versions_count_once(spark):
    day, utc = dt.date(2026, 1, 5), dt.timezone.utc

    def version(mean: float, forecast: bool, opened: int, loaded: int = 1):
        at = [dt.datetime(2026, 1, d, tzinfo=utc) for d in (loaded, opened)]
        return ("A|2026-01-05", "A", day, 9.0, 1.0, mean, 0.0, forecast, at[0], at[1], None)

    # Made up: a forecast with a copy and opened twice, another forecast, and an observation opened twice.
    rows = [version(5.0, True, 1)] * 2 + [version(5.0, True, 3), version(8.0, True, 2), version(6.0, False, 6, 6), version(6.0, False, 7, 6)]
    found = hist.forecast_accuracy(spark.createDataFrame(rows, schemas.VERSIONS)).collect()
    assert [(r.lead_days, r.forecasts, r.temp_mean_bias_c) for r in found] == [(4, 2, 0.5)]
    assert hist.observed_restatements(spark.createDataFrame(rows, schemas.VERSIONS)).isEmpty()
    rows += [version(7.0, False, 8, 8)]
    restated = hist.observed_restatements(spark.createDataFrame(rows, schemas.VERSIONS)).collect()
    assert [(r.restatements, r.first_temp_mean_c, r.latest_temp_mean_c) for r in restated] == [(1, 6.0, 7.0)]
