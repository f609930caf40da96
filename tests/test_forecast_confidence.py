"""Ranges and chances of forecasts, judged on what was observed later."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from isobar import schemas
from isobar.operators.forecast_confidence import FIRST_GUESS_C, forecast_confidence
from isobar.operators.history import distinct_versions
from isobar.plans import modelling
from isobar.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd", "sf0.1"])
def test_ranges_and_chances_come_true(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    versions = tables.read_daily_versions(spark, base)
    found = modelling.build_forecast_confidence(spark, base).cache()
    since = versions.agg(F.max("valid_from") - F.expr("interval 14 days")).first()[0]
    expected = distinct_versions(versions).where("is_forecast").where(F.col("first_from") > F.lit(since)).withColumnRenamed("first_from", "valid_from")
    judged = found.join(expected.select("weather_key", "valid_from", "temp_mean_c", "precipitation_mm"), ["weather_key", "valid_from"])
    assert found.count() == expected.count() == judged.count()
    assert judged.where("(temp_mean_c is null) != (temp_low_c is null) or (precipitation_mm is null) != (wet_chance is null)").isEmpty()
    assert judged.where("wet_chance not between 0 and 1 or temp_low_c > temp_high_c").isEmpty()

    observed = versions.where("not is_forecast").groupBy("weather_key").agg(
        F.max_by(F.struct(F.col("temp_mean_c").alias("temp"), (F.col("precipitation_mm") >= 1).cast("int").alias("wet")), "valid_from").alias("seen")
    )
    judged = judged.join(observed, "weather_key").withColumn("inside", F.col("seen.temp").between(F.col("temp_low_c"), F.col("temp_high_c")).cast("int"))
    yes_or_no = (F.col("precipitation_mm") >= 1).cast("int")
    errors = [F.avg(F.pow(answer - F.col("seen.wet"), 2)) for answer in (F.col("wet_chance"), yes_or_no)]
    inside, chance, plain = judged.agg(F.avg("inside"), *errors).first()
    by_lead = judged.groupBy("lead_days").agg(F.count("inside").alias("n"), F.avg("inside").alias("inside")).where("n >= 200").collect()
    assert 0.74 <= inside <= 0.86 and all(0.68 <= r.inside <= 0.92 for r in by_lead)
    assert chance <= 0.85 * plain


def test_later_rows_change_no_earlier_range(spark, sf001):
    versions = tables.read_daily_versions(spark, sf001)
    until = versions.agg(F.max("valid_from") - F.expr("interval 5 days")).first()[0]
    before = forecast_confidence(versions.where(F.col("valid_from") <= F.lit(until)), days=5)
    after = forecast_confidence(versions, days=14)
    same = ["weather_key", "valid_from", *(F.round(c, 9).alias(c) for c in ("temp_low_c", "temp_high_c", "wet_chance"))]
    assert before.count() > 500 and before.select(*same).exceptAll(after.select(*same)).isEmpty()


def test_without_observations_a_first_guess_is_made(spark, sf001):
    versions = tables.read_daily_versions(spark, sf001)
    found = forecast_confidence(versions.where("is_forecast and temp_mean_c is not null and precipitation_mm is not null"))
    wide = F.round(F.col("temp_high_c") - F.col("temp_low_c"), 6)
    assert [tuple(r) for r in found.select(wide, "wet_chance").distinct().collect()] == [(2 * FIRST_GUESS_C, 0.5)]
    assert forecast_confidence(spark.createDataFrame([], schemas.VERSIONS)).isEmpty()
