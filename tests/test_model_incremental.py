"""Next-day model accuracy on held-out days, and the incremental metrics refresh."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from isobar.operators.temperature_model import persistence_baseline
from isobar.plans import incremental, modelling
from isobar.plans.models import metrics_from_raw, staging_from_raw
from isobar.sources import tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_model_beats_persistence(spark, request, folder):
    base = request.getfixturevalue(folder)
    pred = modelling.build_next_day_temperature_model(spark, base)
    truth = persistence_baseline(staging_from_raw(tables.read_daily_raw(spark, base)))
    joined = truth.join(pred, on=["city", "date"], how="full").collect()
    assert joined, "no held-out rows"
    assert all(r.predicted_temp_mean_c is not None and r.observed is not None for r in joined)
    model = math.sqrt(sum((r.predicted_temp_mean_c - r.observed) ** 2 for r in joined) / len(joined))
    naive = math.sqrt(sum((r.persistence - r.observed) ** 2 for r in joined) / len(joined))
    assert model <= 0.97 * naive, (model, naive)


def test_predictions_ignore_later_rows(spark, sf001):
    raw = tables.read_daily_raw(spark, sf001)
    before = {(r.city, r.date): r.predicted_temp_mean_c
              for r in modelling.predict_next_day(staging_from_raw(raw)).collect()}
    last_day = raw.groupBy("city").agg(F.max("date").alias("_last"))
    # Scramble every city's newest day; no prediction for an earlier day may move.
    altered = raw.join(last_day, "city").withColumn(
        "temp_mean_c",
        F.when(F.col("date") == F.col("_last"), F.lit(99.0)).otherwise(F.col("temp_mean_c")),
    ).drop("_last")
    after = {(r.city, r.date): r.predicted_temp_mean_c
             for r in modelling.predict_next_day(staging_from_raw(altered)).collect()}
    last = {r.city: r._last for r in last_day.collect()}
    earlier = [k for k in before if k[1] < last[k[0]]]
    assert earlier
    assert all(math.isclose(before[k], after[k], abs_tol=1e-9) for k in earlier)


def test_refresh_writes_only_touched_cities(spark, sf001, tmp_path):
    raw = tables.read_daily_raw(spark, sf001)
    codes = tables.read_condition_codes(spark, sf001)
    table = str(tmp_path / "metrics")
    incremental.write_metrics_table(raw, codes, table)
    before = {r.city: r.part for r in incremental.city_parts(spark, table).collect()}
    changed, gone = sorted(before)[:2]
    warmer = raw.where(F.col("city") != gone).withColumn(
        "temp_max_c", F.when(F.col("city") == changed, F.col("temp_max_c") + 1).otherwise(F.col("temp_max_c")))
    touched = spark.createDataFrame([(changed,), (gone,), (changed,)], "city string")
    incremental.refresh_cities(spark, table, warmer, codes, touched)
    after = {r.city: r.part for r in incremental.city_parts(spark, table).collect()}
    assert {c for c in after if after[c] != before[c]} == {changed, gone}
    written = spark.read.parquet(str(tmp_path / "metrics" / "data" / f"part={after[changed]}"))
    assert {r.city for r in written.select("city").distinct().collect()} == {changed}
    found = sorted(map(repr, incremental.read_metrics_table(spark, table).collect()))
    assert found == sorted(map(repr, metrics_from_raw(warmer, codes).collect()))


def test_refresh_of_an_empty_table(spark, sf001, tmp_path):
    raw = tables.read_daily_raw(spark, sf001)
    codes = tables.read_condition_codes(spark, sf001)
    table = str(tmp_path / "metrics")
    incremental.write_metrics_table(raw.limit(0), codes, table)
    assert incremental.read_metrics_table(spark, table).count() == 0
    city = raw.select("city").limit(1)
    incremental.refresh_cities(spark, table, raw, codes, city)
    assert incremental.read_metrics_table(spark, table).select("city").distinct().count() == 1
