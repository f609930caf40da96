"""Current conditions per city, maintained as raw-table loads stream in.

Each micro-batch is reduced to the most recently loaded row per ``(city, date)`` (the same
ordering as staging: ``loaded_at``, then precipitation, then run id) and appended to an update
log. The view takes the latest row per key over the whole log, so a late load never loses to an
older one, a replayed micro-batch changes nothing, and the stream keeps no state of its own.
From those rows the view shows each city's newest observed day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import impute_mean
from ..operators.dedup import DEFAULT_ORDER
from ..sources import published
from .sources import read_stream

_PAYLOAD = ("temp_max_c", "temp_min_c", "temp_mean_c", "weather_code", "is_forecast")


def _latest_struct() -> F.Column:
    order = [F.col(c) for c in DEFAULT_ORDER]
    return F.max(F.struct(*order, *[F.col(c) for c in _PAYLOAD])).alias("_row")


def start_conditions_stream(spark: SparkSession, raw_path: str, state_dir: str, files_per_trigger: int = 1000):
    """Start the stream; returns the running query. Progress and updates live in ``state_dir``."""
    updates_dir = os.path.join(state_dir, "updates")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = published.unique_name(f"batch-{batch_id:012d}")
        latest = batch.groupBy("city", "date").agg(_latest_struct())
        latest.write.mode("errorifexists").parquet(os.path.join(updates_dir, attempt))

    stream = read_stream(spark, raw_path, schemas.RAW, files_per_trigger)
    return (
        stream.writeStream.option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(write_batch)
        .start()
    )


def conditions_view(updates: DataFrame) -> DataFrame:
    """Per city, its newest observed day (with the staged, imputed mean) from the update log."""
    latest = updates.groupBy("city", "date").agg(F.max("_row").alias("_row"))
    observed = latest.where(~F.col("_row.is_forecast"))
    newest = observed.groupBy("city").agg(F.max_by(F.struct("date", "_row"), F.col("date")).alias("_n"))
    return newest.select(
        "city",
        F.col("_n.date").alias("date"),
        impute_mean("_n._row.temp_mean_c", "_n._row.temp_max_c", "_n._row.temp_min_c").alias("temp_mean_c"),
        F.col("_n._row.precipitation_mm").alias("precipitation_mm"),
        F.col("_n._row.weather_code").alias("weather_code"),
        F.col("_n._row.loaded_at").alias("loaded_at"),
    )


def run_conditions_stream(spark: SparkSession, raw_path: str, state_dir: str) -> DataFrame:
    """Process everything available, stop, and return the current-conditions view."""
    query = start_conditions_stream(spark, raw_path, state_dir)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_conditions(spark, state_dir)


def read_conditions(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current-conditions view from every completed micro-batch output.

    A micro-batch replayed after a restart writes a second, identical attempt; taking the
    latest row per key makes repeats harmless.
    """
    attempts = published.complete_children(spark, os.path.join(state_dir, "updates"))
    schema = "city string, date date, _row struct<loaded_at: timestamp, precipitation_mm: double, " \
             "load_run_id: string, temp_max_c: double, temp_min_c: double, temp_mean_c: double, " \
             "weather_code: int, is_forecast: boolean>"
    updates = spark.read.parquet(*attempts) if attempts else spark.createDataFrame([], schema)
    return conditions_view(updates)
