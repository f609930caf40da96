"""Streaming reads of Parquet tables.

A table is either a folder of Parquet files, where new loads arrive as new files, or a
single ``<name>.parquet`` file; a single file is read through its folder with a file-name
filter. ``maxFilesPerTrigger`` bounds each micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sources import published


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if published.is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
