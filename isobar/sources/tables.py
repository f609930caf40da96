"""Named table scans.

Tables are Parquet files or folders named ``<name>.parquet`` below a base folder. Reads
are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_daily_raw(spark: SparkSession, base_dir: str, name: str = "daily_raw") -> DataFrame:
    """The raw daily table, conformed to the 16-column raw schema."""
    df = read_table(spark, base_dir, name)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schemas.RAW.fields])


def read_daily_raw_or_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw daily table, or an empty one with the raw schema when none exists yet."""
    if not _exists(spark, table_path(base_dir, "daily_raw")):
        return spark.createDataFrame([], schemas.RAW)
    return read_daily_raw(spark, base_dir)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_condition_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "condition_codes")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schemas.CONDITION_CODES.fields])


def read_condition_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the weather-code dimension from a CSV seed with a header row and declared types."""
    return spark.read.schema(schemas.CONDITION_CODES).option("header", True).csv(path)


def read_api_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "api_responses")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schemas.API_RESPONSES.fields])


def read_locations(spark: SparkSession, base_dir: str, name: str = "locations") -> DataFrame:
    df = read_table(spark, base_dir, name)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schemas.LOCATIONS.fields])


def read_locations_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON list of ``{city, latitude, longitude, timezone?}`` objects.

    The schema is explicit; nothing is inferred. Coordinates that are not numbers read as
    null and are reported by location validation.
    """
    return spark.read.schema(schemas.LOCATIONS).option("multiLine", True).json(path)


def read_daily_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "daily_versions")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schemas.VERSIONS.fields])
