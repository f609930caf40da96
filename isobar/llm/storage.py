"""Tables kept in the cluster's shared folder between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Later steps then read the result instead of computing it again, and a lost executor costs
    only its own tasks.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
