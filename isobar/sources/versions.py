"""A version history whose closed versions are only ever appended.

A capture changes open versions alone, and most of a long history is closed. So open and closed
versions lie apart: a capture reads the open ones, writes the new open ones and the versions that it
closed, and publishes a list of what belongs to the table. The initial history is never written
again; its open versions count until the first capture.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from . import published

_LIST = "current string, closed array<string>"


@dataclass(frozen=True)
class VersionTable:
    initial: DataFrame
    table_dir: str
    #: The part that holds all open versions (None: the initial history does), and the parts with closed ones.
    current: str | None = None
    closed: tuple[str, ...] = ()

    @classmethod
    def open(cls, initial: DataFrame, table_dir: str) -> VersionTable:
        """The newest published state; ``initial`` itself if there is none."""
        listed = published.read_current(initial.sparkSession, os.path.join(table_dir, "parts"))
        row = listed.first() if listed is not None else None
        return cls(initial, table_dir, row.current, tuple(row.closed)) if row else cls(initial, table_dir)

    def _read(self, state: str, *parts: str) -> DataFrame:
        paths = [os.path.join(self.table_dir, "data", part, f"state={state}") for part in parts]
        spark = self.initial.sparkSession
        return spark.read.schema(schemas.VERSIONS).parquet(*paths) if paths else spark.createDataFrame([], schemas.VERSIONS)

    def open_versions(self) -> DataFrame:
        if self.current is None:
            return self.initial.where("valid_to is null")
        return self._read("open", *filter(None, [self.current]))

    def rows(self) -> DataFrame:
        """The whole history."""
        if self.current is None:
            return self.initial
        closed = self.initial.where("valid_to is not null").unionByName(self._read("closed", *self.closed))
        return closed.unionByName(self.open_versions())

    def publish(self, captured: DataFrame) -> VersionTable:
        """Replace the open versions by what a capture made of them."""
        part = published.unique_name("p")
        path = os.path.join(self.table_dir, "data", part)
        state = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
        captured.withColumn("state", state).write.partitionBy("state").parquet(path)
        found = published.child_names(captured.sparkSession, path)
        closed = self.closed + ((part,) if "state=closed" in found else ())
        new = replace(self, current=part if "state=open" in found else "", closed=closed)
        listed = captured.sparkSession.createDataFrame([(new.current, list(closed))], _LIST)
        published.publish(listed.coalesce(1), os.path.join(self.table_dir, "parts"))
        return new
