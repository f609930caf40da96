"""A table of dated rows in which each month is replaced on its own.

A load changes few months of a long record. So the table consists of an initial table, which is
never written again, and of parts that hold the newest rows of some months. A published list names
each replaced month's part; readers take those months from their parts and all others from the
initial table. Publishing a new list makes a change visible at once and as a whole.

The list has one entry for each month and is read by the driver, like any table's list of files.
"""

from __future__ import annotations

import os
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import published

_LIST = "parts map<string,string>, repeated map<string,bigint>, through string"


def month_of(date: str = "date") -> Column:
    """The month as ``yyyy-MM``. Rows with equal dates share it."""
    return F.substring(F.col(date).cast("string"), 1, 7)


def dated_within(months: Collection[str]) -> Column:
    """Whether ``date`` lies in one of the months; neighbouring ones form one range, which reaches the scan."""
    runs: list[list[int]] = []
    for number in sorted(12 * int(m[:4]) + int(m[5:]) - 1 for m in months):
        if runs and runs[-1][1] == number:
            runs[-1][1] = number + 1
        else:
            runs.append([number, number + 1])

    def first_day(number: int) -> Column:
        return F.lit(f"{number // 12:04d}-{number % 12 + 1:02d}-01").cast("date")

    inside = [(F.col("date") >= first_day(a)) & (F.col("date") < first_day(b)) for a, b in runs]
    return reduce(Column.__or__, inside, F.lit(False))


@dataclass(frozen=True)
class MonthTable:
    """One state of the table. ``parts`` names each replaced month's part, or an empty one without rows."""

    initial: DataFrame
    table_dir: str
    parts: dict[str, str]
    #: How many keys occur more than once in a month, where there are any; None if that was never counted.
    repeated: dict[str, int] | None
    #: The last batch of a log whose rows the table contains.
    through: str | None = None

    @classmethod
    def open(cls, initial: DataFrame, table_dir: str) -> MonthTable:
        """The newest published state; ``initial`` itself if there is none."""
        listed = published.read_current(initial.sparkSession, os.path.join(table_dir, "months"))
        row = listed.first() if listed is not None else None
        return cls(initial, table_dir, dict(row.parts) if row else {}, row.repeated if row else None, row.through if row else None)

    def rows(self, months: Collection[str] | None = None) -> DataFrame:
        """All rows, or only those of some months."""
        moved = dated_within(self.parts)
        rows = self.initial if not self.parts else self.initial.where(F.col("date").isNull() | ~moved)
        if months is not None:
            rows = rows.where(dated_within(months))
        wanted = [m for m, part in self.parts.items() if part and (months is None or m in months)]
        if not wanted:
            return rows
        paths = [os.path.join(self.table_dir, "data", self.parts[m], f"month={m}") for m in sorted(wanted)]
        return rows.unionByName(rows.sparkSession.read.schema(rows.schema).parquet(*paths))

    def stage(self, rows: DataFrame, months: Collection[str]) -> MonthTable:
        """Write ``rows`` as the whole new content of ``months``. Readers don't see it before ``publish``."""
        part = published.unique_name("p")
        path = os.path.join(self.table_dir, "data", part)
        dated = rows.withColumn("month", month_of()).hint("rebalance", "month")
        dated.sortWithinPartitions("month", *rows.columns[:1], "date").write.partitionBy("month").parquet(path)
        written = {name.partition("=")[2] for name in published.child_names(rows.sparkSession, path)}
        return replace(self, parts=self.parts | {m: part if m in written else "" for m in months})

    def counted(self, repeated: dict[str, int]) -> MonthTable:
        return replace(self, repeated=repeated)

    def publish(self) -> MonthTable:
        state = self.initial.sparkSession.createDataFrame([(self.parts, self.repeated, self.through)], _LIST)
        published.publish(state.coalesce(1), os.path.join(self.table_dir, "months"))
        return self
