"""Changing a stored table month by month, so that a change costs the months it touches and not the table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.store import TableStore


def months_of(rows: DataFrame) -> list[dt.date]:
    """The distinct months of ``rows``, in order: one value per calendar month, however many rows there are."""
    return sorted(r.month for r in rows.select("month").distinct().collect())


class MonthlyTable:
    """A stored table (``base``) and the months of it that were replaced since.

    Replaced months are written to ``store`` as folders of their own and take the place of the base rows when the
    table is read; files of other months are neither read nor written. Nothing is deleted, and a month counts as
    replaced only after its rows are complete, so a change that was cut off leaves the table as it was. One writer
    at a time.
    """

    def __init__(self, store: TableStore, name: str, base: DataFrame):
        self.store, self.name, self.base = store, name, base

    def replace(self, months: list[dt.date], rows: DataFrame) -> DataFrame:
        """Let ``rows`` stand for everything the table held in ``months``, and return the new table.

        ``rows`` may come from ``read()``. A month without rows becomes empty.
        """
        if not months:
            return self.read()
        part = f"{self.name}_months/{uuid.uuid4().hex}"
        self.store.write(rows.select(*self.base.columns), part)
        spark, done = self.store.spark, self.store.find(f"{self.name}_replaced")
        number = 0 if done is None else done.agg(F.max("number")).first()[0] + 1
        self.store.append(spark.createDataFrame([(m, part, number) for m in months], "month date, part string, number int").coalesce(1),
                          f"{self.name}_replaced")
        return self.read()

    def read(self) -> DataFrame:
        """The table as it is now. Filters on the month reach every part of it."""
        replaced = self.store.find(f"{self.name}_replaced")
        if replaced is None:
            return self.base
        latest = replaced.groupBy("month").agg(F.max_by("part", "number").alias("part")).collect()  # one row per calendar month
        table = self.base.filter(~F.col("month").isin([r.month for r in latest]))
        for part in sorted({r.part for r in latest}):
            table = table.unionByName(self.store.read(part).filter(F.col("month").isin([r.month for r in latest if r.part == part])))
        return table
