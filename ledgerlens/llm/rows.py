"""Rows with a number of their own, for tables whose ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.store import TableStore


def numbered(docs: DataFrame, store: TableStore) -> DataFrame:
    """``row, doc``: a unique number and the whole row. Written once, so that the numbers stay as they are."""
    return store.write(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
