"""Numbering rows in one total order without sending every row to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         limit: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering all rows in ``order`` (a total order).

    With a limit the top rows are taken first (a bounded top-k), then numbered. Without
    one, rows are range-partitioned on the order and checkpointed (so partition contents
    are fixed), each partition numbers its rows, and a running sum of partition sizes
    (one row per partition, a proven small broadcast) offsets them.
    """
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    spread = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    sizes = spread.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = spread.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_pid", "_off", "_local"))
