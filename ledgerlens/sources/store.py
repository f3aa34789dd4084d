"""Table store: every job writes what it produces as Parquet under a shared folder.

Parquet folders cannot be updated in place, so a job never overwrites a path it is
reading: each run writes to a fresh run folder and returns the tables read back from
there. Reading back also cuts the lineage, so a lost executor recomputes from the
written files, not from the raw inputs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


#: Session setting naming the folder under which jobs write their run folders.
STORE_ROOT_CONF = "spark.ledgerlens.storeRoot"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


class TableStore:
    """Writes tables under ``root/<table>``; one store object is one run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "TableStore":
        """A fresh run folder for ``job``.

        The root is the session setting ``spark.ledgerlens.storeRoot`` when given (a shared
        folder such as an object-store prefix), else the cluster's checkpoint folder.
        """
        root = spark.conf.get(STORE_ROOT_CONF, None) or f"{shared_folder(spark)}/ledgerlens"
        return cls(spark, f"{root.rstrip('/')}/{job}/run-{uuid.uuid4().hex}")

    def path(self, table: str) -> str:
        """Folder of ``table`` in this run."""
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
              cluster_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new table and return it read back from the files.

        With ``partition_by`` the rows are first range-partitioned on the partition columns
        and then ``cluster_by``: each task writes a contiguous run of partition values (few
        files), and task sizes stay balanced even when one value is large. With only
        ``cluster_by`` each task sorts its rows on those columns, so row-group statistics
        let filters on them skip most of every file without a shuffle.
        """
        if partition_by:
            df = df.repartitionByRange(*partition_by, *(cluster_by or []))
        elif cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return self.spark.read.parquet(self.path(table))

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Append ``df`` to a table of this run and return the whole table."""
        df.write.mode("append").parquet(self.path(table))
        return self.spark.read.parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        """A table of this run."""
        return self.spark.read.parquet(self.path(table))

    def find(self, table: str) -> DataFrame | None:
        """A table of this run if it was written; None if it is absent or was cut off before its first file."""
        try:
            return self.read(table)
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None
