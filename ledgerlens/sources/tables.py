"""Access to the ledger tables stored as one Parquet folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables of the ledger data model, bronze to gold.
LEDGER_TABLES = (
    "companies",
    "raw_reports",
    "ledger_lines",
    "period_requests",
    "anomalies",
    "anomaly_contributors",
    "anomaly_highlights",
    "model_replies",
    "status_updates",
    "detection_replies",
)


def table_path(base_dir: str, name: str) -> str:
    """Path of one table in a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


class LedgerTables:
    """Lazy handles on the tables of one folder: ``LedgerTables(spark, d).ledger_lines``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        # JSON objects in payloads may repeat a key; the last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
