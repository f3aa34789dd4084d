"""Views over stored anomalies: work backlogs, triage lists and highlight pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.metrics import as_month
from ledgerlens.operators.ordering import with_global_position


def anomalies_without_contributors(anomalies: DataFrame, contributors: DataFrame,
                                   limit: int | None = None) -> DataFrame:
    """Anomalies with no contributor row yet, newest first (created_at, then id)."""
    backlog = anomalies.join(contributors.select("anomaly_id"), "anomaly_id", "left_anti")
    order = [F.col("created_at").desc(), F.col("anomaly_id").asc()]
    return with_global_position(backlog.select("anomaly_id", "company_id", "month", "metric_name",
                                               "created_at"), order, limit=limit).drop("created_at")


def anomalies_without_highlights(anomalies: DataFrame, highlights: DataFrame,
                                 limit: int | None = None) -> DataFrame:
    """Anomalies with no highlight in any language, most severe first (NULL severity first)."""
    backlog = anomalies.join(highlights.select("anomaly_id"), "anomaly_id", "left_anti")
    order = [F.col("severity_score").desc_nulls_first(), F.col("anomaly_id").asc()]
    return with_global_position(backlog.select("anomaly_id", "company_id", "month", "metric_name",
                                               "severity_score"), order, limit=limit)


def highlight_texts(highlights: DataFrame) -> DataFrame:
    """``highlight_tr`` and ``highlight_en`` per anomaly (one pivot, one shuffle)."""
    return (highlights.filter(F.col("language").isin("tr", "en"))
            .groupBy("anomaly_id").pivot("language", ["tr", "en"]).agg(F.max("text"))
            .withColumnRenamed("tr", "highlight_tr").withColumnRenamed("en", "highlight_en"))


def anomalies_with_highlights(anomalies: DataFrame, highlights: DataFrame) -> DataFrame:
    """Every anomaly with its Turkish and English highlight texts (NULL when absent)."""
    return (anomalies.select("anomaly_id", "company_id", "month", "metric_name", "status")
            .join(highlight_texts(highlights), "anomaly_id", "left"))


def anomalies_for_month(anomalies: DataFrame, month="2024-06-01") -> DataFrame:
    """One month's anomalies per company, most severe first, muted ones included."""
    w = Window.partitionBy("company_id").orderBy(F.col("severity_score").desc_nulls_first(),
                                                 F.col("metric_name").asc(), F.col("anomaly_id").asc())
    return (anomalies.filter(F.col("month") == F.lit(as_month(month)))
            .select("company_id", "anomaly_id", "metric_name", "severity_score", "status",
                    F.row_number().over(w).cast("int").alias("position")))


def anomalies_for_company(anomalies: DataFrame, status: str | None = None, limit: int = 100) -> DataFrame:
    """Each company's latest anomalies (newest month, then most severe), up to ``limit``."""
    a = anomalies if status is None else anomalies.filter(F.col("status") == F.lit(status))
    w = Window.partitionBy("company_id").orderBy(F.col("month").desc(),
                                                 F.col("severity_score").desc_nulls_first(),
                                                 F.col("anomaly_id").asc())
    return (a.select("company_id", "anomaly_id", "month", "metric_name", "severity_score", "status",
                     F.row_number().over(w).cast("int").alias("position"))
            .filter(F.col("position") <= limit))


# Reference SQL (DuckDB) for the stored-anomaly views.
ANOMALIES_WITHOUT_CONTRIBUTORS_SQL = """
SELECT anomaly_id, company_id, month, metric_name,
  CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC, anomaly_id) AS INTEGER) AS position
FROM anomalies a WHERE NOT EXISTS (SELECT 1 FROM anomaly_contributors c WHERE c.anomaly_id = a.anomaly_id)
"""

ANOMALIES_WITHOUT_HIGHLIGHTS_SQL = """
SELECT anomaly_id, company_id, month, metric_name, severity_score,
  CAST(ROW_NUMBER() OVER (ORDER BY severity_score DESC NULLS FIRST, anomaly_id) AS INTEGER) AS position
FROM anomalies a WHERE NOT EXISTS (SELECT 1 FROM anomaly_highlights h WHERE h.anomaly_id = a.anomaly_id)
"""

ANOMALIES_WITH_HIGHLIGHTS_SQL = """
SELECT a.anomaly_id, a.company_id, a.month, a.metric_name, a.status,
  (SELECT MAX(text) FROM anomaly_highlights h WHERE h.anomaly_id = a.anomaly_id AND h.language = 'tr') AS highlight_tr,
  (SELECT MAX(text) FROM anomaly_highlights h WHERE h.anomaly_id = a.anomaly_id AND h.language = 'en') AS highlight_en
FROM anomalies a
"""

ANOMALIES_FOR_MONTH_SQL = """
SELECT company_id, anomaly_id, metric_name, severity_score, status,
  CAST(ROW_NUMBER() OVER (PARTITION BY company_id ORDER BY severity_score DESC NULLS FIRST, metric_name, anomaly_id) AS INTEGER) AS position
FROM anomalies WHERE month = DATE '2024-06-01'
"""

ANOMALIES_FOR_COMPANY_SQL = """
SELECT * FROM (
  SELECT company_id, anomaly_id, month, metric_name, severity_score, status,
    CAST(ROW_NUMBER() OVER (PARTITION BY company_id ORDER BY month DESC, severity_score DESC NULLS FIRST, anomaly_id) AS INTEGER) AS position
  FROM anomalies) x WHERE position <= 100
"""
