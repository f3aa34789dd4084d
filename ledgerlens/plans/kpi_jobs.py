"""Jobs over the KPI layer: tag, sum, totals, signals and detection.

Each job takes the Spark session and the folder holding the tables and returns a
DataFrame. Jobs that produce a stored table write it through a ``TableStore`` run
folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import merges, metrics, shifts, signals
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import LedgerTables


def _kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.monthly_kpis(LedgerTables(spark, base_dir).ledger_lines)


def tag_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ledger line once per catalogue metric it matches."""
    return metrics.tag_metrics(LedgerTables(spark, base_dir).ledger_lines)


def metric_transactions(spark: SparkSession, base_dir: str, metric: str = "advisory_expense") -> DataFrame:
    """Ledger lines behind one metric."""
    return metrics.metric_transactions(LedgerTables(spark, base_dir).ledger_lines, metric)


def monthly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute the KPI table from the ledger and write it."""
    store = TableStore.for_run(spark, "monthly_kpis")
    return store.write(_kpis(spark, base_dir), "monthly_kpis")


def total_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue total per company-month (net sales added to its parts, returns left out)."""
    return metrics.total_revenue(_kpis(spark, base_dir))


def total_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense total per company-month over the nine expense KPIs."""
    return metrics.total_expenses(_kpis(spark, base_dir))


def kpis_for_month(spark: SparkSession, base_dir: str, month: str = "2024-09-01") -> DataFrame:
    """Every company's KPIs for one month with the revenue flag."""
    return metrics.kpis_for_month(_kpis(spark, base_dir), month)


def latest_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's newest KPI month, the month a run reports on."""
    return metrics.latest_month(_kpis(spark, base_dir))


def available_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI months per company, numbered from the newest."""
    return metrics.available_months(_kpis(spark, base_dir))


def localized_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs with Turkish month and metric labels and compact lira text."""
    return metrics.localized_kpis(_kpis(spark, base_dir))


def kpis_with_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each KPI with the previous row of its series and the change over the signed base."""
    return signals.kpis_with_change(_kpis(spark, base_dir))


def mom_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change against the previous row of the series, over the absolute base."""
    return signals.mom_change(_kpis(spark, base_dir))


def yoy_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change against the row twelve rows back in the series."""
    return signals.yoy_change(_kpis(spark, base_dir))


def rolling_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deviation from the mean of up to three earlier rows."""
    return signals.rolling_deviation(_kpis(spark, base_dir))


def rolling_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-score against up to six earlier rows."""
    return signals.rolling_zscore(_kpis(spark, base_dir))


def yoy_misaligned_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI-months whose year-over-year comparison is not with the same month last year."""
    return signals.yoy_misaligned_months(_kpis(spark, base_dir))


def severity_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite severity of every KPI-month, flagged or not."""
    return signals.severity_score(_kpis(spark, base_dir))


def classify_anomalies(spark: SparkSession, base_dir: str, yoy_threshold: float = 50.0,
                       rolling_threshold: float = 40.0, z_threshold: float = 3.0) -> DataFrame:
    """Detection reasons under stricter, caller-chosen thresholds."""
    return signals.classify_anomalies(_kpis(spark, base_dir), yoy_threshold,
                                      rolling_threshold, z_threshold)


def detect_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detect anomalies over the whole ledger and merge them into the stored anomaly table.

    Returns the fresh detections; the merged anomaly table (stored triage status and
    creation time kept) is written next to them.
    """
    tables = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "detect_anomalies")
    detected = store.write(signals.detect_anomalies(_kpis(spark, base_dir)), "detections")
    store.write(merges.merged_anomaly_table(tables.anomalies, detected), "anomalies")
    return detected


def kpi_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasting changes of each KPI's level, with the anomaly flags that fall into the new level."""
    kpis = TableStore.for_run(spark, "kpi_level_shifts").write(metrics.monthly_kpis(LedgerTables(spark, base_dir).ledger_lines), "monthly_kpis")
    return shifts.level_shifts(kpis, signals.detect_anomalies(kpis))
