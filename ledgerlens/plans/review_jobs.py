"""Read-only review jobs: data quality, month views and portfolio insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import insights, metrics, quality, signals, views
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import LedgerTables


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each not-null, uniqueness and reference rule."""
    t = LedgerTables(spark, base_dir)
    return quality.constraint_violations(t.companies, t.raw_reports, t.ledger_lines, t.anomalies,
                                         t.anomaly_contributors, t.anomaly_highlights)


def unknown_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company ids used in a table but not registered, with row counts."""
    t = LedgerTables(spark, base_dir)
    return quality.unknown_companies(t.companies, {
        "raw_reports": t.raw_reports, "ledger_lines": t.ledger_lines, "period_requests": t.period_requests,
        "anomalies": t.anomalies, "model_replies": t.model_replies})


def duplicate_line_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows stored more than once, with their number of copies."""
    return quality.duplicate_line_audit(LedgerTables(spark, base_dir).ledger_lines, TableStore.for_run(spark, "duplicate_line_audit"))


def label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counterparty labels spelled several ways within one company-month."""
    return quality.label_variants(LedgerTables(spark, base_dir).ledger_lines)


def stale_anomaly_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored anomalies whose current value no longer equals today's KPI."""
    t = LedgerTables(spark, base_dir)
    return quality.stale_anomaly_measures(t.anomalies, metrics.monthly_kpis(t.ledger_lines))


def kpi_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI-months a load changes, old and new value and late-posted lines."""
    t = LedgerTables(spark, base_dir)
    return quality.kpi_restatements(t.raw_reports, t.ledger_lines)


def transaction_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last ledger date of each registered company."""
    t = LedgerTables(spark, base_dir)
    return quality.transaction_date_range(t.companies, t.ledger_lines)


def metrics_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every metric present in a KPI month or the calendar month before, with display change."""
    t = LedgerTables(spark, base_dir)
    return views.metrics_overview(metrics.monthly_kpis(t.ledger_lines), t.anomalies)


def month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline counts per company-month view."""
    t = LedgerTables(spark, base_dir)
    return views.month_summary(metrics.monthly_kpis(t.ledger_lines), t.anomalies)


def month_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI, anomaly and contributor counts per company-month and whether it is computed."""
    t = LedgerTables(spark, base_dir)
    return views.month_completeness(metrics.monthly_kpis(t.ledger_lines), t.anomalies, t.anomaly_contributors)


def company_anomaly_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company: anomalies by triage status, worst severity, affected months."""
    return insights.company_anomaly_scorecard(LedgerTables(spark, base_dir).anomalies)


def metric_flag_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per metric: KPI-months, flagged ones by reason and the flag rate."""
    kpis = metrics.monthly_kpis(LedgerTables(spark, base_dir).ledger_lines)
    return insights.metric_flag_rates(kpis, signals.detect_anomalies(kpis))


def peer_kpi_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of KPI values per metric, month and business model."""
    t = LedgerTables(spark, base_dir)
    return insights.peer_kpi_percentiles(metrics.monthly_kpis(t.ledger_lines), t.companies)


def approx_distinct_counterparties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and an estimate of distinct counterparty labels per company-month."""
    return insights.approx_distinct_counterparties(LedgerTables(spark, base_dir).ledger_lines)


def mute_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each open anomaly will be muted, learned from past triage."""
    t = LedgerTables(spark, base_dir)
    return insights.mute_likelihood(t.anomalies, t.status_updates)


def company_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered name and business model of every company that data was requested for."""
    t = LedgerTables(spark, base_dir)
    return views.company_lookup(t.companies, t.period_requests)
