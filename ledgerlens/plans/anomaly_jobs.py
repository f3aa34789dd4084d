"""Jobs over stored anomalies: root causes, backlogs and triage lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import backlog, contributors, counterparties, fact_check, merges
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import LedgerTables


def anomaly_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines behind each stored anomaly (its company, month and metric)."""
    t = LedgerTables(spark, base_dir)
    return contributors.anomaly_transactions(t.anomalies, t.ledger_lines)


def contributor_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net amount and line count per counterparty label among each anomaly's lines."""
    t = LedgerTables(spark, base_dir)
    return contributors.contributor_totals(t.anomalies, t.ledger_lines)


def change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much every counterparty moved each anomaly's metric against the month before."""
    t = LedgerTables(spark, base_dir)
    return contributors.change_drivers(t.anomalies, t.ledger_lines)


def top_contributors(spark: SparkSession, base_dir: str, top_n: int = 10, coverage: float = 0.8) -> DataFrame:
    """Top contributors of every stored anomaly; the contributor table is replaced with them."""
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "top_contributors")
    fresh = store.write(contributors.top_contributors(t.anomalies, t.ledger_lines, top_n, coverage), "fresh")
    store.write(merges.contributor_table(t.anomaly_contributors, fresh), "anomaly_contributors")
    return fresh


def contributors_for_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored contributors numbered in display order, largest absolute amount first."""
    return contributors.contributors_for_anomaly(LedgerTables(spark, base_dir).anomaly_contributors)


def evidence_transactions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k largest ledger lines by absolute amount behind each anomaly."""
    t = LedgerTables(spark, base_dir)
    return contributors.evidence_transactions(t.anomalies, t.ledger_lines, k)


def anomalies_without_contributors(spark: SparkSession, base_dir: str, limit: int | None = None) -> DataFrame:
    """Anomalies still lacking contributors, newest first."""
    t = LedgerTables(spark, base_dir)
    return backlog.anomalies_without_contributors(t.anomalies, t.anomaly_contributors, limit)


def anomalies_without_highlights(spark: SparkSession, base_dir: str, limit: int | None = None) -> DataFrame:
    """Anomalies with no highlight text in any language, most severe first."""
    t = LedgerTables(spark, base_dir)
    return backlog.anomalies_without_highlights(t.anomalies, t.anomaly_highlights, limit)


def anomalies_with_highlights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every anomaly with its Turkish and English highlight side by side."""
    t = LedgerTables(spark, base_dir)
    return backlog.anomalies_with_highlights(t.anomalies, t.anomaly_highlights)


def anomalies_for_month(spark: SparkSession, base_dir: str, month: str = "2024-06-01") -> DataFrame:
    """One month's anomalies per company, most severe first, muted ones included."""
    return backlog.anomalies_for_month(LedgerTables(spark, base_dir).anomalies, month)


def anomalies_for_company(spark: SparkSession, base_dir: str, status: str | None = None,
                          limit: int = 100) -> DataFrame:
    """Each company's latest anomalies, newest month then most severe, up to a limit."""
    return backlog.anomalies_for_company(LedgerTables(spark, base_dir).anomalies, status, limit)


def change_root_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most specific combinations of account, customer and description that alone explain each anomaly's change."""
    t = LedgerTables(spark, base_dir)
    return contributors.change_root_causes(t.anomalies, t.ledger_lines, TableStore.for_run(spark, "change_root_causes"))


def counterparty_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every label of every company with the one name of its counterparty; written as a table."""
    store = TableStore.for_run(spark, "counterparty_register")
    return store.write(counterparties.counterparty_register(LedgerTables(spark, base_dir).ledger_lines, store), "counterparties")


def highlight_fact_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each stored explanation has the direction right and names counterparties that were behind the anomaly."""
    t = LedgerTables(spark, base_dir)
    return fact_check.highlight_fact_check(t.anomaly_highlights, t.anomalies, t.ledger_lines, TableStore.for_run(spark, "highlight_fact_check"))
