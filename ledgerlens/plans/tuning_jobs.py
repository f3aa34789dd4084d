"""Jobs that replay detection: other thresholds, earlier cut-offs, a ledger without double loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import metrics, tuning
from ledgerlens.plans.loading import append_lines, load_pending_reports
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import LedgerTables


def threshold_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many KPI-months each threshold setting flags, and how many confirmed or muted ones it keeps."""
    t = LedgerTables(spark, base_dir)
    return tuning.threshold_tuning(metrics.monthly_kpis(t.ledger_lines), t.anomalies)


def detection_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which flags later postings created or removed since each company's earlier months."""
    return tuning.detection_backtest(LedgerTables(spark, base_dir).ledger_lines)


def double_load_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ledger without lines loaded twice, and return the KPI-months that this changes."""
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "double_load_repair")
    repaired, removed = tuning.without_copies(t.ledger_lines, store)
    store.write(removed, "removed_copies")
    repaired = store.write(repaired, "ledger_lines")
    kpis = store.write(metrics.monthly_kpis(repaired), "monthly_kpis")
    return tuning.changed_kpis(metrics.monthly_kpis(t.ledger_lines), kpis)


def resent_line_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load pending reports, take lines that a later report sent again out of the ledger, and rebuild the KPIs.

    Writes the remaining ledger, the resent lines and the KPI table; returns the resent lines.
    """
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "resent_line_repair")
    _, lines = load_pending_reports(store, t.raw_reports, t.ledger_lines)
    # Copies and resent lines are alike in content, so only lines that are not the only one of their kind need a closer look.
    all_lines = tuning.marked(append_lines(store, t.ledger_lines, lines), tuning.LINE_CONTENT, store, "lines_by_likeness")
    single, _ = tuning.without_copies(all_lines.filter("_again"), store)
    remaining, resent = tuning.without_resent(single, store)
    remaining = all_lines.filter("NOT _again").drop("_again").unionByName(remaining)
    resent = store.write(resent, "resent_lines")
    store.write(metrics.monthly_kpis(store.write(remaining, "ledger_lines")), "monthly_kpis")
    return resent.select("source_report_id", "line_no", "company_id", "month", "amount", "first_report_id")


def catalogue_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI-months that would change if metric names were matched without case, accents and outer blanks."""
    return tuning.catalogue_trial(LedgerTables(spark, base_dir).ledger_lines, TableStore.for_run(spark, "catalogue_trial"))
