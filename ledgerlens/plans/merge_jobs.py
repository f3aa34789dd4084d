"""Jobs that merge fresh results into the stored gold tables and write the new tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import contributors, ingest, merges, metrics, signals
from ledgerlens.plans.ingest_jobs import drop_replaced_lines
from ledgerlens.plans.loading import append_lines, load_pending_reports
from ledgerlens.sources.months import MonthlyTable, months_of
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import LedgerTables


def refresh_ledger(t: LedgerTables, store: TableStore) -> tuple[DataFrame, list[dt.date]]:
    """The ledger after a run, and the months in which it changed.

    Forced refreshes drop replaced reports and their lines, then pending reports append theirs.
    """
    ledger = MonthlyTable(store, "ledger_lines", t.ledger_lines.select(*ingest.LEDGER_COLUMNS))
    dropped = drop_replaced_lines(ledger, t.period_requests, t.raw_reports)
    _, lines = load_pending_reports(store, ingest.refreshed_reports(t.period_requests, t.raw_reports), ledger.read())
    grown = append_lines(store, ledger.read(), lines)
    return grown, sorted({*dropped, *months_of(store.read("ledger_lines_added"))})


def upsert_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge KPIs of the refreshed ledger into the KPIs of the stored ledger.

    KPIs are sums per month, so only months in which the ledger changed are summed anew and written again.
    """
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "upsert_kpis")
    stored = store.write(metrics.monthly_kpis(t.ledger_lines), "monthly_kpis")
    ledger, months = refresh_ledger(t, store)
    changed = F.col("month").isin(months)
    merged = store.write(merges.upsert_kpis(stored.filter(changed), metrics.monthly_kpis(ledger.filter(changed))), "merged")
    MonthlyTable(store, "monthly_kpis", stored).replace(months, merged)
    return stored.filter(~changed).withColumn("from_incoming", F.lit(True)).select(*merged.columns).unionByName(merged)


def upsert_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge fresh detections into the stored anomalies, keeping triage status."""
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "upsert_anomalies")
    detected = store.write(signals.detect_anomalies(metrics.monthly_kpis(t.ledger_lines)), "detections")
    replace_changed_months(MonthlyTable(store, "anomalies", t.anomalies), merges.merged_anomaly_table(t.anomalies, detected))
    return merges.upsert_anomalies(t.anomalies, detected)


def replace_changed_months(table: MonthlyTable, merged: DataFrame) -> DataFrame:
    """Make ``merged`` the content of ``table``, writing only months in which a row differs; returns the new table."""
    merged = table.store.write(merged, f"{table.name}_merged")
    columns = table.base.columns
    row = F.xxhash64(*columns)  # the sum tells which months differ without sending rows
    now, new = (rows.groupBy("month").agg(F.sum(row.cast("decimal(38,0)")).alias("hash"), F.count("*").alias("n"))
                for rows in (table.read(), merged.select(*columns)))
    months = months_of(now.join(new, ["month", "hash", "n"], "left_anti").select("month").unionByName(
        new.join(now, ["month", "hash", "n"], "left_anti").select("month")))
    return table.replace(months, merged.filter(F.col("month").isin(months)))


def replace_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Swap each anomaly's contributor set for a fresh one; write the contributor table."""
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "replace_contributors")
    fresh = store.write(contributors.top_contributors(t.anomalies, t.ledger_lines), "fresh")
    store.write(merges.contributor_table(t.anomaly_contributors, fresh), "anomaly_contributors")
    return merges.replace_contributors(t.anomaly_contributors, fresh)


def upsert_highlights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the latest parsed reply per anomaly; failed calls go to a failures table."""
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "upsert_highlights")
    merged = store.write(merges.upsert_highlights(t.anomaly_highlights, t.anomalies, t.model_replies),
                         "merged")
    created = t.anomaly_highlights.select("anomaly_id", "language", "highlight_id", "created_at")
    table = (merged.join(created, ["anomaly_id", "language"], "left")
             .select(F.coalesce("highlight_id", merges.stable_id(F.col("anomaly_id"), F.col("language")))
                     .alias("highlight_id"), "anomaly_id", "language", "text",
                     F.coalesce("created_at", F.current_timestamp()).alias("created_at")))
    store.write(table, "anomaly_highlights")
    latest = merges.latest_highlight_replies(t.model_replies).join(t.anomalies.select("anomaly_id"),
                                                                   "anomaly_id", "left_semi")
    store.write(latest.filter(F.col("reply").isNull()).select("anomaly_id", "reply_id", "error"), "failures")
    return merged


def set_anomaly_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply triage updates; write the anomaly table and the updates naming no anomaly."""
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "set_anomaly_status")
    result = store.write(merges.set_anomaly_status(t.anomalies, t.status_updates), "result")
    table = t.anomalies.drop("status").join(result.select("anomaly_id", "status"), "anomaly_id") \
        .select(*t.anomalies.columns)
    store.write(table, "anomalies")
    store.write(merges.status_update_misses(t.anomalies, t.status_updates), "misses")
    return result


def prune_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """List orphan contributor and highlight rows and write both tables without them."""
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "prune_orphans")
    removed = store.write(merges.prune_orphans(t.anomalies, t.anomaly_contributors, t.anomaly_highlights),
                          "removed")
    store.write(merges.without_orphans(t.anomalies, t.anomaly_contributors), "anomaly_contributors")
    store.write(merges.without_orphans(t.anomalies, t.anomaly_highlights), "anomaly_highlights")
    return removed


def anomaly_cleanup_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring stored anomalies in line with today's ledger, and say what became of each.

    Writes the anomaly table without retired rows (only the months that lose one), the fresh causes of flagged anomalies,
    and the highlight table without texts about causes that no longer hold, so that they are asked for again.
    """
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "anomaly_cleanup_run")
    detected = store.write(signals.detect_anomalies(metrics.monthly_kpis(t.ledger_lines)), "detections")
    causes = store.write(contributors.top_contributors(t.anomalies, t.ledger_lines), "causes")
    outcomes = store.write(merges.anomaly_outcomes(t.anomalies, t.anomaly_contributors, t.anomaly_highlights, detected, causes), "outcomes")

    retired, flagged = (outcomes.filter(F.col("outcome") == o).select("anomaly_id") for o in ("retired", "flagged"))
    months = months_of(t.anomalies.join(retired, "anomaly_id", "left_semi"))
    kept = t.anomalies.filter(F.col("month").isin(months)).join(retired, "anomaly_id", "left_anti")
    MonthlyTable(store, "anomalies", t.anomalies).replace(months, kept)
    gone = retired.unionByName(flagged)
    store.write(merges.contributor_table(t.anomaly_contributors.join(gone, "anomaly_id", "left_anti"), causes.join(flagged, "anomaly_id", "left_semi")),
                "anomaly_contributors")
    store.write(t.anomaly_highlights.join(outcomes.filter("texts_dropped > 0"), "anomaly_id", "left_anti"), "anomaly_highlights")
    return outcomes
