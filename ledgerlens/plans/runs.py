"""End-to-end runs: each composes the operators and writes every layer it changes.

A run reads the current tables, writes the new versions of the tables it changes to a
fresh run folder, and returns its result read back from there. Running it again on
its own output adds nothing: loaded reports are skipped by id, merges are keyed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import backlog, contributors, ingest, merges, metrics, narrative, signals
from ledgerlens.plans.loading import append_lines, load_pending_reports
from ledgerlens.plans.model_texts import ask_for_texts
from ledgerlens.sources import fetch as fetching
from ledgerlens.sources.inference import run_model
from ledgerlens.sources.report_files import read_report_files
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import LedgerTables
from ledgerlens.sources.text_files import write_text_files

KPI_KEY = ["company_id", "month", "metric_name"]


def contributor_backlog_run(spark: SparkSession, base_dir: str, top_n: int = 10,
                            coverage: float = 0.8) -> DataFrame:
    """Attribute every anomaly without contributors and append the rows to the contributor table.

    An anomaly whose labels net to zero gets no rows and stays in the backlog.
    """
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "contributor_backlog_run")
    todo = t.anomalies.join(t.anomaly_contributors.select("anomaly_id"), "anomaly_id", "left_anti")
    fresh = store.write(contributors.top_contributors(todo, t.ledger_lines, top_n, coverage), "fresh")
    store.write(merges.contributor_table(t.anomaly_contributors, fresh), "anomaly_contributors")
    return fresh.select("anomaly_id", "label", "amount", "share_of_total")


def with_new_highlights(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The highlight table with new texts (``anomaly_id, language, text``) appended, all columns kept."""
    return stored.unionByName(new.select(
        merges.stable_id(F.col("anomaly_id"), F.col("language")).alias("highlight_id"), "anomaly_id", "language", "text",
        F.current_timestamp().alias("created_at")))


def highlight_generation_run(spark: SparkSession, base_dir: str, model: Callable[[str], str] | None = None,
                             concurrency: int = 8) -> DataFrame:
    """Fill the highlight backlog from the model's latest reply per anomaly.

    With a ``model``, prompts for the backlog are sent first and the replies stored once;
    without one, the stored ``model_replies`` are used. Failed calls and empty texts store
    nothing, so those anomalies stay in the backlog; they are written to ``failures``.
    """
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "highlight_generation_run")
    todo = t.anomalies.join(t.anomaly_highlights.select("anomaly_id"), "anomaly_id", "left_anti")
    replies = t.model_replies
    if model is not None:
        ev = contributors.evidence_transactions(todo, t.ledger_lines, k=5)
        prompts = narrative.highlight_prompts(narrative.anomaly_payloads(t.companies, todo, t.anomaly_contributors, ev))
        called = store.write(run_model(prompts, model, ["anomaly_id"], concurrency), "model_calls")
        replies = called.select(merges.stable_id(F.col("anomaly_id"), F.col("replied_at")).alias("reply_id"),
                                F.lit("highlight").alias("kind"), "anomaly_id", "reply", "error", "replied_at")
    latest = merges.latest_highlight_replies(replies).join(todo.select("anomaly_id"), "anomaly_id", "left_semi")
    new = merges.parsed_texts(latest)
    result = store.write(with_new_highlights(t.anomaly_highlights, new), "anomaly_highlights")
    failures = (latest.join(new.select("anomaly_id").distinct(), "anomaly_id", "left_anti")
                .select("anomaly_id", "reply_id",
                        F.coalesce("error", F.lit("empty or unusable reply")).alias("error")))
    store.write(failures, "failures")
    return result.select("anomaly_id", "language", "text")


def refresh_detection(store: TableStore, ledger: DataFrame, stored_anomalies: DataFrame) -> DataFrame:
    """KPIs and detection over ``ledger``; writes KPIs and the merged anomaly table.

    Returns the fresh detections.
    """
    kpis = store.write(metrics.monthly_kpis(ledger), "monthly_kpis")
    detected = store.write(signals.detect_anomalies(kpis), "detections")
    store.write(merges.merged_anomaly_table(stored_anomalies, detected), "anomalies")
    return detected


def detection_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append new lines once, recompute all KPIs, rerun detection and merge, keeping triage."""
    t = LedgerTables(spark, base_dir)
    store = TableStore.for_run(spark, "detection_refresh_run")
    outcomes, lines = load_pending_reports(store, t.raw_reports, t.ledger_lines)
    ledger = append_lines(store, t.ledger_lines, lines)
    store.write(ingest.reports_with_new_status(t.raw_reports, outcomes), "raw_reports")
    detected = refresh_detection(store, ledger, t.anomalies)
    return merges.upsert_anomalies(t.anomalies, detected).select(
        *KPI_KEY, "prev_value", "curr_value", "pct_change", "severity_score", "status", "reason")


def file_load(spark: SparkSession, folder: str, manifest: DataFrame, companies: DataFrame,
              ledger: DataFrame, stored_anomalies: DataFrame, stored_contributors: DataFrame,
              store: TableStore, top_n: int = 10, coverage: float = 0.8,
              stored_reports: DataFrame | None = None) -> DataFrame:
    """Load report files into bronze and silver, recompute KPIs, detect and attribute.

    ``manifest`` has path, report_id, company_id, period_start, period_end and optionally
    ingested_at (else the file's modification time orders arrivals). A file whose
    company-period is in ``stored_reports`` (the bronze table so far) is not loaded again.
    Returns one row per (flagged KPI-month, kept label).
    """
    files = read_report_files(spark, folder, manifest, with_file_time=True)
    if "ingested_at" in manifest.columns:
        files = files.join(manifest.select("report_id", F.col("ingested_at").alias("_given")), "report_id", "left")
    else:
        files = files.withColumn("_given", F.lit(None).cast("timestamp"))
    incoming = (files.withColumn("ingested_at", F.coalesce("_given", "file_modified_at"))
                .drop("_given", "file_modified_at").withColumn("status", F.lit("pending")))
    registered = ingest.register_companies(companies, incoming, incoming.select("company_id"))
    registered = ingest.company_table(registered, companies)
    stored = incoming.limit(0) if stored_reports is None else stored_reports.select(*incoming.columns)
    bronze = store.write(ingest.ingest_reports(stored, incoming), "raw_reports_new")
    store.write(ingest.enrich_companies(registered, stored.unionByName(bronze))
                .join(registered.select("company_id", "created_at"), "company_id"), "companies")
    outcomes, lines = load_pending_reports(store, bronze, ledger)
    store.write(stored.unionByName(ingest.reports_with_new_status(bronze, outcomes)), "raw_reports")
    new_ledger = append_lines(store, ledger, lines)
    detected = refresh_detection(store, new_ledger, stored_anomalies)
    keyed = detected.select(merges.stable_id(*[F.col(c) for c in KPI_KEY]).alias("anomaly_id"), *KPI_KEY)
    fresh = store.write(contributors.top_contributors(keyed, new_ledger, top_n, coverage), "fresh_contributors")
    anomalies = store.read("anomalies").select("anomaly_id", *KPI_KEY)
    ids = keyed.join(anomalies.withColumnRenamed("anomaly_id", "stored_id"), KPI_KEY)
    attributed = fresh.join(ids, "anomaly_id").select(F.col("stored_id").alias("anomaly_id"), "label", "amount",
                                                      "share_of_total")
    store.write(merges.contributor_table(stored_contributors, attributed), "anomaly_contributors")
    return fresh.join(keyed, "anomaly_id").select(*KPI_KEY, "label", "amount", "share_of_total")


def run_summary_of(raw: DataFrame, ledger: DataFrame, anomalies: DataFrame, contributors_: DataFrame,
                   highlights: DataFrame, kpis: DataFrame | None = None) -> DataFrame:
    """Rows each stage holds per company: reports, lines, KPIs, anomalies, contributors, highlights.

    ``kpis`` are the KPIs of ``ledger`` if they are stored already.
    """
    kpis = metrics.monthly_kpis(ledger) if kpis is None else kpis
    a = anomalies.select("anomaly_id", "company_id")
    parts = [
        raw.groupBy("company_id").agg(F.count(F.lit(1)).alias("reports")),
        ledger.groupBy("company_id").agg(F.count(F.lit(1)).alias("lines")),
        kpis.groupBy("company_id").agg(F.count(F.lit(1)).alias("kpis")),
        anomalies.groupBy("company_id").agg(F.count(F.lit(1)).alias("anomalies")),
        contributors_.groupBy("anomaly_id").agg(F.count(F.lit(1)).alias("n")).join(a, "anomaly_id")
        .groupBy("company_id").agg(F.sum("n").alias("contributors")),
        highlights.groupBy("anomaly_id").agg(F.count(F.lit(1)).alias("n")).join(a, "anomaly_id")
        .groupBy("company_id").agg(F.sum("n").alias("highlights")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "company_id", "full_outer")
    cols = ["reports", "lines", "kpis", "anomalies", "contributors", "highlights"]
    return out.select("company_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each stage holds per company."""
    t = LedgerTables(spark, base_dir)
    return run_summary_of(t.raw_reports, t.ledger_lines, t.anomalies, t.anomaly_contributors, t.anomaly_highlights)


def full_run(spark: SparkSession, t: LedgerTables, fetched: DataFrame, store: TableStore,
             send: Callable[[DataFrame], DataFrame] | None = None, journal: TableStore | None = None) -> DataFrame:
    """The whole run for the requested company-periods, from fetched payloads to reports.

    ``fetched`` is ``fetch_reports`` output. Steps: register companies, replace forced
    refreshes, ingest (first payload wins), enrich companies, load pending reports, KPIs,
    detection merged into stored anomalies, contributors for the backlog, the texts that a
    model gives (``send``, as in ``model_texts.ask_for_texts``) and the latest month's bilingual
    reports; without a model these only count the anomalies. Returns the run summary per
    company; every table is written to ``store``.
    """
    fetched = store.write(fetched, "fetched")  # read back from here on: the plan itself would call the service again
    incoming = fetching.as_incoming_reports(fetched)
    registered = ingest.register_companies(t.companies, incoming, t.period_requests)
    companies = store.write(ingest.company_table(registered, t.companies), "companies_registered")
    # Forced keys: a freshly fetched payload replaces every stored report of its key;
    # without one, the newest stored report survives as pending.
    fresh_keys = (fetched.filter(F.col("force_refresh") & F.col("payload").isNotNull())
                  .select(*ingest.PERIOD_KEY).distinct().withColumn("_fresh", F.lit(True)))
    plan = ingest.refresh_plan(t.period_requests, t.raw_reports).join(fresh_keys, ingest.PERIOD_KEY, "left")
    gone = F.col("_replaced") | F.col("_fresh").isNotNull()
    replaced = store.write(plan.filter(gone).select(F.col("report_id").alias("source_report_id")), "ledger_removed_reports")
    bronze_old = plan.filter(~gone).select(*t.raw_reports.columns)
    kept_ledger = t.ledger_lines.join(replaced, "source_report_id", "left_anti")
    bronze = store.write(bronze_old.unionByName(ingest.ingest_reports(bronze_old, incoming)), "raw_reports_ingested")
    companies = store.write(ingest.enrich_companies(companies, bronze)
                            .join(companies.select("company_id", "created_at"), "company_id"), "companies")
    outcomes, lines = load_pending_reports(store, bronze, kept_ledger)
    raw_final = store.write(ingest.reports_with_new_status(bronze, outcomes), "raw_reports")
    ledger = append_lines(store, kept_ledger, lines)
    refresh_detection(store, ledger, t.anomalies)
    anomalies = store.read("anomalies")
    todo = anomalies.join(t.anomaly_contributors.select("anomaly_id"), "anomaly_id", "left_anti")
    fresh = store.write(contributors.top_contributors(todo, ledger), "fresh_contributors")
    contribs = store.write(merges.contributor_table(merges.without_orphans(anomalies, t.anomaly_contributors), fresh),
                           "anomaly_contributors")
    latest = metrics.latest_month(store.read("monthly_kpis"))
    highlights, reasoning = t.anomaly_highlights, None
    replies = spark.createDataFrame([], "reply_id bigint, kind string, company_id string, month date, reply string, error string, "
                                        "replied_at timestamp")
    if send is not None:
        texts = ask_for_texts(store, journal or store, send, companies, anomalies, contribs, highlights, ledger, latest)
        highlights, reasoning, replies = texts.highlights, texts.reasoning, texts.executive_replies()
    digests = narrative.anomaly_digests(anomalies.join(latest, ["company_id", "month"], "left_semi"), contribs,
                                        highlights)
    reports = narrative.executive_reports(companies, digests, replies, reasoning)
    rendered = narrative.report_file_names(narrative.render_reports(reports), F.current_date())
    store.write(write_text_files(rendered.select("company_id", "file_name", "markdown"), store.path("reports"), ["company_id", "file_name"],
                                 "markdown"), "report_files")
    return store.write(run_summary_of(raw_final, ledger, anomalies, contribs, highlights, store.read("monthly_kpis")), "run_summary")
