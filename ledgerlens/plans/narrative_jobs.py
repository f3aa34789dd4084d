"""Jobs that build model inputs, read model outputs and assemble month reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.display import month_label_tr
from ledgerlens.operators import contributors, metrics, narrative, views
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import LedgerTables
from ledgerlens.sources.text_files import write_text_files


def parse_highlights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turkish and English texts of every raw highlight reply."""
    return narrative.parse_highlights(LedgerTables(spark, base_dir).model_replies)


def _payloads(t: LedgerTables, anomalies: DataFrame | None = None) -> DataFrame:
    a = t.anomalies if anomalies is None else anomalies
    ev = contributors.evidence_transactions(a, t.ledger_lines, k=5)
    return narrative.anomaly_payloads(t.companies, a, t.anomaly_contributors, ev)


def anomaly_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The structured payload the model gets for each anomaly."""
    return _payloads(LedgerTables(spark, base_dir))


def highlight_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root-cause prompts for the highlight backlog (anomalies with no text in any language)."""
    t = LedgerTables(spark, base_dir)
    todo = t.anomalies.join(t.anomaly_highlights.select("anomaly_id"), "anomaly_id", "left_anti")
    return narrative.highlight_prompts(_payloads(t, todo))


def detection_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One why-was-it-flagged prompt per anomaly with values, signals and thresholds."""
    return narrative.detection_prompts(LedgerTables(spark, base_dir).anomalies)


def detection_explanations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each anomaly was flagged: the model's latest stored answer, else a templated text."""
    t = LedgerTables(spark, base_dir)
    latest = F.max_by("reply", F.struct("replied_at", "reply_id")).alias("answer")
    return narrative.detection_explanations(t.anomalies, t.detection_replies.groupBy("anomaly_id").agg(latest))


def _digests(t: LedgerTables) -> DataFrame:
    return narrative.anomaly_digests(t.anomalies, t.anomaly_contributors, t.anomaly_highlights)


def anomaly_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The digest of each anomaly that the executive prompt carries."""
    return _digests(LedgerTables(spark, base_dir))


def executive_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bilingual executive-report prompt per company-month with anomalies."""
    t = LedgerTables(spark, base_dir)
    return narrative.executive_prompts(t.companies, _digests(t))


def _reports(t: LedgerTables) -> DataFrame:
    return narrative.executive_reports(t.companies, _digests(t), t.model_replies)


def executive_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed executive report per company-month, with fallbacks for bad or missing replies."""
    return _reports(LedgerTables(spark, base_dir))


def render_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turkish and English Markdown of every executive report."""
    return narrative.render_reports(_reports(LedgerTables(spark, base_dir)))


def export_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every rendered report as ``report_{slug}_{YYYY-MM}_{lang}.md`` (a folder per company and file)."""
    store = TableStore.for_run(spark, "export_reports")
    named = narrative.report_file_names(render_reports(spark, base_dir))
    rows = named.select("company_id", "month", "language", "file_name", "markdown")
    written = store.write(write_text_files(rows, store.path("reports"), ["company_id", "file_name"], "markdown"), "report_files")
    return written.select("company_id", "month", "language", "file_name",
                        F.concat(F.lit(store.path("reports") + "/company_id="), "company_id", F.lit("/file_name="), "file_name").alias("path"))


def _details(t: LedgerTables) -> DataFrame:
    ev = contributors.evidence_transactions(t.anomalies, t.ledger_lines, k=10)
    return views.anomaly_details(t.anomalies, t.anomaly_contributors, t.anomaly_highlights, ev)


def anomaly_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each anomaly with rounded signals, contributors, highlights and evidence, nested."""
    return _details(LedgerTables(spark, base_dir))


def month_views(t: LedgerTables, with_reports: bool = True, store: TableStore | None = None) -> DataFrame:
    """One nested month document per (company, KPI month).

    With a ``store`` the KPI table and the metric overview are written once and read
    back, since the documents use each of them more than once.
    """
    kpis = metrics.monthly_kpis(t.ledger_lines)
    if store is not None:
        kpis = store.write(kpis, "monthly_kpis")
    key = ["company_id", "month"]
    overview_rows = views.metrics_overview(kpis, t.anomalies)
    if store is not None:
        overview_rows = store.write(overview_rows, "metrics_overview")
    overview = overview_rows.withColumn("_cm", F.struct(*key))
    o_fields = [c for c in overview.columns if c not in ("company_id", "month", "_cm")]
    ov = views.sorted_array(overview, "_cm", [F.col("metric_name")], [F.col(c) for c in o_fields],
                            "metrics_overview").select("_cm.*", "metrics_overview")
    exact = t.anomalies.select("anomaly_id", F.col("severity_score").alias("_severity"))  # details round it
    det = _details(t).join(exact, "anomaly_id").withColumn("_cm", F.struct(*key))
    d_fields = [c for c in det.columns if c not in ("company_id", "month", "_cm", "_severity")]
    dt = views.sorted_array(det, "_cm", [-F.col("_severity"), F.col("anomaly_id")],
                            [F.col(c) for c in d_fields], "anomalies").select("_cm.*", "anomalies")
    summary = views.month_summary(kpis, t.anomalies, overview_rows)
    comp = t.companies.select("company_id", F.struct(F.col("company_id").alias("id"), "name", "business_model")
                              .alias("company"))
    doc = (summary.join(comp, "company_id", "left").join(ov, key, "left").join(dt, key, "left")
           .select("company_id", "month",
                   F.coalesce("company", F.struct(F.col("company_id").alias("id"), F.lit("Unknown").alias("name"),
                                                  F.lit(None).cast("string").alias("business_model"))).alias("company"),
                   month_label_tr(F.col("month")).alias("month_label_tr"),
                   F.struct("total_metrics", "total_anomalies", "positive_anomalies", "negative_anomalies")
                   .alias("summary"),
                   "metrics_overview",
                   F.coalesce("anomalies", F.array().cast(dt.schema["anomalies"].dataType)).alias("anomalies")))
    if with_reports:
        rep = _reports(t).select(*key, F.struct("report_tr", "report_en", "narrative_tr", "narrative_en", "error")
                                 .alias("executive_report"))
        doc = doc.join(rep, key, "left")
    return doc


def month_view_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nested month document per company and KPI month."""
    store = TableStore.for_run(spark, "month_view_documents")
    return month_views(LedgerTables(spark, base_dir), store=store)


def export_month_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the month documents as JSON lines, null fields and non-ASCII text kept."""
    store = TableStore.for_run(spark, "export_month_views")
    docs = month_views(LedgerTables(spark, base_dir), store=store)
    docs.write.option("ignoreNullFields", False).json(store.path("month_views"))
    return spark.read.json(store.path("month_views"), schema=docs.schema)


def prompt_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every prompt a run would send, per company-month, with its payload; no model is called.

    The prompts are written as JSON lines (one object per prompt) and returned.
    """
    store = TableStore.for_run(spark, "prompt_export")
    prompts = _all_prompts(LedgerTables(spark, base_dir))
    prompts.write.option("ignoreNullFields", False).json(store.path("prompts"))
    return spark.read.schema(prompts.schema).json(store.path("prompts"))


def _all_prompts(t: LedgerTables) -> DataFrame:
    a = t.anomalies.select("anomaly_id", "company_id", "month")
    todo = t.anomalies.join(t.anomaly_highlights.select("anomaly_id"), "anomaly_id", "left_anti")
    hp = (narrative.highlight_prompts(_payloads(t, todo)).join(a, "anomaly_id")
          .select(F.lit("highlight").alias("kind"), "company_id", "month", "anomaly_id", "prompt", "payload"))
    figures = t.anomalies.select("anomaly_id", narrative.detection_payload().alias("payload"))
    dp = (narrative.detection_prompts(t.anomalies).join(figures, "anomaly_id")
          .select(F.lit("detection").alias("kind"), "company_id", "month", "anomaly_id", "prompt", "payload"))
    ep = (narrative.executive_prompts(t.companies, _digests(t))
          .select(F.lit("executive").alias("kind"), "company_id", "month",
                  F.lit(None).cast("bigint").alias("anomaly_id"), "prompt", "payload"))
    return hp.unionByName(dp).unionByName(ep)


def latest_month_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turkish and English Markdown reports of each company's newest KPI month."""
    t = LedgerTables(spark, base_dir)
    latest = metrics.latest_month(metrics.monthly_kpis(t.ledger_lines))
    reports = _reports(t).join(latest, ["company_id", "month"], "left_semi")
    return narrative.report_file_names(narrative.render_reports(reports))

