"""Month views: metric overview, headline counts, completeness and nested anomaly details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import metric_name_tr
from ledgerlens.functions.display import amount_text, amount_text_or_dash, double_or_null, rounded_or_null

KPI_KEY = ["company_id", "month", "metric_name"]


def metrics_overview(kpis: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per company and KPI month, every metric present then or in the calendar month before.

    The previous month's KPIs are the same table shifted one month forward; a full outer
    join on the key pairs them, and a semi-join keeps only the months that have KPIs
    (the shift creates a month after the last one).
    """
    curr = kpis.select(*KPI_KEY, F.col("value").alias("curr"))
    prev = kpis.select("company_id", F.add_months("month", 1).alias("month"), "metric_name",
                       F.col("value").alias("prev"))
    months = kpis.select("company_id", "month").distinct()
    flagged = anomalies.select(*KPI_KEY).distinct().withColumn("is_anomalous", F.lit(True))
    pct = F.when(F.col("prev").isNotNull() & (F.col("prev") != 0) & F.col("curr").isNotNull()
                 & (F.col("curr") != F.col("prev")),
                 F.bround((F.col("curr") - F.col("prev")).cast("double")
                          / F.abs(F.col("prev")).cast("double") * 100, 1))
    return (curr.join(prev, KPI_KEY, "full_outer").join(months, ["company_id", "month"], "left_semi")
            .join(flagged, KPI_KEY, "left")
            .select(*KPI_KEY, metric_name_tr(F.col("metric_name")).alias("metric_name_tr"),
                    double_or_null(F.col("prev")).alias("prev_value"),
                    double_or_null(F.col("curr")).alias("curr_value"),
                    amount_text_or_dash(F.col("prev")).alias("prev_formatted"),
                    amount_text_or_dash(F.col("curr")).alias("curr_formatted"),
                    pct.alias("pct_change"),
                    F.coalesce("is_anomalous", F.lit(False)).alias("is_anomalous")))


def month_summary(kpis: DataFrame, anomalies: DataFrame, overview: DataFrame | None = None) -> DataFrame:
    """Headline counts per company-month: metrics shown, anomalies, and how many rose or fell.

    A change that rounds to zero or is missing counts as a fall, as the month view shows it.
    ``overview`` may pass an already computed ``metrics_overview``.
    """
    overview = metrics_overview(kpis, anomalies) if overview is None else overview
    shown = overview.groupBy("company_id", "month").agg(F.count(F.lit(1)).alias("total_metrics"))
    up = F.coalesce(F.bround(F.col("pct_change"), 1) > 0, F.lit(False))
    counts = anomalies.groupBy("company_id", "month").agg(
        F.count(F.lit(1)).alias("total_anomalies"), F.count_if(up).alias("positive_anomalies"))
    return (shown.join(counts, ["company_id", "month"], "left")
            .select("company_id", "month", "total_metrics",
                    F.coalesce("total_anomalies", F.lit(0)).alias("total_anomalies"),
                    F.coalesce("positive_anomalies", F.lit(0)).alias("positive_anomalies"),
                    (F.coalesce("total_anomalies", F.lit(0)) - F.coalesce("positive_anomalies", F.lit(0)))
                    .alias("negative_anomalies")))


def month_completeness(kpis: DataFrame, anomalies: DataFrame, contributors: DataFrame) -> DataFrame:
    """KPI, anomaly and contributor counts per company-month; complete when it has KPIs."""
    k = kpis.groupBy("company_id", "month").agg(F.count(F.lit(1)).alias("kpis"))
    a = anomalies.groupBy("company_id", "month").agg(F.count(F.lit(1)).alias("anomalies"))
    per_anomaly = contributors.groupBy("anomaly_id").agg(F.count(F.lit(1)).alias("n"))
    c = (anomalies.select("anomaly_id", "company_id", "month").join(per_anomaly, "anomaly_id")
         .groupBy("company_id", "month").agg(F.sum("n").alias("contributors")))
    return (k.join(a, ["company_id", "month"], "full_outer").join(c, ["company_id", "month"], "left")
            .select("company_id", "month", F.coalesce("kpis", F.lit(0)).alias("kpis"),
                    F.coalesce("anomalies", F.lit(0)).alias("anomalies"),
                    F.coalesce("contributors", F.lit(0)).cast("bigint").alias("contributors"),
                    F.coalesce(F.col("kpis") > 0, F.lit(False)).alias("complete")))


def sorted_array(df: DataFrame, key: str, order: list[Column], fields: list[Column], name: str) -> DataFrame:
    """Collect ``fields`` per ``key`` into an array sorted by ``order``.

    ``order`` lists sort keys compared ascending with NULLs first (negate a number to sort
    it descending). The keys lead each collected struct, ``array_sort`` orders the structs,
    and the keys are dropped again: one aggregation, no window. Only use it for groups
    with a bounded number of rows (one anomaly's contributors or evidence, one month's
    metrics).
    """
    keys = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    collected = df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*keys, *fields))).alias("_a"))
    drop = [f"_k{i}" for i in range(len(order))]
    return collected.select(key, F.transform("_a", lambda s: s.dropFields(*drop)).alias(name))


def contributor_entries(contributors: DataFrame) -> DataFrame:
    """Stored contributors per anomaly as display entries, largest |amount| first."""
    return sorted_array(
        contributors, "anomaly_id",
        [-F.abs("amount"), F.col("label"), F.col("contributor_id")],
        [F.col("label"), F.col("amount").cast("double").alias("amount"),
         amount_text(F.col("amount")).alias("amount_formatted"),
         F.bround(F.col("share_of_total") * 100, 1).alias("share_pct")],
        "contributors")


def anomaly_details(anomalies: DataFrame, contributors: DataFrame, highlights: DataFrame,
                    evidence: DataFrame, reasoning: DataFrame | None = None) -> DataFrame:
    """Each anomaly with rounded signals, sorted contributors, both highlights and evidence lines.

    Children are reduced to one sorted array per anomaly before joining, so each join is
    one row to one row. ``evidence`` is ``evidence_transactions`` output; ``reasoning``
    optionally gives (anomaly_id, reasoning) text.
    """
    from ledgerlens.operators.backlog import highlight_texts

    ev = sorted_array(
        evidence, "anomaly_id", [F.col("position")],
        [F.date_format("tx_date", "yyyy-MM-dd").alias("date"), "account_code", "account_name", "coa_code",
         "coa_name", "description", "customer_name", F.col("amount").cast("double").alias("amount"),
         amount_text(F.col("amount")).alias("amount_formatted")],
        "evidence_sample")
    hl = highlight_texts(highlights).select(
        "anomaly_id", F.struct(F.col("highlight_tr").alias("tr"), F.col("highlight_en").alias("en")).alias("highlights"))
    a = anomalies
    if reasoning is not None:
        a = a.join(reasoning.select("anomaly_id", "reasoning"), "anomaly_id", "left")
    else:
        a = a.withColumn("reasoning", F.lit(None).cast("string"))
    empty_c = F.array().cast("array<struct<label:string,amount:double,amount_formatted:string,share_pct:double>>")
    detection = F.struct(
        F.col("meta.detection_reason").alias("reason"), F.col("meta.yoy_value").cast("double").alias("yoy_value"),
        rounded_or_null(F.col("meta.yoy_pct"), 1).alias("yoy_pct"),
        F.col("meta.rolling_3m_avg").alias("rolling_3m_avg"),
        rounded_or_null(F.col("meta.rolling_pct"), 1).alias("rolling_pct"),
        rounded_or_null(F.col("meta.zscore"), 2).alias("zscore"), F.col("reasoning"))
    out = (a.join(contributor_entries(contributors), "anomaly_id", "left")
           .join(hl, "anomaly_id", "left").join(ev, "anomaly_id", "left"))
    return out.select(
        "anomaly_id", "company_id", "month", "metric_name",
        metric_name_tr(F.col("metric_name")).alias("metric_name_tr"),
        double_or_null(F.col("prev_value")).alias("prev_value"),
        double_or_null(F.col("curr_value")).alias("curr_value"),
        amount_text_or_dash(F.col("prev_value")).alias("prev_formatted"),
        amount_text_or_dash(F.col("curr_value")).alias("curr_formatted"),
        rounded_or_null(F.col("pct_change"), 1).alias("pct_change"),
        rounded_or_null(F.col("severity_score"), 1).alias("severity_score"),
        "status", detection.alias("detection"),
        F.coalesce("contributors", empty_c).alias("contributors"),
        F.coalesce("highlights", F.struct(F.lit(None).cast("string").alias("tr"),
                                          F.lit(None).cast("string").alias("en"))).alias("highlights"),
        F.coalesce("evidence_sample", F.array().cast(ev.schema["evidence_sample"].dataType)).alias("evidence_sample"))


# Reference SQL (DuckDB) for the month-view counts.
def _overview_sql(kpi_sql: str) -> str:
    return f"""
WITH k AS ({kpi_sql}),
p AS (SELECT company_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, metric_name, value FROM k),
j AS (SELECT COALESCE(c.company_id, p.company_id) AS company_id, COALESCE(c.month, p.month) AS month,
        COALESCE(c.metric_name, p.metric_name) AS metric_name, c.value AS curr, p.value AS prev
      FROM k c FULL OUTER JOIN p ON c.company_id = p.company_id AND c.month = p.month AND c.metric_name = p.metric_name)
SELECT j.* FROM j WHERE EXISTS (SELECT 1 FROM k WHERE k.company_id = j.company_id AND k.month = j.month)
"""


def metrics_overview_sql(kpi_sql: str) -> str:
    """Reference SQL (DuckDB) for ``metrics_overview``."""
    from ledgerlens.functions.catalogue import metric_name_tr_sql
    from ledgerlens.functions.display import amount_text_sql

    return f"""
SELECT o.company_id, o.month, o.metric_name, {metric_name_tr_sql('o.metric_name')} AS metric_name_tr,
  CASE WHEN prev IS NULL OR prev = 0 THEN '-' ELSE {amount_text_sql('prev')} END AS prev_formatted,
  CASE WHEN curr IS NULL OR curr = 0 THEN '-' ELSE {amount_text_sql('curr')} END AS curr_formatted,
  CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE CAST(prev AS DOUBLE) END AS prev_value,
  CASE WHEN curr IS NULL OR curr = 0 THEN NULL ELSE CAST(curr AS DOUBLE) END AS curr_value,
  CASE WHEN prev IS NOT NULL AND prev <> 0 AND curr IS NOT NULL AND curr <> prev
       THEN ROUND_EVEN(CAST(curr - prev AS DOUBLE) / ABS(CAST(prev AS DOUBLE)) * 100, 1) END AS pct_change,
  EXISTS (SELECT 1 FROM anomalies a WHERE a.company_id = o.company_id AND a.month = o.month
          AND a.metric_name = o.metric_name) AS is_anomalous
FROM ({_overview_sql(kpi_sql)}) o
"""


def month_summary_sql(kpi_sql: str) -> str:
    """Reference SQL (DuckDB) for ``month_summary``."""
    return f"""
WITH o AS ({_overview_sql(kpi_sql)}),
s AS (SELECT company_id, month, COUNT(*) AS total_metrics FROM o GROUP BY ALL),
a AS (SELECT company_id, month, COUNT(*) AS total_anomalies,
        COUNT(*) FILTER (WHERE ROUND_EVEN(pct_change, 1) > 0) AS positive_anomalies FROM anomalies GROUP BY ALL)
SELECT s.company_id, s.month, s.total_metrics, COALESCE(a.total_anomalies, 0) AS total_anomalies,
  COALESCE(a.positive_anomalies, 0) AS positive_anomalies,
  COALESCE(a.total_anomalies, 0) - COALESCE(a.positive_anomalies, 0) AS negative_anomalies
FROM s LEFT JOIN a USING (company_id, month)
"""


def month_completeness_sql(kpi_sql: str) -> str:
    """Reference SQL (DuckDB) for ``month_completeness``."""
    return f"""
WITH k AS (SELECT company_id, month, COUNT(*) AS kpis FROM ({kpi_sql}) x GROUP BY ALL),
a AS (SELECT company_id, month, COUNT(*) AS anomalies FROM anomalies GROUP BY ALL),
c AS (SELECT a.company_id, a.month, COUNT(*) AS contributors
      FROM anomalies a JOIN anomaly_contributors c USING (anomaly_id) GROUP BY ALL),
m AS (SELECT company_id, month FROM k UNION SELECT company_id, month FROM a)
SELECT m.company_id, m.month, COALESCE(k.kpis, 0) AS kpis, COALESCE(a.anomalies, 0) AS anomalies,
  COALESCE(c.contributors, 0) AS contributors, COALESCE(k.kpis, 0) > 0 AS complete
FROM m LEFT JOIN k USING (company_id, month) LEFT JOIN a USING (company_id, month)
  LEFT JOIN c USING (company_id, month)
"""


def _sql():
    from ledgerlens.operators.metrics import KPI_SQL

    return metrics_overview_sql(KPI_SQL), month_summary_sql(KPI_SQL), month_completeness_sql(KPI_SQL)


METRICS_OVERVIEW_SQL, MONTH_SUMMARY_SQL, MONTH_COMPLETENESS_SQL = _sql()


def company_lookup(companies: DataFrame, requested: DataFrame) -> DataFrame:
    """Stored name and business model of each requested ``company_id``; both NULL when not ``registered``."""
    c = companies.select("company_id", "name", "business_model", F.lit(True).alias("registered"))
    return (requested.select("company_id").distinct().join(c, "company_id", "left")
            .select("company_id", "name", "business_model", F.coalesce("registered", F.lit(False)).alias("registered")))


def company_info(companies: DataFrame, requested: DataFrame) -> DataFrame:
    """``company_lookup`` for display: ids that are not ``known`` show as ``Unknown``."""
    return company_lookup(companies, requested).select(
        "company_id", F.coalesce("name", F.lit("Unknown")).alias("name"), "business_model", F.col("registered").alias("known"))


COMPANY_LOOKUP_SQL = """
SELECT r.company_id, c.name, c.business_model, c.company_id IS NOT NULL AS registered
FROM (SELECT DISTINCT company_id FROM period_requests) r LEFT JOIN companies c USING (company_id)
"""
