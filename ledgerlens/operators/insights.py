"""Portfolio insights: triage scorecards, flag rates, peer percentiles, label counts, mute scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.contributors import counterparty_label

REASONS = ("yoy_and_rolling", "yoy", "rolling", "zscore")


def company_anomaly_scorecard(anomalies: DataFrame) -> DataFrame:
    """Per company: anomalies by triage status, worst severity and affected months."""
    s = F.col("status")
    return anomalies.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "open").alias("open"),
        F.count_if(s == "muted").alias("muted"),
        F.count_if(s == "confirmed").alias("confirmed"),
        F.count_if(~F.coalesce(s.isin("open", "muted", "confirmed"), F.lit(False))).alias("other_status"),
        F.max("severity_score").alias("max_severity"),
        F.count_distinct("month").alias("months"))


def metric_flag_rates(kpis: DataFrame, detections: DataFrame) -> DataFrame:
    """Per metric: KPI-months, flagged ones by reason, and the flag rate."""
    k = kpis.groupBy("metric_name").agg(F.count(F.lit(1)).alias("kpi_rows"))
    d = detections.groupBy("metric_name").agg(
        F.count(F.lit(1)).alias("flagged"),
        *[F.count_if(F.col("reason") == r).alias(f"by_{r}") for r in REASONS])
    out = k.join(d, "metric_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("metric_name", "kpi_rows", F.coalesce("flagged", zero).alias("flagged"),
                      *[F.coalesce(f"by_{r}", zero).alias(f"by_{r}") for r in REASONS],
                      (F.coalesce("flagged", zero) / F.col("kpi_rows")).alias("flag_rate"))


def peer_kpi_percentiles(kpis: DataFrame, companies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of company KPI values per metric, month and
    business model. ``percentile_approx`` keeps a bounded sketch per group, so a crowded
    group costs no more memory than a small one; rank error is at most n / accuracy."""
    models = companies.select("company_id", "business_model")
    v = F.col("value")
    return (kpis.join(models, "company_id", "left")
            .groupBy("metric_name", "month", "business_model")
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.percentile_approx(v, 0.5, accuracy).cast("decimal(18,2)").alias("p50"),
                 F.percentile_approx(v, 0.9, accuracy).cast("decimal(18,2)").alias("p90")))


def approx_distinct_counterparties(ledger: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per company-month: exact line count and a HyperLogLog estimate of distinct labels.

    The sketch is exact while few labels are seen (list mode) and within about 2% beyond
    that; sketches merge map-side, so a hot company costs one sketch per task.
    """
    return (ledger.groupBy("company_id", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(counterparty_label(), lg_config_k)).alias("distinct_labels")))


def mute_likelihood(anomalies: DataFrame, updates: DataFrame, prior_weight: float = 5.0) -> DataFrame:
    """Chance that users will mute each open anomaly, learned from past triage.

    Triage outcome is the latest status update per anomaly, else its stored status. Among
    anomalies triaged to ``muted`` or ``confirmed``, the mute rate is estimated per
    (company, metric) and shrunk towards the metric's rate, which is shrunk towards the
    overall rate (empirical Bayes with ``prior_weight`` pseudo-observations). Open
    anomalies get the rate of their company and metric.
    """
    latest = (updates.groupBy("anomaly_id")
              .agg(F.max_by(F.lower(F.trim("status")), F.struct("updated_at", "update_id")).alias("_u")))
    a = (anomalies.join(latest, "anomaly_id", "left")
         .withColumn("_outcome", F.coalesce("_u", F.lower(F.trim("status")))))
    triaged = a.filter(F.col("_outcome").isin("muted", "confirmed")).withColumn(
        "_m", (F.col("_outcome") == "muted").cast("double"))
    by_metric = triaged.groupBy("metric_name").agg(F.sum("_m").alias("_mm"), F.count(F.lit(1)).alias("_mn"))
    # The overall rate is one row; it is joined on a constant key (a one-row broadcast).
    overall = triaged.agg(F.avg("_m").alias("_p0")).withColumn("_one", F.lit(1))
    by_pair = triaged.groupBy("company_id", "metric_name").agg(F.sum("_m").alias("_cm"),
                                                               F.count(F.lit(1)).alias("_cn"))
    w = F.lit(float(prior_weight))
    scored = (a.filter(F.col("_outcome") == "open").withColumn("_one", F.lit(1))
              .join(F.broadcast(overall), "_one", "left")
              .join(by_metric, "metric_name", "left").join(by_pair, ["company_id", "metric_name"], "left"))
    overall = F.coalesce(F.col("_p0"), F.lit(0.0))
    metric_rate = (F.coalesce("_mm", F.lit(0.0)) + w * overall) / (F.coalesce("_mn", F.lit(0)) + w)
    rate = (F.coalesce("_cm", F.lit(0.0)) + w * metric_rate) / (F.coalesce("_cn", F.lit(0)) + w)
    return scored.select("anomaly_id", "company_id", "month", "metric_name", "severity_score",
                         F.coalesce("_cn", F.lit(0)).cast("bigint").alias("similar_triaged"),
                         rate.alias("mute_probability"))


# Reference SQL (DuckDB) for the insight queries with a fixed answer.
COMPANY_ANOMALY_SCORECARD_SQL = """
SELECT company_id, COUNT(*) AS total, COUNT(*) FILTER (WHERE status = 'open') AS open,
  COUNT(*) FILTER (WHERE status = 'muted') AS muted, COUNT(*) FILTER (WHERE status = 'confirmed') AS confirmed,
  COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('open', 'muted', 'confirmed')) AS other_status,
  MAX(severity_score) AS max_severity, COUNT(DISTINCT month) AS months
FROM anomalies GROUP BY company_id
"""


def metric_flag_rates_sql(kpi_sql: str, detection_sql: str) -> str:
    """Reference SQL (DuckDB) for ``metric_flag_rates``."""
    return f"""
WITH k AS (SELECT metric_name, COUNT(*) AS kpi_rows FROM ({kpi_sql}) x GROUP BY ALL),
d AS (SELECT metric_name, COUNT(*) AS flagged,
        COUNT(*) FILTER (WHERE reason = 'yoy_and_rolling') AS by_yoy_and_rolling,
        COUNT(*) FILTER (WHERE reason = 'yoy') AS by_yoy, COUNT(*) FILTER (WHERE reason = 'rolling') AS by_rolling,
        COUNT(*) FILTER (WHERE reason = 'zscore') AS by_zscore FROM ({detection_sql}) y GROUP BY ALL)
SELECT k.metric_name, kpi_rows, COALESCE(flagged, 0) AS flagged, COALESCE(by_yoy_and_rolling, 0) AS by_yoy_and_rolling,
  COALESCE(by_yoy, 0) AS by_yoy, COALESCE(by_rolling, 0) AS by_rolling, COALESCE(by_zscore, 0) AS by_zscore,
  COALESCE(flagged, 0) / kpi_rows AS flag_rate
FROM k LEFT JOIN d USING (metric_name)
"""


def _flag_rates_sql() -> str:
    from ledgerlens.operators.metrics import KPI_SQL
    from ledgerlens.operators.signals import detection_sql

    return metric_flag_rates_sql(KPI_SQL, detection_sql(KPI_SQL))


METRIC_FLAG_RATES_SQL = _flag_rates_sql()
