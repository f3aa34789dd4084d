"""Properties of the operators: input partitioning, company isolation, reruns and bounds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import contributors, ingest, merges, metrics, signals

FOLDERS = ["sf0.001", "odd"]


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_results_ignore_input_partitioning(spark, data_root, folder):
    ledger = spark.read.parquet(f"{data_root}/{folder}/ledger_lines.parquet")
    anomalies = spark.read.parquet(f"{data_root}/{folder}/anomalies.parquet")
    shuffled = ledger.repartition(13, F.rand(7))
    a = signals.detect_anomalies(metrics.monthly_kpis(ledger))
    b = signals.detect_anomalies(metrics.monthly_kpis(shuffled))
    assert _bag(a.select("company_id", "month", "metric_name", "reason")) == \
        _bag(b.select("company_id", "month", "metric_name", "reason"))
    assert _bag(contributors.top_contributors(anomalies, ledger).select("anomaly_id", "label", "rank")) == \
        _bag(contributors.top_contributors(anomalies, shuffled).select("anomaly_id", "label", "rank"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_one_company_never_affects_another(spark, data_root, folder):
    ledger = spark.read.parquet(f"{data_root}/{folder}/ledger_lines.parquet")
    first = ledger.select("company_id").distinct().orderBy("company_id").first()[0]
    alone = signals.detect_anomalies(metrics.monthly_kpis(ledger.filter(F.col("company_id") == first)))
    together = signals.detect_anomalies(metrics.monthly_kpis(ledger)).filter(F.col("company_id") == first)
    cols = ["company_id", "month", "metric_name", "reason", "curr_value"]
    assert _bag(alone.select(*cols)) == _bag(together.select(*cols))


@pytest.mark.parametrize("folder", FOLDERS)
def test_shares_are_bounded(spark, data_root, folder):
    ledger = spark.read.parquet(f"{data_root}/{folder}/ledger_lines.parquet")
    anomalies = spark.read.parquet(f"{data_root}/{folder}/anomalies.parquet")
    top = contributors.top_contributors(anomalies, ledger)
    sums = top.groupBy("anomaly_id").agg(F.sum("share_of_total").alias("s"), F.max("rank").alias("r")).collect()
    assert all(r.s <= 1.0 + 1e-9 and r.r <= 10 for r in sums)


@pytest.mark.parametrize("folder", FOLDERS)
def test_merges_are_stable_on_rerun(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    stored = spark.read.parquet(f"{base}/anomalies.parquet")
    ledger = spark.read.parquet(f"{base}/ledger_lines.parquet")
    detected = signals.detect_anomalies(metrics.monthly_kpis(ledger))
    once = merges.merged_anomaly_table(stored, detected, F.lit("2025-01-15 00:00:00").cast("timestamp"))
    twice = merges.merged_anomaly_table(once, detected, F.lit("2025-01-15 00:00:00").cast("timestamp"))
    cols = ["anomaly_id", "company_id", "month", "metric_name", "status", "curr_value", "created_at"]
    assert _bag(once.select(*cols)) == _bag(twice.select(*cols))
    raw = spark.read.parquet(f"{base}/raw_reports.parquet")
    first = ingest.ingest_reports(raw.limit(0), raw)
    assert ingest.ingest_reports(first, raw).count() == 0
