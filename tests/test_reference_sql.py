"""Each job against its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from ledgerlens.operators import metrics, signals
from ledgerlens.plans import kpi_jobs

KPI = metrics.KPI_SQL

CASES = [
    ("tag_metrics", kpi_jobs.tag_metrics, metrics.TAG_METRICS_SQL),
    ("metric_transactions", kpi_jobs.metric_transactions, metrics.METRIC_TRANSACTIONS_SQL),
    ("monthly_kpis", kpi_jobs.monthly_kpis, metrics.MONTHLY_KPIS_SQL),
    ("total_revenue", kpi_jobs.total_revenue, metrics.TOTAL_REVENUE_SQL),
    ("total_expenses", kpi_jobs.total_expenses, metrics.TOTAL_EXPENSES_SQL),
    ("kpis_for_month", kpi_jobs.kpis_for_month, metrics.KPIS_FOR_MONTH_SQL),
    ("latest_month", kpi_jobs.latest_month, metrics.LATEST_MONTH_SQL),
    ("available_months", kpi_jobs.available_months, metrics.AVAILABLE_MONTHS_SQL),
    ("localized_kpis", kpi_jobs.localized_kpis, metrics.LOCALIZED_KPIS_SQL),
    ("kpis_with_change", kpi_jobs.kpis_with_change, signals.KPIS_WITH_CHANGE_SQL),
    ("mom_change", kpi_jobs.mom_change, signals.MOM_CHANGE_SQL),
    ("yoy_change", kpi_jobs.yoy_change, signals.YOY_CHANGE_SQL),
    ("rolling_deviation", kpi_jobs.rolling_deviation, signals.ROLLING_DEVIATION_SQL),
    ("rolling_zscore", kpi_jobs.rolling_zscore, signals.ROLLING_ZSCORE_SQL),
    ("severity_score", kpi_jobs.severity_score, signals.SEVERITY_SCORE_SQL),
    ("yoy_misaligned_months", kpi_jobs.yoy_misaligned_months, signals.YOY_MISALIGNED_MONTHS_SQL),
    ("classify_anomalies", kpi_jobs.classify_anomalies, signals.CLASSIFY_ANOMALIES_SQL),
    ("detect_anomalies", kpi_jobs.detect_anomalies, signals.DETECT_ANOMALIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)
