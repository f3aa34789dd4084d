"""Merge, quality, view and insight jobs against their reference SQL."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from ledgerlens.operators import insights, merges, quality, views
from ledgerlens.plans import merge_jobs, review_jobs

CASES = [
    ("upsert_anomalies", merge_jobs.upsert_anomalies, merges.UPSERT_ANOMALIES_SQL),
    ("replace_contributors", merge_jobs.replace_contributors, merges.REPLACE_CONTRIBUTORS_SQL),
    ("set_anomaly_status", merge_jobs.set_anomaly_status, merges.SET_ANOMALY_STATUS_SQL),
    ("prune_orphans", merge_jobs.prune_orphans, merges.PRUNE_ORPHANS_SQL),
    ("constraint_violations", review_jobs.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    ("unknown_companies", review_jobs.unknown_companies, quality.UNKNOWN_COMPANIES_SQL),
    ("duplicate_line_audit", review_jobs.duplicate_line_audit, quality.DUPLICATE_LINE_AUDIT_SQL),
    ("stale_anomaly_measures", review_jobs.stale_anomaly_measures, quality.STALE_ANOMALY_MEASURES_SQL),
    ("transaction_date_range", review_jobs.transaction_date_range, quality.TRANSACTION_DATE_RANGE_SQL),
    ("metrics_overview", review_jobs.metrics_overview, views.METRICS_OVERVIEW_SQL),
    ("month_summary", review_jobs.month_summary, views.MONTH_SUMMARY_SQL),
    ("month_completeness", review_jobs.month_completeness, views.MONTH_COMPLETENESS_SQL),
    ("company_anomaly_scorecard", review_jobs.company_anomaly_scorecard, insights.COMPANY_ANOMALY_SCORECARD_SQL),
    ("metric_flag_rates", review_jobs.metric_flag_rates, insights.METRIC_FLAG_RATES_SQL),
]

COLUMNS: dict[str, list[str]] = {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_review_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql, COLUMNS.get(name))
