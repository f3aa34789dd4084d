"""Root-cause and backlog jobs against their reference SQL."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from ledgerlens.operators import backlog, contributors
from ledgerlens.plans import anomaly_jobs

CASES = [
    ("anomaly_transactions", anomaly_jobs.anomaly_transactions, contributors.ANOMALY_TRANSACTIONS_SQL),
    ("contributor_totals", anomaly_jobs.contributor_totals, contributors.CONTRIBUTOR_TOTALS_SQL),
    ("top_contributors", anomaly_jobs.top_contributors, contributors.TOP_CONTRIBUTORS_SQL),
    ("change_drivers", anomaly_jobs.change_drivers, contributors.CHANGE_DRIVERS_SQL),
    ("change_root_causes", anomaly_jobs.change_root_causes, contributors.CHANGE_ROOT_CAUSES_SQL),
    ("contributors_for_anomaly", anomaly_jobs.contributors_for_anomaly, contributors.CONTRIBUTORS_FOR_ANOMALY_SQL),
    ("evidence_transactions", anomaly_jobs.evidence_transactions, contributors.EVIDENCE_TRANSACTIONS_SQL),
    ("anomalies_without_contributors", anomaly_jobs.anomalies_without_contributors,
     backlog.ANOMALIES_WITHOUT_CONTRIBUTORS_SQL),
    ("anomalies_without_highlights", anomaly_jobs.anomalies_without_highlights,
     backlog.ANOMALIES_WITHOUT_HIGHLIGHTS_SQL),
    ("anomalies_with_highlights", anomaly_jobs.anomalies_with_highlights, backlog.ANOMALIES_WITH_HIGHLIGHTS_SQL),
    ("anomalies_for_month", anomaly_jobs.anomalies_for_month, backlog.ANOMALIES_FOR_MONTH_SQL),
    ("anomalies_for_company", anomaly_jobs.anomalies_for_company, backlog.ANOMALIES_FOR_COMPANY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_anomaly_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_only_lines_of_wanted_months_leave_the_ledger(spark):
    """Made-up lines: those of other months, metrics and companies are dropped before anything is joined to the anomalies."""
    lines = spark.createDataFrame([("a", "2024-01", "1.1.1", "Local Sales"), ("a", "2024-02", "1.1.1", "Local Sales"), ("a", "2024-01", "9", "Own Account"),
                                   ("a", "2024-01", "9", "Travel"), ("b", "2024-01", "1.1.1", "Local Sales")],
                                  "company_id string, month string, account_code string, account_name string").selectExpr("*", "'' AS coa_name")
    keys = spark.createDataFrame([("a", "2024-01", "local_sales"), ("a", "2024-01", "Own Account"), ("c", "2024-01", "travel_expenses")],
                                 "company_id string, month string, metric_name string")
    got = contributors.candidate_lines(lines, keys).select("company_id", "month", "metric_name").collect()
    assert sorted(map(tuple, got)) == [("a", "2024-01", "Own Account"), ("a", "2024-01", "local_sales")]
