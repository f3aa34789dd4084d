"""Worked examples: KPIs, signals, contributors, display text and merges on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.functions.catalogue import metric_name_tr
from ledgerlens.functions.display import amount_text, month_label_tr
from ledgerlens.operators import contributors, merges, metrics, signals, views

LEDGER_SCHEMA = ("source_report_id bigint, line_no int, company_id string, tx_date date, month date, "
                 "account_code string, account_name string, coa_code string, coa_name string, "
                 "description string, customer_name string, amount decimal(18,2)")
KPI_SCHEMA = "company_id string, month date, metric_name string, value decimal(18,2), is_revenue boolean"


def _line(i, d, code, name, coa, coa_name, desc, cust, amount, company="c1"):
    d = dt.date.fromisoformat(d)
    return (1, i, company, d, d.replace(day=1), code, name, coa, coa_name, desc, cust, Decimal(amount))


def _kpis(spark, series, company="c1"):
    rows = []
    for metric, values in series.items():
        for i, v in enumerate(values):
            if v is None:
                continue
            rows.append((company, dt.date(2020 + (i // 12), i % 12 + 1, 1), metric, Decimal(str(v)), False))
    return spark.createDataFrame(rows, KPI_SCHEMA)


def test_kpis_and_totals(spark):
    ledger = spark.createDataFrame([
        _line(7, "2021-03-04", "1.1.1", "Local Sales", "x", "TAKINGS", "till", None, "410.30"),
        _line(8, "2021-03-29", "1.1.1", "Cakes", "x", "TAKINGS", "till", "Corner cafe", "89.70"),
        _line(9, "2021-03-31", "2.5.2", "Bookkeeper", "x", "DANISMANLIK", "March", None, "60.00"),
        _line(10, "2021-04-01", "2.5.2", "Bookkeeper", "x", "DANISMANLIK", "April", None, "75.50"),
    ], LEDGER_SCHEMA)
    kpis = metrics.monthly_kpis(ledger)
    got = {(r.month.month, r.metric_name): r.value for r in kpis.collect()}
    assert got == {(3, "net_sales"): Decimal("500.00"), (3, "local_sales"): Decimal("410.30"),
                   (3, "advisory_expense"): Decimal("60.00"), (4, "advisory_expense"): Decimal("75.50")}
    rev = {r.month.month: r.value for r in metrics.total_revenue(kpis).collect() if r.value}
    exp = {r.month.month: r.value for r in metrics.total_expenses(kpis).collect()}
    assert rev == {3: Decimal("910.30")}
    assert exp == {3: Decimal("60.00"), 4: Decimal("75.50")}


def test_catalogue_edge_matches(spark):
    ledger = spark.createDataFrame([
        _line(1, "2022-01-01", "1.10.4", "Service Revenue", "", "", "", None, "10"),
        _line(2, "2022-01-01", "2.9.1", "Other", "x", "Mali Danismanlik", "", None, "20"),
        _line(3, "2022-01-01", "2.9.1", "Other", "x", "DANIŞMANLIK", "", None, "40"),
        _line(4, "2022-01-01", "2.1.2", "Other personnel", "x", None, "", None, "80"),
        _line(5, "2022-01-01", "1.2.1", "Returns (-)", "x", None, "", None, "-5"),
    ], LEDGER_SCHEMA)
    got = {r.metric_name: r.value for r in metrics.monthly_kpis(ledger).collect()}
    assert got == {"net_sales": Decimal("10.00"), "advisory_expense": Decimal("20.00"),
                   "payroll": Decimal("80.00"), "returns": Decimal("-5.00")}


def test_detection_worked_example(spark):
    kpis = _kpis(spark, {"net_sales": [100000, 105000, 110000], "advisory_expense": [30000, 32000, 80000],
                         "marketing": [10000, 12500, 11000]})
    rows = {r.metric_name: r for r in signals.detect_anomalies(kpis).collect()}
    assert set(rows) == {"advisory_expense", "net_sales", "marketing"}
    a = rows["advisory_expense"]
    assert (a.reason, round(a.pct_change, 4), round(a.rolling_pct, 4), round(a.zscore, 4),
            round(a.severity_score, 4)) == ("rolling", 150.0, 158.0645, 34.6482, 519.7235)
    n = rows["net_sales"]
    assert (n.reason, round(n.zscore, 4), round(n.severity_score, 4)) == ("zscore", 2.1213, 31.8198)
    m = rows["marketing"]
    assert (m.month.month, m.reason, m.rolling_pct, m.zscore, m.severity_score) == (2, "rolling", 25.0, None, 25.0)
    assert all(r.yoy_pct is None for r in rows.values())


def test_year_back_and_flat_series(spark):
    kpis = _kpis(spark, {"payroll": [100] * 12 + [130], "marketing": [0, 0, 0, 500]})
    rows = signals.detect_anomalies(kpis).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.metric_name, r.reason, r.zscore, r.severity_score) == ("payroll", "yoy_and_rolling", None, 30.0)


def test_year_back_counts_rows_after_a_gap(spark):
    series = [100] * 13 + [200]
    series[5] = None
    kpis = _kpis(spark, {"payroll": series})
    last = [r for r in signals.yoy_change(kpis).collect() if r.month == dt.date(2021, 2, 1)][0]
    assert last.yoy_value == Decimal("100.00")


def test_signed_and_absolute_change(spark):
    kpis = _kpis(spark, {"returns": [-100, -50]})
    w1 = [r.pct_change for r in signals.kpis_with_change(kpis).collect() if r.prev_value is not None]
    w2 = [r.pct_change for r in signals.mom_change(kpis).collect() if r.prev_value is not None]
    assert w1 == [-50.0] and w2 == [50.0]


def test_thresholds_are_inclusive(spark):
    kpis = _kpis(spark, {"marketing": [10000, 12500]})
    assert [r.reason for r in signals.classify_anomalies(kpis, 30, 25, 2).collect()] == ["rolling"]
    assert signals.classify_anomalies(kpis, 30, 25.0001, 2).count() == 0


def _totals(spark, amounts, labels=None):
    labels = labels or [f"L{i:02d}" for i in range(len(amounts))]
    return spark.createDataFrame([(1, lab, Decimal(str(a)), 1) for lab, a in zip(labels, amounts)],
                                 "anomaly_id bigint, label string, amount decimal(18,2), line_count bigint")


def test_coverage_stops_at_exactly_eighty_percent(spark):
    rows = contributors.rank_contributors(_totals(spark, [50000, 30000, 15000, 5000],
                                                  ["Alpha", "Beta", "Gamma", "Delta"])).collect()
    assert [(r.label, r.share_of_total) for r in rows] == [("Alpha", 0.5), ("Beta", 0.3)]


def test_equal_labels_keep_ten(spark):
    rows = contributors.rank_contributors(_totals(spark, [100] * 25)).orderBy("rank").collect()
    assert [r.label for r in rows] == [f"L{i:02d}" for i in range(10)]
    assert all(r.share_of_total == 0.05 for r in rows)


def test_netting_label_gives_nothing(spark):
    ledger = spark.createDataFrame([
        _line(1, "2022-09-15", "2.5.2", "Advisory", "", "", "X", None, "100"),
        _line(2, "2022-09-16", "2.5.2", "Advisory", "", "", "X", None, "-100"),
    ], LEDGER_SCHEMA)
    anomalies = spark.createDataFrame([(7, "c1", dt.date(2022, 9, 1), "advisory_expense")],
                                      "anomaly_id bigint, company_id string, month date, metric_name string")
    totals = contributors.contributor_totals(anomalies, ledger).collect()
    assert [(r.label, r.amount, r.line_count) for r in totals] == [("X", Decimal("0.00"), 2)]
    assert contributors.top_contributors(anomalies, ledger).count() == 0


def test_labels_and_unknown_metric(spark):
    ledger = spark.createDataFrame([
        _line(1, "2022-09-15", "3.1", "Legal Fees", "", "", "", "", "10"),
        _line(2, "2022-09-15", "3.1", "Legal Fees", "", "", "Firm", "", "20"),
        _line(3, "2022-09-15", "3.1", "Legal Fees", "", "", None, "Client ", "30"),
    ], LEDGER_SCHEMA)
    anomalies = spark.createDataFrame([(9, "c1", dt.date(2022, 9, 1), "Legal Fees")],
                                      "anomaly_id bigint, company_id string, month date, metric_name string")
    got = {r.label: r.amount for r in contributors.contributor_totals(anomalies, ledger).collect()}
    assert got == {"Unknown": Decimal("10.00"), "Firm": Decimal("20.00"), "Client ": Decimal("30.00")}


def test_display_text(spark):
    df = spark.createDataFrame([(dt.date(2022, 9, 1), "net_sales", Decimal("0")),
                                (dt.date(2022, 1, 15), "advisory_expense", Decimal("500")),
                                (dt.date(2023, 12, 31), "unknown_metric", Decimal("1500"))],
                               "d date, m string, a decimal(18,2)")
    rows = df.select(month_label_tr(df.d).alias("l"), metric_name_tr(df.m).alias("t")).collect()
    assert [(r.l, r.t) for r in rows] == [("Eylül 2022", "net satışlar"), ("Ocak 2022", "danışmanlık giderleri"),
                                          ("Aralık 2023", "unknown_metric")]
    amounts = ["0", "500", "1500", "82000", "-50000", "1500000", "2000000", "2500", "999999", "1250000"]
    a = spark.createDataFrame([(Decimal(x),) for x in amounts], "a decimal(18,2)")
    got = [r.t for r in a.select(amount_text(a.a).alias("t")).collect()]
    assert got == ["0 TL", "500 TL", "2k TL", "82k TL", "50k TL", "1.5M TL", "2.0M TL", "2k TL", "1000k TL", "1.2M TL"]


def test_month_view_counts(spark):
    may, june = dt.date(2023, 5, 1), dt.date(2023, 6, 1)
    kpis = spark.createDataFrame([("c1", may, "marketing", Decimal("40"), False), ("c1", june, "marketing", Decimal("30"), False),
                                  ("c1", may, "net_sales", Decimal("800"), True), ("c1", june, "net_sales", Decimal("1000"), True)],
                                 KPI_SCHEMA)
    anomalies = spark.createDataFrame([(5, "c1", june, "marketing", -25.0)], "anomaly_id bigint, company_id string, "
                                      "month date, metric_name string, pct_change double")
    overview = {(r.month, r.metric_name): (r.pct_change, r.is_anomalous) for r in views.metrics_overview(kpis, anomalies).collect()}
    assert (overview[june, "net_sales"], overview[june, "marketing"]) == ((25.0, False), (-25.0, True))
    counts = {r.month: r for r in views.month_summary(kpis, anomalies).collect()}[june]
    assert (counts.total_metrics, counts.total_anomalies, counts.positive_anomalies, counts.negative_anomalies) == (2, 1, 0, 1)


def test_muted_anomaly_stays_muted(spark):
    kpis = _kpis(spark, {"marketing": [10000, 12500]})
    fresh = signals.detect_anomalies(kpis)
    month = fresh.collect()[0].month
    stored = spark.createDataFrame(
        [(5, "c1", month, "marketing", Decimal("1"), Decimal("2"), 100.0, 100.0, "muted",
          ("rolling", None, None, 1.0, 100.0, None), dt.datetime(2023, 1, 1))],
        "anomaly_id bigint, company_id string, month date, metric_name string, prev_value decimal(18,2), "
        "curr_value decimal(18,2), pct_change double, severity_score double, status string, "
        "meta struct<detection_reason:string, yoy_value:decimal(18,2), yoy_pct:double, rolling_3m_avg:double, "
        "rolling_pct:double, zscore:double>, created_at timestamp")
    out = merges.upsert_anomalies(stored, fresh).collect()
    assert [(r.anomaly_id, r.status, r.curr_value, r.is_new) for r in out] == [(5, "muted", Decimal("12500.00"), False)]
    table = merges.merged_anomaly_table(stored, fresh).collect()[0]
    assert table.created_at == dt.datetime(2023, 1, 1) and table.status == "muted"


def test_company_info_marks_unknown_ids(spark):
    companies = spark.createDataFrame([("a", "Alpha", "Retail")], "company_id string, name string, business_model string")
    ids = spark.createDataFrame([("a",), ("b",), ("a",)], "company_id string")
    got = {r.company_id: (r.name, r.business_model, r.known) for r in views.company_info(companies, ids).collect()}
    assert got == {"a": ("Alpha", "Retail", True), "b": ("Unknown", None, False)}


def test_misaligned_year_back_after_a_gap(spark):
    series = [100] * 14
    series[5] = None
    rows = signals.yoy_misaligned_months(_kpis(spark, {"payroll": series})).collect()
    assert [(r.month, r.compared_month, r.months_apart) for r in rows] == [
        (dt.date(2021, 2, 1), dt.date(2020, 1, 1), 13)]
