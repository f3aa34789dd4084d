"""Month views, executive reports and their files on small made-up tables with worked results."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from urllib.parse import unquote

import pytest

from ledgerlens.functions.display import file_slug, signal_text
from ledgerlens.plans import narrative_jobs, runs
from pyspark.sql import functions as F
from test_file_loads import COMPANY
from test_merging_jobs import LINE, REPORT, line, payload, report

ANOMALY = ("anomaly_id bigint, company_id string, month date, metric_name string, prev_value decimal(18,2), curr_value decimal(18,2), pct_change double, "
           "severity_score double, status string, meta struct<detection_reason:string,yoy_value:decimal(18,2),yoy_pct:double,rolling_3m_avg:double,"
           "rolling_pct:double,zscore:double>, created_at timestamp")
CONTRIBUTOR = "contributor_id bigint, anomaly_id bigint, label string, amount decimal(18,2), share_of_total double"
HIGHLIGHT = "highlight_id bigint, anomaly_id bigint, language string, text string, created_at timestamp"
REPLY = "reply_id bigint, kind string, anomaly_id bigint, company_id string, month date, reply string, error string, replied_at timestamp"
WHY = "reply_id bigint, anomaly_id bigint, reply string, error string, replied_at timestamp"
FEB, MARCH, NOW = dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.datetime(2024, 6, 1)
#: A made-up answer of the model, in a fence and with only the Turkish half filled.
ANSWER = "```json\n" + json.dumps({
    "report_tr": {"title": "Mart", "overview": "Maaşlar arttı.", "action_recommendations": ["Bordroyu | denetleyin"],
                  "anomalies": [{"metric": "personel giderleri", "change": "%150", "why_anomaly": "ortalama\naşıldı", "root_cause": "Ali"}]},
    "report_en": None, "narrative_tr": "Özet.", "narrative_en": None}, ensure_ascii=False) + "\n```"


@pytest.fixture
def base(spark, tmp_path):
    """Payroll of company a rises from 100 to 250; b is not registered and the model failed on it."""
    meta = ("rolling", None, None, 100.0, 150.0, 0.0)
    customers = lambda row, name: (*row[:10], name, row[11])
    tables = {
        "companies": ([("a", "Acme & Oğlu", "retail", NOW)], COMPANY),
        "raw_reports": ([report(7, 1, payload(1)), report(8, 2, payload(1)), report(9, 1, payload(1), company="c")], REPORT),
        "ledger_lines": ([customers(line(1, 100, month=2), "Ali"), customers(line(2, 200), "Ali"), customers(line(3, 50), "Bo"),
                          line(4, 30, company="b")], LINE),
        "anomalies": ([(1, "a", MARCH, "payroll", Decimal(100), Decimal(250), 150.0, 66.666, "open", meta, NOW),
                       (2, "b", MARCH, "payroll", None, Decimal(30), None, 20.0, "muted", None, NOW)], ANOMALY),
        "anomaly_contributors": ([(1, 1, "Bo", Decimal(50), 0.2), (2, 1, "Ali", Decimal(200), 0.8)], CONTRIBUTOR),
        "anomaly_highlights": ([(1, 1, "tr", "Zam yapıldı", NOW)], HIGHLIGHT),
        "model_replies": ([(1, "executive", None, "a", MARCH, "older", None, NOW), (2, "executive", None, "a", MARCH, ANSWER, None, NOW),
                           (3, "executive", None, "b", MARCH, None, "timeout", NOW)], REPLY),
        "detection_replies": ([(1, 1, " It rose. ", None, NOW), (2, 2, None, "timeout", NOW)], WHY),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_anomaly_details(spark, base):
    got = {r.anomaly_id: r.asDict(recursive=True) for r in narrative_jobs.anomaly_details(spark, base).collect()}
    a, b = got[1], got[2]
    assert (a["prev_value"], a["curr_value"], a["prev_formatted"], a["curr_formatted"], a["pct_change"], a["severity_score"]) == (
        100.0, 250.0, "100 TL", "250 TL", 150.0, 66.7)
    assert a["detection"] == {"reason": "rolling", "yoy_value": None, "yoy_pct": None, "rolling_3m_avg": 100.0, "rolling_pct": 150.0,
                              "zscore": None, "reasoning": None}
    assert a["contributors"] == [{"label": "Ali", "amount": 200.0, "amount_formatted": "200 TL", "share_pct": 80.0},
                                 {"label": "Bo", "amount": 50.0, "amount_formatted": "50 TL", "share_pct": 20.0}]
    assert a["highlights"] == {"tr": "Zam yapıldı", "en": None}
    assert [(e["date"], e["customer_name"], e["amount"]) for e in a["evidence_sample"]] == [("2024-03-05", "Ali", 200.0), ("2024-03-05", "Bo", 50.0)]
    assert (b["prev_formatted"], b["contributors"], len(b["evidence_sample"]), b["status"]) == ("-", [], 1, "muted")


def test_month_documents_and_their_export(spark, base):
    docs = {(r.company_id, r.month): r.asDict(recursive=True) for r in narrative_jobs.month_view_documents(spark, base).collect()}
    assert docs.keys() == {("a", FEB), ("a", MARCH), ("b", MARCH)}
    march = docs["a", MARCH]
    assert march["company"] == {"id": "a", "name": "Acme & Oğlu", "business_model": "retail"} and march["month_label_tr"] == "Mart 2024"
    assert march["summary"] == {"total_metrics": 1, "total_anomalies": 1, "positive_anomalies": 1, "negative_anomalies": 0}
    assert [(m["metric_name"], m["prev_value"], m["curr_value"], m["pct_change"], m["is_anomalous"]) for m in march["metrics_overview"]] == [
        ("payroll", 100.0, 250.0, 150.0, True)]
    assert [x["anomaly_id"] for x in march["anomalies"]] == [1] and march["executive_report"]["report_tr"]["title"] == "Mart"
    assert docs["a", FEB]["anomalies"] == [] and docs["a", FEB]["executive_report"] is None
    assert docs["b", MARCH]["company"]["name"] == "Unknown" and docs["b", MARCH]["summary"]["negative_anomalies"] == 1
    exported = narrative_jobs.export_month_views(spark, base)
    assert {(r.company_id, r.month): r.asDict(recursive=True) for r in exported.collect()} == docs
    text = "".join(r.value for r in spark.read.text(exported.inputFiles()).collect())
    assert "Acme & Oğlu" in text and '"business_model":null' in text


def test_executive_reports(spark, base):
    a, b = narrative_jobs.executive_reports(spark, base).orderBy("company_id").collect()
    assert (a.report_tr.overview, a.report_en, a.narrative_tr, a.error) == ("Maaşlar arttı.", None, "Özet.", None)
    assert (b.company_name, b.error, b.report_en.anomalies, b.narrative_en) == ("Unknown", "timeout", [], None) and "1" in b.report_en.overview


def test_report_pages_and_files(spark, base):
    pages = {(r.company_id, r.language): r.markdown for r in narrative_jobs.render_reports(spark, base).collect()}
    assert pages["a", "tr"] == """# Mart

Maaşlar arttı.

| | Kalem | Hareket | Uyarıyı veren |
|--:|---|---|---|
| 1 | personel giderleri | %150 | ortalama aşıldı |

1. Ali

Bu hafta yapılacaklar:

- [ ] Bordroyu / denetleyin

Özet.

*Kaynak: genel muhasebe kayıtları*
"""
    assert pages["a", "en"] == "No English text was prepared.\n" and len(pages) == 4
    files = {(r.company_id, r.language): (r.file_name, r.path) for r in narrative_jobs.export_reports(spark, base).collect()}
    assert files["a", "tr"][0] == "report_acme___oğlu_2024-03_tr.md" and files["b", "en"][0] == "report_unknown_2024-03_en.md"
    written = {unquote(r.file.split("/file_name=")[1].split("/")[0]): r.value for r in spark.read.text(
        files["a", "tr"][1].split("/company_id=")[0], wholetext=True).select("value", F.col("_metadata.file_path").alias("file")).collect()}
    assert written["report_acme___oğlu_2024-03_tr.md"].strip() == pages["a", "tr"].strip()
    latest = narrative_jobs.latest_month_reports(spark, base).collect()
    assert {(r.company_id, r.month, r.language) for r in latest} == {(c, MARCH, lang) for c in "ab" for lang in ("tr", "en")}


def test_why_anomalies_were_flagged(spark, base):
    got = {r.anomaly_id: (r.source, r.explanation_en.strip(), r.explanation_tr.strip()) for r in narrative_jobs.detection_explanations(spark, base).collect()}
    assert got[1] == ("model", "It rose.", "It rose.")
    assert got[2][0] == "template" and "not stored" in got[2][1]


def test_run_summary(spark, base):
    got = {r.company_id: tuple(r)[1:] for r in runs.run_summary(spark, base).collect()}
    assert got == {"a": (2, 3, 2, 1, 2, 1), "b": (0, 1, 1, 1, 0, 0), "c": (1, 0, 0, 0, 0, 0)}


def test_signal_and_file_texts(spark):
    row = spark.createDataFrame([(12.345, None, "Çelik A.Ş. / Oğlu-2")], "x double, y double, name string").select(
        signal_text(F.col("x")), signal_text(F.col("x"), 2, ""), signal_text(F.col("y")), file_slug(F.col("name"))).first()
    assert tuple(row) == ("12.3%", "12.34", "N/A", "çelik_a_ş____oğlu-2")
