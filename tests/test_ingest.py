"""Report loading: validation, typing and the load jobs, checked against plain Python rules."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from helpers import  norm
from ledgerlens.operators import ingest, metrics

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _raw(data_root, folder):
    return pq.read_table(f"{data_root}/{folder}/raw_reports.parquet").to_pylist()


def test_fixture_payload(spark):
    # Made-up report for the test: a bakery's card and shop takings, an accountant and a van.
    def item(code, account, name, day, amount, customer=None):
        return {"accountCode": code, "accountName": account, "code": "x", "name": name, "description": "till",
                "receiptDate": day, "amount": amount, "customerName": customer}

    items = [item("1.1.1", "Local Sales", "TAKINGS", "2023-04-02", 812.5, "Corner cafe"),
             item("1.1.1", "Cakes", "TAKINGS", "2023-04-19T08:00:00", "1187.25"),
             item("2.5.2", "Bookkeeper", "MALI DANISMANLIK", "2023-04-30", 640),
             item("9.9.9", "Van", "FUEL", "2023-04-11", 75.1)]
    payload = json.dumps({"data": {"companyInfo": {"companyName": "Bakery", "companyDesciption": "",
                                                   "businessModelName": "Retail"}, "reportData": items},
                          "isSuccess": True, "statusCode": 200})
    raw = spark.createDataFrame([(1, "c1", payload)], "report_id bigint, company_id string, payload string")
    lines = ingest.normalize_transactions(raw)
    assert lines.count() == 4
    assert {r.month.isoformat() for r in lines.collect()} == {"2023-04-01"}
    kpis = {(r.metric_name): float(r.value) for r in metrics.monthly_kpis(lines).collect()}
    assert kpis == {"net_sales": 1999.75, "local_sales": 812.5, "advisory_expense": 640.0}


@pytest.mark.parametrize("item,expected", [
    ({"receiptDate": "2022-12-31T00:00:00", "amount": 1}, ("2022-12-31", "2022-12-01", "", "", "", "1.00")),
    ({"receiptDate": "2022-02-01", "amount": 1}, ("2022-02-01", "2022-02-01", "", "", "", "1.00")),
    ({"receiptDate": "2022-3-5T14:30:00+03:00", "amount": 0}, ("2022-03-05", "2022-03-01", "", "", "", "0.00")),
    ({"accountCode": "1.2.1", "accountName": "Returns (-)", "receiptDate": "", "amount": -5000},
     ("2025-01-15", "2025-01-01", "1.2.1", "Returns (-)", "", "-5000.00")),
    ({"receiptDate": None, "amount": "12.345"}, ("2025-01-15", "2025-01-01", "", "", "", "12.35")),
    ({"receiptDate": "2022-01-01", "amount": "-0.005"}, ("2022-01-01", "2022-01-01", "", "", "", "-0.01")),
    ({"receiptDate": "2022-01-01", "amount": ""}, ("2022-01-01", "2022-01-01", "", "", "", "0.00")),
])
def test_item_defaults(spark, item, expected):
    payload = json.dumps({"data": {"reportData": [item]}})
    raw = spark.createDataFrame([(1, "c", payload)], "report_id bigint, company_id string, payload string")
    r = ingest.normalize_transactions(raw).collect()[0]
    assert (r.tx_date.isoformat(), r.month.isoformat(), r.account_code, r.account_name, r.description,
            str(r.amount)) == expected


@pytest.mark.parametrize("payload,reason", [
    ('{"data": {"reportData": [{"accountCode": null, "amount": 1}]}}', "null_account"),
    ('{"data": {"reportData": [{"receiptDate": "2022-02-30", "amount": 1}]}}', "bad_date"),
    ('{"data": {"reportData": [{"receiptDate": "15.11.2024", "amount": 1}]}}', "bad_date"),
    ('{"data": {"reportData": [{"amount": "1,5"}]}}', "bad_amount"),
    ('{"data": {"reportData": [{"amount": "12.500,00 TL"}]}}', "bad_amount"),
    ('{"data": {"reportData": [{"amount": true}]}}', "bad_amount"),
    ('{"data": {"reportData": [1]}}', "not_object"),
    ('{"data": {"reportData": [{"amo', "bad_json"),
    ('{"data": null, "isSuccess": false}', "no_data"),
    ('{"data": [], "isSuccess": false}', "no_data"),
])
def test_invalid_report_is_error_and_others_load(spark, payload, reason):
    good = json.dumps({"data": {"reportData": [{"amount": 5, "receiptDate": "2022-01-02"}]}})
    raw = spark.createDataFrame([(1, "c", payload, "pending"), (2, "c", good, "pending"),
                                 (3, "c", '{"data": {"reportData": []}}', "pending")],
                                "report_id bigint, company_id string, payload string, status string")
    q = {r.report_id: r.reason for r in ingest.report_validation_quarantine(raw).collect()}
    assert q == {1: reason}
    empty_ledger = spark.createDataFrame([], ingest.normalize_transactions(raw).schema)
    out = {r.report_id: (r.status, r.lines_added) for r in
           ingest.normalize_pending_reports(raw, empty_ledger).collect()}
    assert out == {1: ("error", 0), 2: ("processed", 1), 3: ("processed", 0)}


def test_append_is_idempotent(spark, data_root):
    t = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{t}/raw_reports.parquet")
    ledger = spark.read.parquet(f"{t}/ledger_lines.parquet")
    once = ingest.append_transactions(raw, ledger).cache()
    twice = ingest.append_transactions(raw, once)
    assert once.count() == twice.count()
    assert once.count() >= ledger.count()


@pytest.mark.parametrize("payload,reason", [
    ('{"data": {"reportData": []}} <html>oops', "bad_json"), ('{"data": {"reportData": []}}, 1', "bad_json"), ("", "bad_json"),
    ('{"data": {"reportData": [{"receiptDate": "2022-001-02"}]}}', "bad_date"), (' {"data": {"reportData": []}} ', None)])
def test_whole_payload_must_be_json(spark, payload, reason):
    raw = spark.createDataFrame([(1, "c1", payload)], "report_id bigint, company_id string, payload string")
    assert [r.reason for r in ingest.report_validation_quarantine(raw).collect()] == ([reason] if reason else [])


def test_company_block_of_oversized_reports(spark):
    from pyspark.sql import functions as F

    long_item = '"reportData": [{"description": "%s"}]'
    payloads = [  # made-up company blocks: company, start of the payload, end of the payload
        ("a", '{"data": {"companyInfo": {"companyName": "Old", "businessModelName": "Shop"}, ', "}}"),
        ("a", '{"data": {"companyInfo": {"companyName": "New", "businessModelName": ""}, ', "}}"),
        ("a", '{"data": {"companyInfo": {"companyName": "Cut off"}, ', "}"),
        ("b", '{"data": {"companyInfo": {"companyName": 5, "businessModelName": "Café"}, ', "}}"),
        ("b", '{"data": {"companyInfo": "none", ', "}}"),
        ("b", '{"data": {', "}}"),
    ]
    rows = [(i, c, start + long_item.split("%s")[0], long_item.split("%s")[1] + end) for i, (c, start, end) in enumerate(payloads)]
    raw = spark.createDataFrame(rows, "report_id long, company_id string, start string, end string").repartition(3).select(
        "report_id", "company_id", F.timestamp_seconds("report_id").alias("ingested_at"),
        F.concat("start", F.expr("repeat('x', if(report_id = 0, 1, 21000000))"), "end").alias("payload"))
    companies = spark.createDataFrame([("a", "Unknown", "Kept"), ("b", "Stored", None)], "company_id string, name string, business_model string")
    got = ingest.enrich_companies(companies, raw).collect()
    assert {tuple(r) for r in got} == {("a", "New", "Kept"), ("b", "Stored", "Café")}
