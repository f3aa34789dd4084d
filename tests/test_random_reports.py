"""Randomized reports: the Spark loader agrees with the plain-Python rules on every one."""

from __future__ import annotations

import json
import random
from collections import Counter

from helpers import norm
from ledgerlens.operators import ingest
from report_rules import load_report

KEYS = ["accountCode", "accountName", "code", "name", "description", "receiptDate", "amount", "customerName"]


def _value(rng: random.Random, key: str):
    """A made-up field value for the test, including malformed ones."""
    if key == "receiptDate":
        return rng.choice(["2024-10-05T00:00:00", "2024-10-05", "2024-1-5T14:30:00+03:00", "", None,
                           "2024-02-30", "15.11.2024", "2023-12-31", "2024-13-01", "abc", 20240101])
    if key == "amount":
        return rng.choice([0, 12, -5000, 1.255, -0.005, 123456.785, "12.5", "-7", "", None, "1,5",
                           "12.500,00 TL", ".5", "5.", True, [1], {"v": 1}, 99999999.999])
    if key in ("accountCode", "accountName"):
        return rng.choice(["1.1.1", "Local Sales", "", "Advisory ", "Danışmanlık", None, 7])
    return rng.choice(["x", "", None, "Müşteri Ş", "Consultant X", "ȧb"])


def _report(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.05:
        return '{"data": {"reportData": [{"amount": 1'
    if kind < 0.1:
        return json.dumps({"data": None, "isSuccess": False})
    items = []
    for _ in range(rng.randint(0, 6)):
        if rng.random() < 0.05:
            items.append(rng.choice([1, "text", None, [1, 2]]))
            continue
        item = {k: _value(rng, k) for k in KEYS if rng.random() < 0.85}
        items.append(item)
    body = {"data": {"companyInfo": {"companyName": "Test"}, "reportData": items}}
    return json.dumps(body, ensure_ascii=rng.random() < 0.5)


def test_random_reports_agree_with_rules(spark):
    rng = random.Random(20240915)
    rows = [(i, "c", _report(rng)) for i in range(400)]
    raw = spark.createDataFrame(rows, "report_id bigint, company_id string, payload string")
    expected_q, expected_lines = {}, Counter()
    cols = ["line_no", "tx_date", "account_code", "account_name", "coa_code", "coa_name", "description",
            "customer_name", "amount"]
    for rid, _, payload in rows:
        reason, line_no, items = load_report(payload)
        if reason:
            expected_q[rid] = (reason, line_no)
        else:
            for it in items:
                expected_lines[(rid,) + tuple(norm(it[c]) for c in cols)] += 1
    got_q = {r.report_id: (r.reason, r.line_no) for r in ingest.report_validation_quarantine(raw).collect()}
    assert got_q == expected_q
    got_lines = Counter((r.source_report_id,) + tuple(norm(r[c]) for c in cols)
                        for r in ingest.normalize_transactions(raw).collect())
    assert got_lines == expected_lines
