"""Merges and loads on small made-up tables with worked results."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import report_json
from ledgerlens.plans import merge_jobs
from ledgerlens.sources.months import MonthlyTable
from ledgerlens.sources.store import TableStore

REPORT = ("report_id bigint, company_id string, period_start date, period_end date, payload string, "
          "ingested_at timestamp, status string")
LINE = ("source_report_id bigint, line_no int, company_id string, tx_date date, month date, account_code string, account_name string, "
        "coa_code string, coa_name string, description string, customer_name string, amount decimal(18,2)")
REQUEST = "request_id bigint, company_id string, period_start date, period_end date, force_refresh boolean, requested_at timestamp"


def payload(*amounts: float, month: int = 3) -> str:
    """A made-up report with one payroll line per amount."""
    items = [{"accountCode": "2.1", "accountName": "Payroll", "receiptDate": f"2024-{month:02}-05", "amount": a} for a in amounts]
    return json.dumps({"data": {"reportData": items}})


def report(report_id: int, day: int, text: str, status: str = "pending", company: str = "a", month: int = 3) -> tuple:
    start = dt.date(2024, month, 1)
    return report_id, company, start, start + dt.timedelta(days=27), text, dt.datetime(2024, 6, day), status


def line(report_id: int, amount: int, company: str = "a", month: int = 3) -> tuple:
    day = dt.date(2024, month, 5)
    return report_id, 1, company, day, day.replace(day=1), "2.1", "Payroll", "", "", "", None, Decimal(amount)


@pytest.fixture
def folder(spark, tmp_path):
    """Writes made-up tables to a folder of their own: ``folder(raw_reports=(rows, schema), ...)``."""
    def write(**tables) -> str:
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_forced_refresh_loads_the_surviving_report_only(spark, folder):
    request = (1, "a", dt.date(2024, 3, 1), dt.date(2024, 3, 28), True, dt.datetime(2024, 7, 1))
    base = folder(raw_reports=([report(1, 1, payload(100)), report(2, 2, payload(70), "error")], REPORT),
                  ledger_lines=([line(9, 5, month=2)], LINE), period_requests=([request], REQUEST))
    got = {(r.month.month, r.metric_name): (r.value, r.from_incoming) for r in merge_jobs.upsert_kpis(spark, base).collect()}
    assert got == {(3, "payroll"): (Decimal(70), True), (2, "payroll"): (Decimal(5), True)}


@pytest.mark.parametrize("text, whole", [
    ('{"data": {"reportData": []}}', True), ('{"data": null},0] <html>oops', False), ('{"data": 1},0', False), ('{"data": 1}]', False),
    ('{"data": 1},"end":0} <html>oops', False), ('{"data": 1', False), ("", False), (" [1, 2] ", True), ("1,2", False)])
def test_text_after_a_json_value_is_an_error(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(
        report_json.strict_json(F.col("t")).isNotNull().alias("small"), report_json.is_whole_json(F.col("t")).alias("oversized")).first()
    assert tuple(row) == (whole, whole)


def test_months_are_replaced_again_and_emptied(spark, tmp_path):
    march, april, may = (dt.date(2024, m, 1) for m in (3, 4, 5))
    base = spark.createDataFrame([(march, 1), (april, 2), (may, 3)], "month date, n int")
    table = MonthlyTable(TableStore(spark, str(tmp_path)), "t", base)
    table.replace([march, april], spark.createDataFrame([(march, 10), (march, 11), (april, 20)], "month date, n int"))
    now = table.replace([april], table.read().filter("month = '2024-04-01' and n < 20"))
    assert sorted(r.n for r in now.collect()) == [3, 10, 11]
    assert sorted(r.n for r in table.replace([april], now.limit(0)).collect()) == [3, 10, 11]
    assert sorted(r.n for r in table.replace([may, april], now.filter("n = 10").withColumn("month", F.lit(april))).collect()) == [10, 10, 11]


def test_only_months_with_changed_rows_are_written(spark, tmp_path):
    base = spark.createDataFrame([(dt.date(2024, m, 1), m, None) for m in range(1, 7)], "month date, n int, note string")
    store = TableStore(spark, str(tmp_path))
    merged = base.withColumn("n", F.when(F.col("n") == 4, 40).otherwise(F.col("n"))).filter("n != 6")
    table = merge_jobs.replace_changed_months(MonthlyTable(store, "t", base), merged)
    assert sorted(r.n for r in table.collect()) == [1, 2, 3, 5, 40]
    assert sorted(r.month.month for r in store.read("t_replaced").collect()) == [4, 6]
