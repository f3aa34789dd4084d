"""Explanations against the books, held against a plain search of every label in every text."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest
from helpers import duck

from ledgerlens.operators import fact_check
from ledgerlens.operators.contributors import CONTRIBUTOR_TOTALS_SQL
from ledgerlens.plans import anomaly_jobs
from ledgerlens.sources.store import TableStore


def plain(text: str) -> str:
    text = unicodedata.normalize("NFC", text)
    return text.replace("I", "i").replace("İ", "i").replace("ı", "i").lower()


def stands_alone(text: str, name: str) -> bool:
    at = text.find(name)
    while at >= 0:
        if not text[max(at - 1, 0):at].isalnum() and not text[at + len(name):at + len(name) + 1].isalnum():
            return True
        at = text.find(name, at + 1)
    return False


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_every_label_searched_in_every_text(spark, data_root, folder):
    con = duck(f"{data_root}/{folder}")
    causes, labels = defaultdict(set), defaultdict(set)
    for anomaly, label in con.sql(f"SELECT anomaly_id, label FROM ({CONTRIBUTOR_TOTALS_SQL})").fetchall():
        causes[anomaly].add(plain(label.strip()))
    for company, label in con.sql("""SELECT DISTINCT company_id, coalesce(nullif(customer_name, ''), nullif(description, ''), 'Unknown')
                                     FROM ledger_lines""").fetchall():
        labels[company].add(plain(label.strip()))
    expected = {}
    for highlight, anomaly, language, text, company, change in con.sql(
            "SELECT highlight_id, anomaly_id, language, text, company_id, pct_change FROM anomaly_highlights JOIN anomalies USING (anomaly_id)").fetchall():
        text = plain(text)
        up, down = "artiş" in text or "increase" in text, "azaliş" in text or "decrease" in text
        named = {name for name in labels[company] if name and stands_alone(text, name)}
        expected[highlight] = (anomaly, language, "both" if up and down else "up" if up else "down" if down else "none",
                               "up" if (change or 0) > 0 else "down" if (change or 0) < 0 else "none",
                               len(named & causes[anomaly]), len(named - causes[anomaly]))
    rows = anomaly_jobs.highlight_fact_check(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(expected)
    assert {r[0]: tuple(r[1:]) for r in rows} == expected
    assert any(e[4] + e[5] for e in expected.values())


def test_names_case_and_neighbours(spark):
    """The ledger and the explanations are made up for the test."""
    month = dt.date(2024, 5, 1)
    ledger = spark.createDataFrame(
        [("c", month, account, "Marketing", None, customer, description, Decimal(5)) for account, customer, description in [
            ("2", "IŞIK Kafe ", None), ("2", "ışık kafe", None), ("2", None, "(Reklam)"), ("2", "", ""), ("2", "Kafe", None), ("2", "  ", None)]]
        + [("c", month, "2", "Travel", None, customer, None, Decimal(5)) for customer in ("Deniz A.Ş.", "Deniz", "KAFE", "--")],
        "company_id string, month date, account_code string, account_name string, coa_name string, customer_name string, description string, amount decimal(18,2)")
    anomalies = spark.createDataFrame([(1, "c", month, "marketing", 12.5), (2, "c", month, "marketing", None)],
                                      "anomaly_id long, company_id string, month date, metric_name string, pct_change double")
    texts = ["Artış: Işık Kafe, then a DECREASE.", "unknown; x(Reklam) but Denizli", "increase by (REKLAM)", "DENİZ A.Ş.-- azalış", "", None]
    highlights = spark.createDataFrame([(i, 1 + i // 5, "tr", t) for i, t in enumerate(texts)] + [(9, 77, "tr", "Kafe")],
                                       "highlight_id long, anomaly_id long, language string, text string")
    got = fact_check.highlight_fact_check(highlights, anomalies, ledger, TableStore.for_run(spark, "fact-check-test")).collect()
    assert {r.highlight_id: tuple(r[3:]) for r in got} == {
        0: ("both", "up", 2, 0), 1: ("none", "up", 1, 0), 2: ("up", "up", 1, 0), 3: ("down", "up", 0, 3), 4: ("none", "up", 0, 0), 5: ("none", "none", 0, 0)}
