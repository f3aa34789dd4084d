"""Report files loaded on top of stored reports, on made-up files with worked results."""

from __future__ import annotations

import datetime as dt

from ledgerlens.operators import ingest
from ledgerlens.plans import runs
from ledgerlens.plans.file_drop import file_drop_load
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import LedgerTables
from test_merging_jobs import LINE, REPORT, line, payload, report

COMPANY = "company_id string, name string, business_model string, created_at timestamp"
MANIFEST = "path string, report_id bigint, company_id string, period_start date, period_end date, ingested_at timestamp"


def write_files(spark, folder, reports: list):
    """One file per made-up report, and the manifest."""
    entries = []
    for report_id, company, start, end, text, ingested_at, _ in reports:
        path = folder / f"rapor {report_id}.json"
        path.write_text(text, encoding="utf-8")
        entries.append((str(path), report_id, company, start, end, ingested_at))
    return spark.createDataFrame(entries + [(str(folder / "absent.json"), 99, *entries[0][2:])], MANIFEST)


def test_outcome_of_every_file(spark, tmp_path):
    (tmp_path / "files").mkdir()
    stored = [report(1, 1, "broken", "error"), report(2, 2, payload(1), month=4)]
    arriving = [report(3, 5, payload(7)), report(4, 5, payload(1, 2), month=5), report(5, 4, "{broken", month=5), report(6, 5, payload(1, 2), month=6),
                report(7, 5, payload(9), month=6), report(8, 5, payload(1, 2, 3), company="b"), report(9, 5, payload(4), month=7)]
    manifest = write_files(spark, tmp_path / "files", arriving + [stored[1]])
    ledger = spark.createDataFrame([line(9, 4, month=7)], LINE)
    companies = spark.createDataFrame([("a", "Acme", None, dt.datetime(2024, 1, 1))], COMPANY)
    first = TableStore(spark, str(tmp_path / "first"))
    got = {r.report_id: tuple(r)[1:] for r in file_drop_load(
        spark, str(tmp_path / "files"), manifest, spark.createDataFrame(stored, REPORT), ledger, companies, first).collect()}
    assert got == {2: ("a", "already_stored", 0), 3: ("a", "already_stored", 0), 4: ("a", "repeated", 0), 5: ("a", "invalid", 0),
                   6: ("a", "loaded", 2), 7: ("a", "repeated", 0), 8: ("b", "loaded", 3), 9: ("a", "loaded", 0)}
    assert {r.report_id: r.status for r in first.read("raw_reports").collect()} == {
        1: "error", 2: "pending", 5: "error", 6: "processed", 8: "processed", 9: "processed"}
    assert {r.company_id: r.name for r in first.read("companies").collect()} == {"a": "Acme", "b": "Unknown"}

    grown = ledger.unionByName(first.read("ledger_lines_added"))
    assert grown.count() == 6
    again = file_drop_load(spark, str(tmp_path / "files"), manifest, first.read("raw_reports"), grown, first.read("companies"),
                           TableStore(spark, str(tmp_path / "second"))).collect()
    assert {(r.outcome, r.lines_added) for r in again} == {("already_stored", 0)} and len(again) == 8


def test_file_load_on_stored_reports_names_companies(spark, sf001, tmp_path):
    (tmp_path / "files").mkdir()
    named = '{"data": {"companyInfo": {"companyName": "Made-up Ltd"}, "reportData": []}}'
    stored = spark.createDataFrame([report(1, 1, payload(5))], REPORT)
    manifest = write_files(spark, tmp_path / "files", [report(2, 2, payload(6)), report(3, 3, named, month=4)])
    t, store = LedgerTables(spark, sf001), TableStore(spark, str(tmp_path / "store"))
    ledger = spark.createDataFrame([line(7, 8)], LINE)
    none = spark.createDataFrame([], COMPANY)
    runs.file_load(spark, str(tmp_path / "files"), manifest, none, ledger, t.anomalies.limit(0), t.anomaly_contributors.limit(0), store,
                   stored_reports=stored).collect()
    assert {r.report_id for r in store.read("raw_reports").collect()} == {1, 3}  # report 2's period is stored
    assert [(r.company_id, r.name) for r in store.read("companies").collect()] == [("a", "Made-up Ltd")]
    assert store.read("ledger_lines_added").count() == 0
    assert ingest.loaded_report_ids(ledger).count() == 1
