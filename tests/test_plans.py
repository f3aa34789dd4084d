"""Plan shape: one ledger scan for all KPIs, one window node for all signals, no Python on
the ledger path, filters and column pruning reaching the scan."""

from __future__ import annotations

import contextlib
import io

from ledgerlens.operators import contributors, ingest, metrics, quality, signals
from ledgerlens.sources.store import TableStore


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _ledger(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/ledger_lines.parquet")


def test_all_kpis_come_from_one_scan(spark, data_root):
    plan = _plan(metrics.monthly_kpis(_ledger(spark, data_root)))
    assert plan.split("\n\n")[0].count("Scan parquet") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_signals_share_one_window(spark, data_root):
    kpis = metrics.monthly_kpis(_ledger(spark, data_root))
    tree = _plan(signals.detect_anomalies(kpis)).split("\n\n")[0]
    assert tree.count("Window (") == 1
    assert tree.count("Exchange (") == 2  # the KPI aggregate and the series partitioning


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = metrics.kpis_for_month(metrics.monthly_kpis(_ledger(spark, data_root)), "2024-09-01")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(month), EqualTo(month,2024-09-01)]" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "source_report_id" not in read and "tx_date" not in read


def test_evidence_is_limited_before_the_shuffle(spark, data_root):
    ledger = _ledger(spark, data_root)
    anomalies = spark.read.parquet(f"{data_root}/sf0.001/anomalies.parquet")
    tree = _plan(contributors.evidence_transactions(anomalies, ledger, 5)).split("\n\n")[0]
    limit_at = tree.index("WindowGroupLimit")
    assert tree.count("WindowGroupLimit") == 2
    assert "Exchange" in tree[limit_at:]
    assert "PythonUDF" not in tree


def test_rows_stored_once_are_not_shuffled_by_the_audit(spark, tmp_path):
    row = dict.fromkeys(ingest.LEDGER_COLUMNS, "CAST('x' AS STRING)") | {"source_report_id": "id % 9", "line_no": "1", "amount": "1.00"}
    lines = spark.range(10).selectExpr(*[f"{value} AS {name}" for name, value in row.items()])
    lines.write.parquet(str(tmp_path / "lines"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # how tables too large to send are joined
    try:
        found = quality.duplicate_line_audit(spark.read.parquet(str(tmp_path / "lines")), TableStore(spark, str(tmp_path / "store")))
        tree = _plan(found).split("\n\n")[0]
        assert [(r.source_report_id, r.copies) for r in found.collect()] == [(0, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin LeftSemi" in tree and "SortMergeJoin" not in tree
