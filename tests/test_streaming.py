"""The report stream: results equal the batch jobs, and a restart neither loses nor repeats."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.operators import ingest, metrics, signals
from ledgerlens.streaming.reports import RAW_REPORTS_SCHEMA, ReportStream, report_stream_source
from test_merging_jobs import LINE, REPORT, line, payload, report

COLUMNS = [c.split()[0] for c in RAW_REPORTS_SCHEMA.split(", ")]


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_restart_continues_without_repeating(spark, data_root):
    base = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{base}/raw_reports.parquet").select(*COLUMNS)
    ledger = original = spark.read.parquet(f"{base}/ledger_lines.parquet")
    root = tempfile.mkdtemp(prefix="stream-", dir=os.environ.get("TMPDIR", "/tmp"))
    incoming, tables, checkpoint = f"{root}/incoming", f"{root}/tables", f"{root}/checkpoint"
    half = F.xxhash64("report_id") % 2 == 0
    raw.filter(half).write.parquet(incoming)
    stream = ReportStream(spark, tables, ledger)
    stream.start(report_stream_source(spark, incoming), checkpoint).awaitTermination()
    first_half = ingest.ingest_reports(raw.limit(0), raw.filter(half))
    assert _bag(stream.bronze(), ["report_id"]) == _bag(first_half, ["report_id"])

    # The rest lands; the same checkpoint resumes, then a run with nothing new changes nothing.
    raw.filter(~half).write.mode("append").parquet(incoming)
    for _ in range(2):
        resumed = ReportStream(spark, tables, ledger)
        ledger = ingest.append_transactions(raw, original)  # by the next start, the ledger holds the streamed lines too
        resumed.start(report_stream_source(spark, incoming), checkpoint).awaitTermination()
        assert _bag(resumed.bronze(), ["report_id", "status"]) == \
            _bag(ingest.ingest_reports(raw.limit(0), raw), ["report_id", "status"])
        kpis = metrics.monthly_kpis(ledger)
        key = ["company_id", "month", "metric_name", "value"]
        assert _bag(resumed.kpis(), key) == _bag(kpis, key)
        alerts = ["company_id", "month", "metric_name", "reason"]
        assert _bag(resumed.alerts(), alerts) == _bag(signals.detect_anomalies(kpis), alerts)


def test_a_batch_writes_only_the_buckets_it_changes(spark, tmp_path):
    """Two made-up companies; a late report of one of them leaves the other's state alone."""
    ledger = spark.createDataFrame([line(1, 10), line(2, 20, company="b"), line(3, 5, month=2)], LINE)
    stream = ReportStream(spark, str(tmp_path), ledger, buckets=1000)
    stream.prepare()
    late = spark.createDataFrame([report(4, 1, payload(7, month=2)), report(1, 1, payload(99))], REPORT)  # report 1 is in the ledger
    for _ in range(2):  # a batch that is replayed counts once
        stream.process_batch(late, 0)
    assert {(r.company_id, r.month.month, int(r.value)) for r in stream.kpis().collect()} == {("a", 3, 10), ("b", 3, 20), ("a", 2, 12)}
    assert {r.company_id for r in spark.read.parquet(str(tmp_path / "kpis/batch_id=0")).collect()} == {"a"}
    stream.process_batch(late.limit(0), 1)
    assert stream.kpis().count() == 3


def test_reports_of_one_file_are_parsed_by_many_tasks(spark, tmp_path):
    """Forty made-up reports that land in one file are dealt out before their payloads are read."""
    stream = ReportStream(spark, str(tmp_path), spark.createDataFrame([line(100, 1)], LINE))
    stream.prepare()
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions stay apart
    try:
        stream.process_batch(spark.createDataFrame([report(i, 1, payload(1)) for i in range(40)], REPORT).coalesce(1), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(list((tmp_path / "landed/batch_id=0").glob("*.parquet"))) == 1
    assert len(list((tmp_path / "staged_items/batch_id=0").glob("*.parquet"))) > 1
    assert {int(r.value) for r in stream.kpis().collect()} == {41}
