"""Replayed detection against plain reruns, clipped loads and odd payloads."""

from __future__ import annotations

from collections import Counter

import pytest
from helpers import assert_same, duck
from pyspark.sql import functions as F

from ledgerlens.operators import ingest, metrics, signals, tuning, views
from ledgerlens.plans import narrative_jobs, review_jobs, tuning_jobs
from ledgerlens.sources.store import TableStore


def bag(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def flags(ledger):
    return {(r.company_id, r.month, r.metric_name): r.reason for r in signals.classify_anomalies(metrics.monthly_kpis(ledger)).collect()}


def test_backtest_equals_a_rerun_on_the_lines_posted_by_then(spark, sf001):
    ledger = spark.read.parquet(f"{sf001}/ledger_lines.parquet").cache()
    rows = tuning.detection_backtest(ledger).collect()
    whole = flags(ledger)
    posted = {(r[0], r[1]): r[2] for r in ledger.groupBy("company_id", "source_report_id").agg(F.max("month")).collect()}
    for company, cutoff in sorted({(r.company_id, r.cutoff_month) for r in rows})[::25][:4]:
        reports = [s for (c, s), month in posted.items() if c == company and month <= cutoff]
        then = flags(ledger.filter((F.col("company_id") == company) & F.col("source_report_id").isin(reports)))
        now = {k: v for k, v in whole.items() if k[0] == company and k[1] <= cutoff}
        expected = {(*k, "created", v) for k, v in now.items() if k not in then} | {(*k, "removed", v) for k, v in then.items() if k not in now}
        assert {(r.company_id, r.month, r.metric_name, r.change, r.reason) for r in rows
                if (r.company_id, r.cutoff_month) == (company, cutoff)} == expected
    assert rows
    ledger.unpersist()  # other tests look at plans over the same table


def test_threshold_counts(spark, sf001):
    kpis = metrics.monthly_kpis(spark.read.parquet(f"{sf001}/ledger_lines.parquet")).cache()
    found = {tuple(r)[:3]: r for r in tuning_jobs.threshold_tuning(spark, sf001).collect()}
    assert len(found) == 48
    stored = {tuple(r) for r in spark.read.parquet(f"{sf001}/anomalies.parquet").select("company_id", "month", "metric_name", "status").collect()}
    for setting in [(30.0, 25.0, 2.0), (100.0, 50.0, 4.0)]:
        flagged = [tuple(r) for r in signals.classify_anomalies(kpis, *setting).select("company_id", "month", "metric_name").collect()]
        assert tuple(found[setting])[3:] == (len(flagged), *(sum((*k, s) in stored for k in flagged) for s in ("confirmed", "muted")))
    empty = tuning.threshold_tuning(kpis.limit(0), spark.read.parquet(f"{sf001}/anomalies.parquet")).collect()
    assert len(empty) == 48 and not any(r.flagged for r in empty)
    kpis.unpersist()  # other tests look at plans over the same table


@pytest.mark.parametrize("repair", [tuning.without_copies, tuning.without_resent])
def test_repairs_join_the_ledger_once(spark, tmp_path, repair):
    """Both results of a repair, here of three made-up lines, read the lines compared before and do not look for equal ones again."""
    line = "7 AS source_report_id, id AS line_no, 'c' AS company_id, DATE'2024-01-02' AS tx_date, DATE'2024-01-01' AS month, '' AS account_code, " \
           "'' AS account_name, '' AS coa_code, '' AS coa_name, '' AS description, '' AS customer_name, 1.00BD AS amount"
    kept, _ = repair(spark.range(3).selectExpr(*line.split(", ")), TableStore(spark, str(tmp_path)))
    assert kept.count() == 3
    assert "LeftAnti" not in kept._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_double_load_repair(spark, data_root, folder):
    ledger = spark.read.parquet(f"{data_root}/{folder}/ledger_lines.parquet").select(*ingest.LEDGER_COLUMNS)
    repaired, removed = tuning.without_copies(ledger)
    assert repaired.exceptAll(ledger.distinct()).isEmpty() and ledger.distinct().exceptAll(repaired).isEmpty()
    assert removed.count() == ledger.count() - repaired.count()
    old, new = ({(r[0], r[1], r[2]): r[3] for r in metrics.monthly_kpis(x).collect()} for x in (ledger, ledger.distinct()))
    before, after = flags(ledger), flags(ledger.distinct())
    expected = {(*k, old[k], new[k], before.get(k), after.get(k)) for k in old
                if (old[k], before.get(k)) != (new[k], after.get(k))}
    assert {tuple(r) for r in tuning_jobs.double_load_repair(spark, f"{data_root}/{folder}").collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_company_lookup(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(review_jobs.company_lookup(spark, base), duck(base), views.COMPANY_LOOKUP_SQL)


def test_payloads_with_very_long_strings_load(spark):
    # Made-up payloads: a 21 MB description does not fit the usual parser.
    start = '{"data":{"reportData":[{"accountCode":"1","accountName":"a","description":"'
    tails = ['"},{"accountName":"b","amount":2.5}]}}', '"}]}} trailing', '"}]}},"more":{}']
    rows = spark.createDataFrame(list(enumerate(tails)), "report_id int, tail string").select(
        "report_id", F.lit("c").alias("company_id"), F.concat(F.lit(start), F.expr("repeat('x', 21000000)"), "tail").alias("payload"))
    outcomes = ingest.report_outcomes(ingest.exploded_items(rows.repartition(1)))
    assert bag(outcomes, "report_id", "reason", "n_items") == Counter([(0, None, 2), (1, "bad_json", 0), (2, "bad_json", 0)])


def test_every_exported_prompt_has_its_payload(spark, sf001):
    prompts = narrative_jobs.prompt_export(spark, sf001)
    assert {r.kind for r in prompts.select("kind").distinct().collect()} == {"highlight", "detection", "executive"}
    assert prompts.filter("payload is null or prompt is null").isEmpty()
    stored = {r.anomaly_id: str(r.curr_value) for r in spark.read.parquet(f"{sf001}/anomalies.parquet").collect()}
    figures = prompts.filter("kind = 'detection'").select("anomaly_id", F.get_json_object("payload", "$.curr_value")).collect()
    assert {k: float(v) for k, v in figures} == {k: float(v) for k, v in stored.items()}
