"""Derived queries checked against plain-Python versions over the test tables."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlens.operators import ingest, insights, merges, metrics, quality
from ledgerlens.operators.ordering import with_global_position
from ledgerlens.plans import merge_jobs, narrative_jobs, review_jobs, runs

FOLDERS = ["sf0.001", "odd"]


def _rows(data_root, folder, table):
    return pq.read_table(f"{data_root}/{folder}/{table}.parquet").to_pylist()


def _py_parse(reply):
    if reply is None:
        return None, None
    t = reply.strip()
    if t.startswith("```"):
        parts = t.split("```")
        t = parts[1]
        if t.startswith("json"):
            t = t[4:]
    try:
        obj = json.loads(t)
    except ValueError:
        obj = None
    if isinstance(obj, dict):
        return (obj.get("tr_explanation") or "" if obj.get("tr_explanation") is not None else "",
                obj.get("en_explanation") if obj.get("en_explanation") is not None else "")
    return t, ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_highlights_matches_python(spark, data_root, folder):
    expected = {}
    for r in _rows(data_root, folder, "model_replies"):
        if r["kind"] != "highlight":
            continue
        tr, en = _py_parse(r["reply"])
        expected[r["reply_id"]] = (tr, en, r["error"] if r["reply"] is None else None)
    got = {r.reply_id: (r.tr_text, r.en_text, r.error)
           for r in narrative_jobs.parse_highlights(spark, f"{data_root}/{folder}").collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_highlights_matches_python(spark, data_root, folder):
    anomalies = {r["anomaly_id"] for r in _rows(data_root, folder, "anomalies")}
    latest = {}
    for r in _rows(data_root, folder, "model_replies"):
        if r["kind"] == "highlight" and r["anomaly_id"] in anomalies:
            k = (r["replied_at"], r["reply_id"])
            if r["anomaly_id"] not in latest or k > latest[r["anomaly_id"]][0]:
                latest[r["anomaly_id"]] = (k, r["reply"])
    table = {(r["anomaly_id"], r["language"]): r["text"] for r in _rows(data_root, folder, "anomaly_highlights")}
    for aid, (_, reply) in latest.items():
        tr, en = _py_parse(reply)
        for lang, text in (("tr", tr), ("en", en)):
            if text:
                table[(aid, lang)] = text
    got = {(r.anomaly_id, r.language): r.text
           for r in merge_jobs.upsert_highlights(spark, f"{data_root}/{folder}").collect()}
    assert got == table


def test_global_position_matches_sort(spark):
    from pyspark.sql import functions as F

    df = spark.range(0, 5000).select((F.col("id") % 37).alias("g"), F.col("id"))
    out = with_global_position(df.repartition(7), [F.col("g").desc(), F.col("id").asc()]).collect()
    expected = sorted(((r.g, r.id) for r in out), key=lambda x: (-x[0], x[1]))
    got = sorted(out, key=lambda r: r.position)
    assert [(r.g, r.id) for r in got] == expected
    assert [r.position for r in got] == list(range(1, 5001))


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_counterparties_close_to_exact(spark, data_root, folder):
    exact = defaultdict(set)
    lines = Counter()
    for r in _rows(data_root, folder, "ledger_lines"):
        label = r["customer_name"] or r["description"] or "Unknown"
        exact[(r["company_id"], r["month"])].add(label)
        lines[(r["company_id"], r["month"])] += 1
    got = review_jobs.approx_distinct_counterparties(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(exact)
    for r in got:
        n = len(exact[(r.company_id, r.month)])
        assert r.lines == lines[(r.company_id, r.month)]
        if n < 50:
            assert r.distinct_labels == n
        else:
            assert abs(r.distinct_labels - n) <= 0.1 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_peer_percentiles_within_rank_bound(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    kpis = metrics.monthly_kpis(spark.read.parquet(f"{base}/ledger_lines.parquet")).collect()
    models = {r["company_id"]: r["business_model"] for r in _rows(data_root, folder, "companies")}
    groups = defaultdict(list)
    for k in kpis:
        groups[(k.metric_name, k.month, models.get(k.company_id))].append(k.value)
    for r in review_jobs.peer_kpi_percentiles(spark, base).collect():
        vals = sorted(groups[(r.metric_name, r.month, r.business_model)])
        n = len(vals)
        assert r.companies == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_mute_likelihood_matches_python(spark, data_root, folder):
    anomalies = _rows(data_root, folder, "anomalies")
    latest = {}
    for u in _rows(data_root, folder, "status_updates"):
        k = (u["updated_at"], u["update_id"])
        if u["anomaly_id"] not in latest or k > latest[u["anomaly_id"]][0]:
            latest[u["anomaly_id"]] = (k, u["status"].strip().lower())
    outcome = {a["anomaly_id"]: latest[a["anomaly_id"]][1] if a["anomaly_id"] in latest
               else a["status"].strip().lower() for a in anomalies}
    tri = [a for a in anomalies if outcome[a["anomaly_id"]] in ("muted", "confirmed")]
    def muted(a):
        return 1.0 if outcome[a["anomaly_id"]] == "muted" else 0.0
    p0 = sum(map(muted, tri)) / len(tri) if tri else 0.0
    w = 5.0
    by_m, by_p = defaultdict(list), defaultdict(list)
    for a in tri:
        by_m[a["metric_name"]].append(muted(a))
        by_p[(a["company_id"], a["metric_name"])].append(muted(a))
    expected = {}
    for a in anomalies:
        if outcome[a["anomaly_id"]] != "open":
            continue
        m, p = by_m[a["metric_name"]], by_p[(a["company_id"], a["metric_name"])]
        mr = (sum(m) + w * p0) / (len(m) + w)
        expected[a["anomaly_id"]] = round((sum(p) + w * mr) / (len(p) + w), 9)
    got = {r.anomaly_id: round(r.mute_probability, 9) for r in review_jobs.mute_likelihood(spark, f"{data_root}/{folder}").collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_restatements_add_up(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{base}/raw_reports.parquet")
    ledger = spark.read.parquet(f"{base}/ledger_lines.parquet")
    rows = quality.kpi_restatements(raw, ledger).collect()
    added = ingest.new_lines(raw, ingest.pending_outcomes(raw, ledger))
    delta = {(r.company_id, r.month, r.metric_name): r.value for r in metrics.monthly_kpis(added).collect()}
    for r in rows:
        old = r.old_value or 0
        assert r.new_value - old == delta[(r.company_id, r.month, r.metric_name)]
        assert 0 <= r.late_lines


@pytest.mark.parametrize("folder", FOLDERS)
def test_backlog_run_fills_only_the_backlog(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    out = runs.contributor_backlog_run(spark, base)
    have = {r["anomaly_id"] for r in _rows(data_root, folder, "anomaly_contributors")}
    ids = {r.anomaly_id for r in out.collect()}
    assert not (ids & have)
    for r in out.groupBy("anomaly_id").agg({"share_of_total": "sum"}).collect():
        assert r[1] <= 1.0 + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_highlight_run_keeps_failures_in_backlog(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    out = runs.highlight_generation_run(spark, base).collect()
    stored = {(r["anomaly_id"], r["language"]) for r in _rows(data_root, folder, "anomaly_highlights")}
    got = {(r.anomaly_id, r.language) for r in out}
    assert stored <= got
    assert all(r.text for r in out if (r.anomaly_id, r.language) not in stored)


def test_upsert_kpis_is_idempotent(spark, data_root):
    base = f"{data_root}/sf0.001"
    out = merge_jobs.upsert_kpis(spark, base)
    keys = Counter((r.company_id, r.month, r.metric_name) for r in out.collect())
    assert max(keys.values()) == 1
    again = merges.upsert_kpis(out.drop("from_incoming"), out.filter("from_incoming").drop("from_incoming"))
    assert again.count() == out.count()


def test_insight_and_quality_shapes(spark, data_root):
    base = f"{data_root}/odd"
    rules = {r.rule for r in review_jobs.constraint_violations(spark, base).collect()}
    assert len(rules) == 11
    assert insights.REASONS == ("yoy_and_rolling", "yoy", "rolling", "zscore")


def _amount_text(a):
    from decimal import ROUND_HALF_EVEN, Decimal

    a = abs(Decimal(a))
    if a >= 1000000:
        return f"{(a / Decimal(1000000)).quantize(Decimal('0.1'), ROUND_HALF_EVEN)}M TL"
    if a >= 1000:
        return f"{(a / Decimal(1000)).quantize(Decimal('1'), ROUND_HALF_EVEN)}k TL"
    return f"{a.quantize(Decimal('1'), ROUND_HALF_EVEN)} TL"


@pytest.mark.parametrize("folder", FOLDERS)
def test_anomaly_payloads_match_python(spark, data_root, folder):
    from helpers import duck
    from ledgerlens.operators.contributors import evidence_sql

    base = f"{data_root}/{folder}"
    names = {r["company_id"]: (r["name"], r["business_model"]) for r in _rows(data_root, folder, "companies")}
    contrib = defaultdict(list)
    for c in _rows(data_root, folder, "anomaly_contributors"):
        contrib[c["anomaly_id"]].append(c)
    evidence = defaultdict(list)
    for e in duck(base).sql(evidence_sql(5)).fetchall():
        evidence[e[0]].append(e)
    got = {r.anomaly_id: r for r in narrative_jobs.anomaly_payloads(spark, base).collect()}
    anomalies = _rows(data_root, folder, "anomalies")
    assert set(got) == {a["anomaly_id"] for a in anomalies}
    for a in anomalies:
        r = got[a["anomaly_id"]]
        name, model = names.get(a["company_id"], ("Unknown", None))
        assert (r.company_name, r.business_model, r.month_text) == (name, model, a["month"].isoformat())
        assert r.prev_value == (float(a["prev_value"]) if a["prev_value"] else None)
        assert r.curr_value == float(a["curr_value"])
        cs = sorted(contrib[a["anomaly_id"]], key=lambda c: (-abs(c["amount"]), c["label"], c["contributor_id"]))
        assert [(c.label, c.amount, c.amount_formatted) for c in r.contributors] == \
            [(c["label"], float(c["amount"]), _amount_text(c["amount"])) for c in cs]
        assert all(abs(c.share_pct - x["share_of_total"] * 100) <= 0.05 + 1e-9 for c, x in zip(r.contributors, cs))
        ev = sorted(evidence[a["anomaly_id"]], key=lambda e: e[1])
        assert [(e.date, e.description, e.customer, e.amount) for e in r.evidence] == \
            [(e[2].isoformat(), e[7], e[8], float(e[9])) for e in ev]


def _fold(text):
    import unicodedata

    s = "".join(ch for ch in unicodedata.normalize("NFD", text.strip().lower()) if not unicodedata.combining(ch))
    return s.translate(str.maketrans("çğıöşü", "cgiosu"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_label_variants_match_python(spark, data_root, folder):
    per = Counter()
    for r in _rows(data_root, folder, "ledger_lines"):
        label = r["customer_name"] or r["description"] or "Unknown"
        per[(r["company_id"], r["month"], label)] += 1
    keys = defaultdict(set)
    for (c, m, label) in per:
        keys[(c, m, _fold(label))].add(label)
    expected = {(c, m, label): per[(c, m, label)] for (c, m, k), labels in keys.items() if len(labels) > 1
                for label in labels}
    got = {(r.company_id, r.month, r.label): r.lines for r in review_jobs.label_variants(spark, f"{data_root}/{folder}").collect()}
    assert got == expected
