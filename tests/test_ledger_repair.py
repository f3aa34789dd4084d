"""Resent lines, level shifts and counterparty names against plain Python, on stored tables and small made-up ones."""

from __future__ import annotations

import itertools
import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from ledgerlens.operators import contributors, ingest, merges, metrics, shifts, signals, tuning
from ledgerlens.operators.counterparties import counterparty_register, one_edit_links, shared_ends
from ledgerlens.functions.catalogue import CATALOGUE
from ledgerlens.plans import anomaly_jobs, kpi_jobs, merge_jobs, tuning_jobs
from ledgerlens.sources.months import MonthlyTable
from ledgerlens.sources.store import TableStore
from test_merging_jobs import LINE, line


def test_a_line_stays_as_often_as_one_report_holds_it(spark):
    """Three made-up reports hold the same line once, three times and twice: three remain."""
    held = {1: 1, 2: 3, 3: 2}
    rows = [(r, n, *line(r, 5)[2:]) for r, count in held.items() for n in range(1, count + 1)] + [line(4, 6), (5, 1, *line(5, 5)[2:9], None, *line(5, 5)[10:])]
    remaining, resent = tuning.without_resent(spark.createDataFrame(rows, LINE))
    assert sorted((r.source_report_id, r.line_no, r.first_report_id) for r in resent.collect()) == [(2, 1, 1), (3, 1, 1), (3, 2, 2)]
    assert sorted((r.source_report_id, r.line_no) for r in remaining.collect()) == [(1, 1), (2, 2), (2, 3), (4, 1), (5, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resent_lines_match_reference_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    ledger = spark.read.parquet(f"{base}/ledger_lines.parquet").select(*ingest.LEDGER_COLUMNS).distinct()
    remaining, resent = tuning.without_resent(ledger)
    columns = ["source_report_id", "line_no", "company_id", "month", "amount", "first_report_id"]
    assert_same(resent.select(*columns), duck(base), tuning.RESENT_LINES_SQL)
    assert remaining.count() + resent.count() == ledger.count()


def test_repair_covers_pending_reports(spark, sf001):
    raw, ledger = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("raw_reports", "ledger_lines"))
    rows = {tuple(r) for r in ingest.append_transactions(raw, ledger).collect()}
    by_line, number = defaultdict(dict), Counter()
    for row in sorted(rows, key=lambda r: (r[0], r[1])):
        number[row[0], row[2:]] += 1
        by_line[row[2:], number[row[0], row[2:]]][row[0]] = row[1]
    expected = Counter((report, no, key[0][0], min(found)) for key, found in by_line.items() for report, no in found.items() if report > min(found))
    got = tuning_jobs.resent_line_repair(spark, sf001).collect()
    assert Counter((r.source_report_id, r.line_no, r.company_id, r.first_report_id) for r in got) == expected


def best_cut(values: list[int], shortest: int) -> list[int]:
    """Every cut, one by one."""
    def cost(run: list[int]) -> int:
        middle = sorted(run)[(len(run) - 1) // 2]
        return sum(abs(v - middle) for v in run)

    options, n = [], len(values)
    for runs in range(1, max(1, n // shortest) + 1):
        for starts in itertools.combinations(range(1, n), runs - 1):
            bounds = [0, *starts, n]
            if runs == 1 or all(b - a >= shortest for a, b in zip(bounds, bounds[1:])):
                total = 5 * sum(cost(values[a:b]) for a, b in zip(bounds, bounds[1:])) + (runs - 1) * cost(values)
                options.append((total, runs, bounds[:-1]))
    return min(options)[2]


def test_level_runs_equal_every_cut_tried():
    rng = random.Random(6)
    for _ in range(400):
        n, shortest = rng.randint(1, 14), rng.choice([2, 3, 6])
        levels = [rng.choice([0, 5, 40, -7])] * n
        for i in range(rng.randint(0, n)):
            levels[i] += rng.choice([0, 30])
        values = [v + rng.choice([0, 0, 1, 90]) for v in levels]
        assert shifts.level_runs(values, shortest) == best_cut(values, shortest), (values, shortest)


def test_level_shifts_of_stored_kpis(spark, sf001):
    kpis = metrics.monthly_kpis(spark.read.parquet(f"{sf001}/ledger_lines.parquet")).cache()
    series = defaultdict(list)
    for r in sorted(kpis.collect(), key=lambda r: r.month):
        series[r.company_id, r.metric_name].append((r.month, r.value))
    flagged = {tuple(r) for r in signals.detect_anomalies(kpis).select("company_id", "metric_name", "month").collect()}
    expected = set()
    for key, points in series.items():
        starts = shifts.level_runs([int(v * 100) for _, v in points])
        runs = [points[a:b] for a, b in zip(starts, [*starts[1:], len(points)])]
        level = [sorted(v for _, v in run)[(len(run) - 1) // 2] for run in runs]
        expected |= {(*key, run[0][0], old, new, len(run), sum((*key, m) in flagged for m, _ in run)) for run, old, new in zip(runs[1:], level, level[1:])}
    assert {tuple(r) for r in kpi_jobs.kpi_level_shifts(spark, sf001).collect()} == expected and expected
    assert shifts.level_shifts(kpis.limit(0), signals.detect_anomalies(kpis)).count() == 0
    kpis.unpersist()  # other tests look at plans over the same table


def expected_register(counts: dict) -> dict:
    """Counterparties by comparing all pairs of labels of a company."""
    def form(label: str) -> str:
        text = "".join(c for c in unicodedata.normalize("NFD", label) if not unicodedata.combining(c)).lower().replace("ı", "i")
        return " ".join("".join(c if c.isalnum() else " " for c in text).split())

    def near(a: str, b: str) -> bool:
        if a == b:
            return bool(a)
        a, b = sorted((a, b), key=len)
        if len(a) < 8 or len(b) - len(a) > 1:
            return False
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        if len(a) == len(b):
            return a[i + 1:] == b[i + 1:] and not (a[i] + b[i]).isdigit() and not a[i].isdigit() and not b[i].isdigit()
        return a[i:] == b[i + 1:] and not b[i].isdigit()

    group = {k: k for k in counts}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    forms = {k: form(k[1]) for k in counts}
    for a, b in itertools.combinations(counts, 2):
        if a[0] == b[0] and near(forms[a], forms[b]):
            group[root(a)] = root(b)
    members = defaultdict(list)
    for k in counts:
        members[root(k)].append(k)
    return {k: (counts[k], min((-counts[m], m[1]) for m in own)[1]) for own in members.values() for k in own}


def test_counterparties_equal_all_pairs_compared(spark, tmp_path):
    rng = random.Random(9)
    names = ["Yıldız Ticaret", "YILDIZ  TİCARET.", "Yıldız Ticaert", "Yildiz Tcaret", "Yildiz Tcare", "Depo No 1 Merkez", "Depo No 2 Merkez", "Depo No Merkez",
             "kısa ad", "kisa at", "--", "...", "", "Müşteri A.Ş.", "Musteri A S", "Musteri AS", "Musteri BS", "aaaaaaaaa", "aaaaaaaaaa", "aaaaaaaaaaab"]  # made up
    labels = names + ["".join(rng.choice("ab c1") for _ in range(rng.randint(7, 10))) for _ in range(150)]
    rows = [(*line(i, 1, company=rng.choice("xy"))[:10], rng.choice(labels) if i > 40 else labels[i % 20], line(i, 1)[11]) for i in range(700)]
    rows = [(*r[:9], r[9] or "", r[10], r[11]) for r in rows]
    counts = Counter((r[2], r[10] or r[9] or "Unknown") for r in rows)
    got = counterparty_register(spark.createDataFrame(rows, LINE), TableStore(spark, str(tmp_path)))
    assert {(r.company_id, r.label): (r.lines, r.counterparty) for r in got.collect()} == expected_register(counts)


def test_long_forms_meet_by_their_ends(spark):
    """Made-up forms with one error at any place, around lengths where the compared ends change: a few rows a form link them all."""
    texts = {n: ("abcdefghijklmnopqrstuvwxyz" * 20)[:n] for n in (8, 15, 16, 17, 32, 300)}
    forms = sorted({form for t in texts.values() for i in range(len(t)) for form in (t, t[:i] + "!" + t[i:], t[:i] + "!" + t[i + 1:])})
    df = spark.createDataFrame([(f, "c", f) for f in forms], "id string, company_id string, form string")
    assert shared_ends(df).groupBy("id").count().agg(F.max("count")).first()[0] <= 4
    links, group = one_edit_links(df).collect(), {f: f for f in forms}
    for _ in forms:
        low = {r: min(group[r.a], group[r.b]) for r in links}
        if all(group[r.a] == group[r.b] for r in links):
            break
        for r, least in low.items():
            group[r.a], group[r.b] = min(group[r.a], least), min(group[r.b], least)
    assert all(len({group[form] for i in range(n) for form in (t, t[:i] + "!" + t[i:], t[:i] + "!" + t[i + 1:])}) == 1 for n, t in texts.items())
    assert all(abs(len(r.a) - len(r.b)) <= 1 for r in links)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counterparty_register_of_the_ledger(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    label = F.coalesce(F.nullif("customer_name", F.lit("")), F.nullif("description", F.lit("")), F.lit("Unknown"))
    counts = {(r[0], r[1]): r[2] for r in spark.read.parquet(f"{base}/ledger_lines.parquet").groupBy("company_id", label).count().collect()}
    sizes = Counter(c for c, _ in counts)
    small = {c for c, n in sizes.items() if n < 400}
    got = {(r.company_id, r.label): (r.lines, r.counterparty) for r in anomaly_jobs.counterparty_register(spark, base).collect()}
    assert got.keys() == counts.keys()
    assert {k: v for k, v in got.items() if k[0] in small} == expected_register({k: n for k, n in counts.items() if k[0] in small})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_trial(spark, data_root, folder):
    """The forgiving catalogue, spelled out in plain Python for each line."""
    ledger = spark.read.parquet(f"{data_root}/{folder}/ledger_lines.parquet")

    def metrics_of(code: str, name: str, coa: str) -> set[str]:
        name, coa = (tuning.plain(x or "") for x in (name, coa))
        exact = {"local sales": "local_sales", "global sales": "global_sales", "returns (-)": "returns", "software": "software_expense",
                 "marketing": "marketing", "hospitality": "hospitality", "office rent": "office_rent", "car expenses": "car_expenses",
                 "food expenses": "food_expenses", "travel": "travel_expenses", "commision & interest income": "interest_income"}
        found = {exact[name]} if name in exact else set()
        return (found | ({"net_sales"} if code.startswith("1.1") else set()) | ({"advisory_expense"} if name == "advisory" or "danisman" in coa else set())
                | ({"payroll"} if name == "payroll" or "personnel" in name else set()))

    lines, value = Counter(), defaultdict(int)
    for r in ledger.collect():
        for metric in metrics_of(r.account_code, r.account_name, r.coa_name):
            lines[r.company_id, r.month, metric] += 1
            value[r.company_id, r.month, metric] += r.amount
    old_lines = Counter(tuple(r) for r in metrics.tag_metrics(ledger).select("company_id", "month", "metric_name").collect())
    old = {tuple(r)[:3]: r.value for r in metrics.monthly_kpis(ledger).collect()}
    new = spark.createDataFrame([(*k, v) for k, v in value.items()], "company_id string, month date, metric_name string, value decimal(18,2)")
    before, after = ({tuple(r)[:3]: r.reason for r in tuning.judged(k).collect()} for k in (metrics.monthly_kpis(ledger), new))
    expected = {(*k, old.get(k), v, before.get(k), after[k], lines[k] - old_lines[k]) for k, v in value.items()
                if (old.get(k), before.get(k)) != (v, after[k])}
    assert {tuple(r) for r in tuning_jobs.catalogue_trial(spark, f"{data_root}/{folder}").collect()} == expected and expected
    assert len(tuning.forgiving()) == len(CATALOGUE)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_anomaly_cleanup(spark, data_root, folder, tmp_path):
    source = f"{data_root}/{folder}"
    tables = ("anomalies", "anomaly_contributors", "anomaly_highlights", "ledger_lines")
    rows = {t: spark.read.parquet(f"{source}/{t}.parquet") for t in tables}
    flagged = {tuple(r) for r in signals.detect_anomalies(metrics.monthly_kpis(rows["ledger_lines"])).select("company_id", "month", "metric_name").collect()}
    fresh, stored, texts = defaultdict(set), defaultdict(set), Counter(r.anomaly_id for r in rows["anomaly_highlights"].collect())
    for r in contributors.top_contributors(rows["anomalies"], rows["ledger_lines"]).collect():
        fresh[r.anomaly_id].add(r.label)
    for r in rows["anomaly_contributors"].collect():
        stored[r.anomaly_id].add(r.label)
    expected = {}
    for a in rows["anomalies"].collect():
        outcome = "flagged" if (a.company_id, a.month, a.metric_name) in flagged else "retired" if a.status == "open" else "kept"
        changed = fresh[a.anomaly_id] != stored[a.anomaly_id]
        expected[a.anomaly_id] = outcome, changed, texts[a.anomaly_id] if outcome == "retired" or (outcome == "flagged" and changed) else 0
    spark.conf.set("spark.ledgerlens.storeRoot", str(tmp_path / "runs"))
    try:
        assert {r.anomaly_id: tuple(r)[1:] for r in merge_jobs.anomaly_cleanup_run(spark, source).collect()} == expected
    finally:
        spark.conf.unset("spark.ledgerlens.storeRoot")

    # A second run over the written tables retires nothing and drops nothing.
    run = TableStore(spark, str(next((tmp_path / "runs/anomaly_cleanup_run").iterdir())))
    anomalies = MonthlyTable(run, "anomalies", rows["anomalies"]).read()
    again = merges.anomaly_outcomes(anomalies, run.read("anomaly_contributors"), run.read("anomaly_highlights"), run.read("detections"),
                                    run.read("causes").join(anomalies.select("anomaly_id"), "anomaly_id", "left_semi"))
    assert {r.anomaly_id for r in again.collect()} == {i for i, (outcome, _, _) in expected.items() if outcome != "retired"}
    assert again.filter("outcome = 'retired' or texts_dropped > 0").count() == 0
