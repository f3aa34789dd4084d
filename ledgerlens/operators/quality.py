"""Data-quality queries: broken schema rules, unknown companies, copies and stale measures.

Parquet enforces no key, so the rules of the source schema become counting queries.
Ledger checks first reduce the ledger map-side to one row per (company, report) and
then compare that small table with the dimension tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators import ingest, metrics
from ledgerlens.sources.store import TableStore

KPI_KEY = ["company_id", "month", "metric_name"]
LEDGER_REQUIRED = ["source_report_id", "company_id", "tx_date", "month", "account_code", "account_name",
                   "amount"]
#: Up to so many hashes of repeated rows are sent to every task; about 200 MB.
SENT_HASHES = 5_000_000


def _rule(name: str, df: DataFrame, count_col=None) -> DataFrame:
    c = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
    return df.agg(F.coalesce(c, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("rule"), "violations")


def _duplicated_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key occurs more than once, as (key, n) groups."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def constraint_violations(companies: DataFrame, raw: DataFrame, ledger: DataFrame, anomalies: DataFrame,
                          contributors: DataFrame, highlights: DataFrame) -> DataFrame:
    """One row per rule with the number of rows breaking it, zero counts included."""
    company_ids = companies.select("company_id").distinct()
    report_ids = raw.select(F.col("report_id").alias("source_report_id")).distinct()
    anomaly_ids = anomalies.select("anomaly_id").distinct()
    nulls = F.greatest(*[F.col(c).isNull().cast("int") for c in LEDGER_REQUIRED])
    per_source = (ledger.groupBy("company_id", "source_report_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(nulls).alias("nulls")))
    rules = [
        _rule("companies_id_unique", _duplicated_rows(companies, ["company_id"]), F.col("n")),
        _rule("reports_company_ref", raw.join(company_ids, "company_id", "left_anti")),
        _rule("reports_period_unique", _duplicated_rows(raw, ingest.PERIOD_KEY), F.col("n")),
        _rule("ledger_company_ref", per_source.join(company_ids, "company_id", "left_anti"), F.col("n")),
        _rule("ledger_report_ref", per_source.join(report_ids, "source_report_id", "left_anti"), F.col("n")),
        _rule("ledger_not_null", per_source, F.col("nulls")),
        _rule("anomalies_company_ref", anomalies.join(company_ids, "company_id", "left_anti")),
        _rule("anomalies_key_unique", _duplicated_rows(anomalies, KPI_KEY), F.col("n")),
        _rule("contributors_anomaly_ref", contributors.join(anomaly_ids, "anomaly_id", "left_anti")),
        _rule("highlights_anomaly_ref", highlights.join(anomaly_ids, "anomaly_id", "left_anti")),
        _rule("highlights_language_unique", _duplicated_rows(highlights, ["anomaly_id", "language"]), F.col("n")),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


def unknown_companies(companies: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per (company_id, table), rows naming a company that is not registered."""
    known = companies.select("company_id").distinct()
    out = None
    for name, df in sources.items():
        part = (df.groupBy("company_id").agg(F.count(F.lit(1)).alias("row_count"))
                .join(known, "company_id", "left_anti")
                .select("company_id", F.lit(name).alias("source_table"), "row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_line_audit(ledger: DataFrame, store: TableStore) -> DataFrame:
    """Ledger rows stored more than once (all twelve columns equal, NULL equal to NULL).

    Two passes keep the shuffle small: first only an 8-byte hash of each row is counted
    (reduced map-side), then the rows whose hash repeats are grouped on all columns, which
    also discards hash collisions; equal rows always share a hash, so no copy is missed. The repeated hashes are
    stored first: unless there are very many, they meet the rows inside the map tasks and no other row is shuffled.
    Nothing is removed from the ledger.
    """
    cols = ingest.LEDGER_COLUMNS
    row_hash = F.xxhash64(*[F.col(c) for c in cols])
    repeated = store.write(ledger.select(row_hash.alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                           .filter(F.col("_n") > 1).select("_h"), "repeated_hashes")
    if repeated.count() <= SENT_HASHES:
        repeated = F.broadcast(repeated)
    candidates = ledger.select(*cols, row_hash.alias("_h")).join(repeated, "_h", "left_semi")
    return (candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select("source_report_id", "line_no", "company_id", "tx_date", "amount", "copies"))


def stale_anomaly_measures(anomalies: DataFrame, kpis: DataFrame) -> DataFrame:
    """Stored anomalies whose current value no longer equals today's KPI (or has none)."""
    k = kpis.select(*KPI_KEY, F.col("value").alias("kpi_value"))
    return (anomalies.join(k, KPI_KEY, "left")
            .filter(F.col("kpi_value").isNull() | (F.col("curr_value") != F.col("kpi_value")))
            .select("anomaly_id", F.col("curr_value").alias("stored_value"), "kpi_value", "status"))


def kpi_restatements(raw: DataFrame, ledger: DataFrame, as_of=None) -> DataFrame:
    """KPI-months a load changes, with old and new value and the late-posted lines among the new."""
    outcomes = ingest.pending_outcomes(raw, ledger, as_of)
    added = ingest.new_lines(raw, outcomes, as_of)
    old = metrics.monthly_kpis(ledger).select(*KPI_KEY, F.col("value").alias("old_value"))
    new = metrics.monthly_kpis(ledger.select(*ingest.LEDGER_COLUMNS).unionByName(
        added.select(*ingest.LEDGER_COLUMNS))).select(*KPI_KEY, F.col("value").alias("new_value"))
    starts = raw.select(F.col("report_id").alias("source_report_id"), "period_start")
    late = (metrics.tag_metrics(added.join(starts, "source_report_id")
                                .filter(F.col("tx_date") < F.col("period_start")))
            .groupBy(*KPI_KEY).agg(F.count(F.lit(1)).alias("late_lines")))
    return (new.join(old, KPI_KEY, "left")
            .filter(F.col("old_value").isNull() | (F.col("old_value") != F.col("new_value")))
            .join(late, KPI_KEY, "left")
            .select(*KPI_KEY, "old_value", "new_value",
                    F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines")))


def transaction_date_range(companies: DataFrame, ledger: DataFrame) -> DataFrame:
    """First and last ledger date of each registered company (NULLs when it has none)."""
    r = ledger.groupBy("company_id").agg(F.min("tx_date").alias("first_date"), F.max("tx_date").alias("last_date"))
    return companies.select("company_id").join(r, "company_id", "left")


# Reference SQL (DuckDB) for the quality queries.
CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'companies_id_unique' AS rule, COALESCE(SUM(n), 0) AS violations FROM (SELECT COUNT(*) n FROM companies GROUP BY company_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'reports_company_ref', COUNT(*) FROM raw_reports WHERE company_id NOT IN (SELECT company_id FROM companies)
UNION ALL SELECT 'reports_period_unique', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM raw_reports GROUP BY company_id, period_start, period_end HAVING COUNT(*) > 1)
UNION ALL SELECT 'ledger_company_ref', COUNT(*) FROM ledger_lines l WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.company_id = l.company_id)
UNION ALL SELECT 'ledger_report_ref', COUNT(*) FROM ledger_lines l WHERE NOT EXISTS (SELECT 1 FROM raw_reports r WHERE r.report_id = l.source_report_id)
UNION ALL SELECT 'ledger_not_null', COUNT(*) FROM ledger_lines WHERE source_report_id IS NULL OR company_id IS NULL OR tx_date IS NULL OR month IS NULL OR account_code IS NULL OR account_name IS NULL OR amount IS NULL
UNION ALL SELECT 'anomalies_company_ref', COUNT(*) FROM anomalies WHERE company_id NOT IN (SELECT company_id FROM companies)
UNION ALL SELECT 'anomalies_key_unique', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM anomalies GROUP BY company_id, month, metric_name HAVING COUNT(*) > 1)
UNION ALL SELECT 'contributors_anomaly_ref', COUNT(*) FROM anomaly_contributors WHERE anomaly_id NOT IN (SELECT anomaly_id FROM anomalies)
UNION ALL SELECT 'highlights_anomaly_ref', COUNT(*) FROM anomaly_highlights WHERE anomaly_id NOT IN (SELECT anomaly_id FROM anomalies)
UNION ALL SELECT 'highlights_language_unique', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM anomaly_highlights GROUP BY anomaly_id, language HAVING COUNT(*) > 1)
"""

UNKNOWN_COMPANIES_SQL = "\nUNION ALL\n".join(
    f"SELECT company_id, '{t}' AS source_table, COUNT(*) AS row_count FROM {t} "
    f"WHERE company_id NOT IN (SELECT company_id FROM companies) GROUP BY company_id"
    for t in ("raw_reports", "ledger_lines", "period_requests", "anomalies", "model_replies"))

DUPLICATE_LINE_AUDIT_SQL = """
SELECT source_report_id, line_no, company_id, tx_date, amount, COUNT(*) AS copies
FROM ledger_lines GROUP BY source_report_id, line_no, company_id, tx_date, month, account_code, account_name,
  coa_code, coa_name, description, customer_name, amount
HAVING COUNT(*) > 1
"""

STALE_ANOMALY_MEASURES_SQL = f"""
SELECT a.anomaly_id, a.curr_value AS stored_value, k.value AS kpi_value, a.status
FROM anomalies a LEFT JOIN ({metrics.KPI_SQL}) k USING (company_id, month, metric_name)
WHERE k.value IS NULL OR a.curr_value <> k.value
"""

TRANSACTION_DATE_RANGE_SQL = """
SELECT c.company_id, MIN(l.tx_date) AS first_date, MAX(l.tx_date) AS last_date
FROM companies c LEFT JOIN ledger_lines l USING (company_id) GROUP BY c.company_id
"""


# Turkish letters and their plain Latin forms, used when folding labels.
TURKISH_FOLD_FROM = "çğıöşüâîû"
TURKISH_FOLD_TO = "cgiosuaiu"


def folded_label(label: Column) -> Column:
    """A comparison key for a label: lower case, outer spaces removed, combining marks
    dropped (so composed and decomposed forms agree) and Turkish letters mapped to Latin."""
    lowered = F.lower(F.trim(label))
    unmarked = F.regexp_replace(lowered, r"\p{M}", "")
    return F.translate(unmarked, TURKISH_FOLD_FROM, TURKISH_FOLD_TO)


def label_variants(ledger: DataFrame) -> DataFrame:
    """Counterparty labels that fold to the same key within one company-month.

    Attribution treats labels as exact strings, so ``Danışmanlık`` and ``DANISMANLIK `` are
    separate contributors. One row per (company, month, spelling) whose folded key has more
    than one spelling that month, with its line count and net amount. Sums are reduced
    per spelling first; the spelling count is a window over each key's few spellings.
    """
    from ledgerlens.operators.contributors import counterparty_label

    label = counterparty_label()
    per = (ledger.groupBy("company_id", "month", folded_label(label).alias("label_key"), label.alias("label"))
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(18,2)").alias("amount")))
    w = Window.partitionBy("company_id", "month", "label_key")
    return (per.withColumn("variants", F.count(F.lit(1)).over(w)).filter(F.col("variants") > 1)
            .select("company_id", "month", "label_key", "label", "lines", "amount", "variants"))
