"""Bronze and silver: store fetched reports, validate them and turn items into ledger lines.

Parsing and validation happen on each report's own row (no shuffle); the only
shuffles are the ones a key demands: first-payload-wins per company-period, and the
anti-joins against reports already loaded, which compare with the distinct report
ids of the ledger (reduced map-side) rather than with the ledger itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import report_json as rj

PERIOD_KEY = ["company_id", "period_start", "period_end"]
#: Order of rows inside each stored ledger file: month first, so month filters skip row
#: groups by their statistics, then company.
LEDGER_ORDER = ["month", "company_id", "source_report_id", "line_no"]
LEDGER_COLUMNS = ["source_report_id", "line_no", "company_id", "tx_date", "month", "account_code",
                  "account_name", "coa_code", "coa_name", "description", "customer_name", "amount"]


def exploded_items(raw: DataFrame, as_of=None) -> DataFrame:
    """One row per report item with typed fields and the item's failing rule.

    Reports without items keep one row with NULL ``line_no`` so that report-level
    outcomes (``bad_json``, ``no_data``, empty lists) survive. Columns: report_id,
    company_id, level_reason, line_no, is_object, reason and the ledger fields.
    """
    # The report-level outcome is computed once per report, before the explode, so the
    # parsed document is not carried into every item row.
    parsed = (raw
              .select("report_id", "company_id", "payload", rj.parse_payload(F.col("payload")).alias("doc"))
              .select("report_id", "company_id",
                      F.when(F.col("doc").isNull(), rj.oversized_reason(F.col("payload")))
                      .otherwise(rj.report_level_reason(F.col("doc"))).alias("level_reason"),
                      F.when(F.col("doc").isNull(), rj.oversized_items(F.col("payload")))
                      .otherwise(rj.report_items(F.col("doc"))).alias("items")))
    ex = parsed.select("report_id", "company_id", "level_reason",
                       F.posexplode_outer(F.when(F.col("level_reason").isNull(), F.col("items"))).alias("pos", "item"))
    # Two projections: every variant lookup once, then dates, amounts and rules on plain
    # columns, so no lookup is repeated inside the rule expressions.
    base = ["report_id", "company_id", "level_reason",
            (F.col("pos") + 1).cast("int").alias("line_no")]
    pieces = ex.select(*base, rj.item_fields(F.col("item")).alias("f")).select(
        "report_id", "company_id", "level_reason", "line_no", *rj.item_pieces(F.col("f")))
    return pieces.select("report_id", "company_id", "level_reason", "line_no", *rj.typed_item(as_of))


def report_outcomes(items: DataFrame) -> DataFrame:
    """One row per report: first failing rule (``reason``, ``line_no``) and item count.

    Only a few small columns reach the shuffle, and the aggregate is partial map-side,
    so a report with tens of thousands of items sends one row per task.
    """
    # line_no * 16 + rule code orders bad items by position; integer buffers keep the
    # aggregate a code-generated hash aggregate.
    bad = F.when(F.col("line_no").isNotNull() & F.col("reason_code").isNotNull(),
                 F.col("line_no").cast("bigint") * 16 + F.col("reason_code"))
    s = items.groupBy("report_id", "company_id").agg(
        F.max("level_reason").alias("level"), F.min(bad).alias("bad"),
        F.count("line_no").alias("n_items"))
    code = F.coalesce(F.col("level"), F.col("bad") % 16)
    return s.select("report_id", "company_id", rj.reason_name(code).alias("reason"),
                    F.when(F.col("level").isNull(), (F.col("bad") / 16).cast("int")).alias("line_no"),
                    "n_items")


def report_validation_quarantine(raw: DataFrame) -> DataFrame:
    """Every report that cannot be loaded, with its first reason and failing position."""
    return (report_outcomes(exploded_items(raw)).filter(F.col("reason").isNotNull())
            .select("report_id", "company_id", "reason", "line_no"))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Invalid reports with payload and reason, as written to the quarantine table."""
    bad = report_validation_quarantine(raw)
    return raw.join(bad.drop("company_id"), "report_id").select(
        "report_id", "company_id", "period_start", "period_end", "payload", "ingested_at",
        "reason", "line_no")


def explode_report_items(raw: DataFrame) -> DataFrame:
    """One row per element of ``data.reportData`` with its 1-based position."""
    doc = raw.select("report_id", "payload", rj.parse_payload(F.col("payload")).alias("doc"))
    oversized = F.when(rj.oversized_reason(F.col("payload")).isNull(), rj.oversized_items(F.col("payload")))
    items = F.when(F.col("doc").isNull(), oversized).otherwise(rj.report_items(F.col("doc")))
    return (doc.select("report_id", F.posexplode(items).alias("pos", "item"))
            .select("report_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                    rj.is_json_object(F.col("item")).alias("is_object")))


def _as_ledger(items: DataFrame) -> DataFrame:
    return items.select(F.col("report_id").alias("source_report_id"), "line_no", "company_id",
                        "tx_date", F.trunc("tx_date", "month").alias("month"), "account_code",
                        "account_name", "coa_code", "coa_name", "description", "customer_name",
                        "amount")


def lines_of_valid_reports(items: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Ledger lines of the reports whose outcome has no failing rule.

    The set of invalid reports is small next to the items; at run time AQE broadcasts it
    when its measured size allows, so the items are not shuffled.
    """
    invalid = outcomes.filter(F.col("reason").isNotNull()).select("report_id")
    return _as_ledger(items.filter(F.col("line_no").isNotNull())
                      .join(invalid, "report_id", "left_anti"))


def lines_of_reports(items: DataFrame, reports: DataFrame) -> DataFrame:
    """Ledger lines of the reports whose ``report_id`` is in ``reports``."""
    return _as_ledger(items.filter(F.col("line_no").isNotNull()).join(reports.select("report_id"), "report_id", "left_semi"))


def normalize_transactions(raw: DataFrame, as_of=None) -> DataFrame:
    """Typed ledger lines of every report that passes validation, whatever its status."""
    items = exploded_items(raw, as_of)
    return lines_of_valid_reports(items, report_outcomes(items))


def loaded_report_ids(ledger: DataFrame) -> DataFrame:
    """Distinct report ids present in the ledger (aggregated map-side before the shuffle)."""
    return ledger.select(F.col("source_report_id").alias("report_id")).distinct()


def unprocessed_reports(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored reports that have no ledger line yet, with their stored status."""
    return (raw.select("report_id", "company_id", "status")
            .join(loaded_report_ids(ledger), "report_id", "left_anti"))


def pending_outcomes(raw: DataFrame, ledger: DataFrame, as_of=None) -> DataFrame:
    """Each pending report with its new status and the number of lines it adds.

    Already loaded -> processed, 0 (a restart after a stop); invalid -> error, 0;
    otherwise processed with every item added. ``append`` marks reports to load.
    """
    pending = raw.filter(F.col("status") == "pending")
    loaded = loaded_report_ids(ledger).withColumn("_loaded", F.lit(True))
    o = report_outcomes(exploded_items(pending, as_of)).join(loaded, "report_id", "left")
    already = F.col("_loaded").isNotNull()
    invalid = F.col("reason").isNotNull()
    status = F.when(already, F.lit("processed")).when(invalid, F.lit("error")).otherwise(F.lit("processed"))
    added = F.when(already | invalid, F.lit(0)).otherwise(F.col("n_items")).cast("bigint")
    return o.select("report_id", "company_id", status.alias("new_status"), added.alias("lines_added"),
                    (~already & ~invalid).alias("append"), "reason", "line_no")


def normalize_pending_reports(raw: DataFrame, ledger: DataFrame, as_of=None) -> DataFrame:
    """New status and number of lines added for every pending report."""
    return pending_outcomes(raw, ledger, as_of).select(
        "report_id", "company_id", F.col("new_status").alias("status"), "lines_added")


def new_lines(raw: DataFrame, outcomes: DataFrame, as_of=None) -> DataFrame:
    """Ledger lines of the reports that ``pending_outcomes`` marks for appending."""
    to_load = outcomes.filter("append").select("report_id")
    items = exploded_items(raw.join(to_load, "report_id", "left_semi"), as_of)
    return _as_ledger(items.filter(F.col("line_no").isNotNull()))


def append_transactions(raw: DataFrame, ledger: DataFrame, as_of=None) -> DataFrame:
    """The ledger plus the lines of every valid pending report not loaded yet.

    Lines are never deduplicated by content; running it again on its own output adds
    nothing, since every appended report id is then present.
    """
    added = new_lines(raw, pending_outcomes(raw, ledger, as_of), as_of)
    return ledger.select(*LEDGER_COLUMNS).unionByName(added.select(*LEDGER_COLUMNS))


def reports_with_new_status(raw: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The bronze table with the statuses set by a load."""
    s = outcomes.select("report_id", F.col("new_status"))
    return (raw.join(s, "report_id", "left")
            .withColumn("status", F.coalesce("new_status", "status")).drop("new_status")
            .select(*raw.columns))


def resume_interrupted_load(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pending reports whose lines are already in the ledger; they are closed, not reloaded."""
    present = (ledger.groupBy(F.col("source_report_id").alias("report_id"))
               .agg(F.count(F.lit(1)).alias("lines_present")))
    return (raw.filter(F.col("status") == "pending").select("report_id", "company_id")
            .join(present, "report_id")
            .select("report_id", "company_id", "lines_present", F.lit("processed").alias("new_status")))


def first_payload_per_period(incoming: DataFrame) -> DataFrame:
    """The first-arrived report per company-period (earliest ingested_at, then smaller id).

    The choice is made on times and ids alone, reduced map-side, so payloads stay out of the
    aggregate. Report ids are unique.
    """
    first = incoming.groupBy(*PERIOD_KEY).agg(F.min(F.struct("ingested_at", "report_id")).alias("r"))
    return incoming.join(first.select("r.report_id"), "report_id", "left_semi").select(*incoming.columns)


def ingest_reports(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows to append to bronze: the first payload per company-period not stored yet, as pending.

    Later payloads for a stored key are dropped, not merged; a rerun stores nothing new.
    """
    first = first_payload_per_period(incoming).withColumn("status", F.lit("pending"))
    return first.join(stored.select(*PERIOD_KEY).distinct(), PERIOD_KEY, "left_anti")


def requests_to_fetch(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Requested company-periods to fetch: never stored, or refresh forced by any request."""
    req = requests.groupBy(*PERIOD_KEY).agg(F.bool_or("force_refresh").alias("force_refresh"))
    stored = raw.select(*PERIOD_KEY).distinct().withColumn("_stored", F.lit(True))
    return (req.join(stored, PERIOD_KEY, "left")
            .filter(F.col("_stored").isNull() | F.col("force_refresh"))
            .select(*PERIOD_KEY, "force_refresh"))


def refresh_plan(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Bronze rows tagged ``_replaced`` when a forced refresh replaces them.

    For every forced key the newest row (latest ingested_at, then larger id) survives as
    pending; the key's other rows are replaced.
    """
    forced = (requests.filter(F.col("force_refresh")).select(*PERIOD_KEY).distinct()
              .withColumn("_forced", F.lit(True)))
    newest = (raw.join(forced, PERIOD_KEY, "left_semi").groupBy(*PERIOD_KEY)
              .agg(F.max(F.struct("ingested_at", "report_id")).report_id.alias("_keep")))
    r = raw.join(forced, PERIOD_KEY, "left").join(newest, PERIOD_KEY, "left")
    return (r.withColumn("_replaced", F.col("_forced").isNotNull() & (F.col("report_id") != F.col("_keep")))
            .withColumn("status", F.when(F.col("_forced").isNotNull(), F.lit("pending"))
                        .otherwise(F.col("status"))))


def refreshed_reports(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """The bronze table after forced refreshes: replaced reports gone, surviving ones pending."""
    return refresh_plan(requests, raw).filter(~F.col("_replaced")).select(*raw.columns)


def refresh_reports(requests: DataFrame, raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """New bronze after forced refreshes, with ledger lines dropped per surviving report."""
    plan = refresh_plan(requests, raw)
    replaced = plan.filter("_replaced").select("report_id", "_keep")
    dropped = (ledger.groupBy(F.col("source_report_id").alias("report_id"))
               .agg(F.count(F.lit(1)).alias("_n"))
               .join(replaced, "report_id")
               .groupBy(F.col("_keep").alias("report_id")).agg(F.sum("_n").alias("lines_dropped")))
    return (plan.filter(~F.col("_replaced")).join(dropped, "report_id", "left")
            .select("report_id", *PERIOD_KEY, "status",
                    F.coalesce("lines_dropped", F.lit(0)).cast("bigint").alias("lines_dropped")))


def ledger_without_replaced(requests: DataFrame, raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger without the lines of reports that a forced refresh replaces."""
    replaced = refresh_plan(requests, raw).filter("_replaced").select(
        F.col("report_id").alias("source_report_id"))
    return ledger.join(replaced, "source_report_id", "left_anti")


def register_companies(companies: DataFrame, raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Registered companies as they are plus every unseen id from reports or requests."""
    seen = raw.select("company_id").unionByName(requests.select("company_id")).distinct()
    new = (seen.join(companies.select("company_id"), "company_id", "left_anti")
           .select("company_id", F.lit("Unknown").alias("name"),
                   F.lit(None).cast("string").alias("business_model"), F.lit(True).alias("is_new")))
    return companies.select("company_id", "name", "business_model", F.lit(False).alias("is_new")) \
        .unionByName(new)


def company_table(registered: DataFrame, companies: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The company table from ``register_companies``: new rows get ``as_of`` as creation time."""
    created = companies.select("company_id", "created_at")
    return (registered.join(created, "company_id", "left")
            .select("company_id", "name", "business_model",
                    F.coalesce("created_at", as_of if as_of is not None else F.current_timestamp())
                    .alias("created_at")))


def _non_empty_string(v: Column) -> Column:
    return F.when((F.schema_of_variant(v) == "STRING") & (F.try_variant_get(v, "$", "string") != ""),
                  F.try_variant_get(v, "$", "string"))


def enrich_companies(companies: DataFrame, raw: DataFrame) -> DataFrame:
    """Name and business model from the company block of each company's newest report.

    A report counts when its payload is valid JSON with an object at ``data.companyInfo``;
    an empty (``''``, null or absent) value leaves the stored one.
    """
    latest = (raw.join(companies.select("company_id"), "company_id", "left_semi")
              .select("company_id", "ingested_at", "report_id", rj.company_info(F.col("payload")).alias("info"))
              .filter(F.col("info").isNotNull())
              .select("company_id", "ingested_at", "report_id",
                      _non_empty_string(F.col("info.companyName")).alias("new_name"),
                      _non_empty_string(F.col("info.businessModelName")).alias("new_model"))
              .groupBy("company_id")
              .agg(F.max_by(F.struct("new_name", "new_model"), F.struct("ingested_at", "report_id")).alias("n")))
    return (companies.join(latest, "company_id", "left")
            .select("company_id", F.coalesce("n.new_name", "name").alias("name"),
                    F.coalesce("n.new_model", "business_model").alias("business_model")))


# Reference SQL (DuckDB) for the ingestion queries that need no JSON parsing.
REQUESTS_TO_FETCH_SQL = """
SELECT r.company_id, r.period_start, r.period_end, r.force_refresh
FROM (SELECT company_id, period_start, period_end, BOOL_OR(force_refresh) AS force_refresh
      FROM period_requests GROUP BY ALL) r
WHERE r.force_refresh OR NOT EXISTS (
  SELECT 1 FROM raw_reports s WHERE s.company_id = r.company_id
    AND s.period_start = r.period_start AND s.period_end = r.period_end)
"""

INGEST_REPORTS_SQL = """
SELECT report_id, company_id, period_start, period_end, ingested_at, 'pending' AS status
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY company_id, period_start, period_end
                                   ORDER BY ingested_at, report_id) AS rn FROM raw_reports) x
WHERE rn = 1
"""

UNPROCESSED_REPORTS_SQL = """
SELECT report_id, company_id, status FROM raw_reports
WHERE report_id NOT IN (SELECT source_report_id FROM ledger_lines WHERE source_report_id IS NOT NULL)
"""

RESUME_INTERRUPTED_LOAD_SQL = """
SELECT r.report_id, r.company_id, COUNT(*) AS lines_present, 'processed' AS new_status
FROM raw_reports r JOIN ledger_lines l ON l.source_report_id = r.report_id
WHERE r.status = 'pending' GROUP BY r.report_id, r.company_id
"""

REGISTER_COMPANIES_SQL = """
SELECT company_id, name, business_model, FALSE AS is_new FROM companies
UNION ALL
SELECT DISTINCT company_id, 'Unknown', CAST(NULL AS VARCHAR), TRUE FROM (
  SELECT company_id FROM raw_reports UNION SELECT company_id FROM period_requests) s
WHERE company_id NOT IN (SELECT company_id FROM companies)
"""

REFRESH_REPORTS_SQL = """
WITH forced AS (SELECT DISTINCT company_id, period_start, period_end FROM period_requests WHERE force_refresh),
ranked AS (
  SELECT r.*, f.company_id IS NOT NULL AS is_forced,
    ROW_NUMBER() OVER (PARTITION BY r.company_id, r.period_start, r.period_end
                       ORDER BY r.ingested_at DESC, r.report_id DESC) AS rn
  FROM raw_reports r LEFT JOIN forced f USING (company_id, period_start, period_end)),
keep AS (SELECT company_id, period_start, period_end, report_id AS keep_id FROM ranked WHERE is_forced AND rn = 1),
replaced AS (SELECT r.report_id, k.keep_id FROM ranked r JOIN keep k USING (company_id, period_start, period_end)
             WHERE r.is_forced AND r.rn > 1),
dropped AS (SELECT p.keep_id, COUNT(*) AS n FROM ledger_lines l JOIN replaced p ON l.source_report_id = p.report_id
            GROUP BY p.keep_id)
SELECT r.report_id, r.company_id, r.period_start, r.period_end,
  CASE WHEN r.is_forced THEN 'pending' ELSE r.status END AS status,
  COALESCE(d.n, 0) AS lines_dropped
FROM ranked r LEFT JOIN dropped d ON d.keep_id = r.report_id
WHERE NOT (r.is_forced AND r.rn > 1)
"""
