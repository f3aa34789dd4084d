"""Root causes: the ledger lines, counterparty labels and evidence behind each anomaly.

Lines are matched to an anomaly by company, month and metric (catalogue predicate,
or ``account_name = metric`` for a name outside the catalogue). Label sums are
reduced per (company, month, metric, label) before any join, so a company holding a
large share of the lines, or a walk-in customer label holding half of its sales,
is summed map-side; only the small per-label totals meet the anomaly table.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import CATALOGUE, matched_metrics, metric_names
from ledgerlens.sources.store import TableStore

KPI_KEY = ["company_id", "month", "metric_name"]
#: Columns whose values can explain a change.
FILTER_COLUMNS = ["account_code", "customer_name", "description"]
EVIDENCE_COLUMNS = ["tx_date", "account_code", "account_name", "coa_code", "coa_name", "description",
                    "customer_name", "amount"]


def counterparty_label(customer: Column | None = None, description: Column | None = None) -> Column:
    """Customer name, else description (NULL and '' both count as missing), else ``Unknown``."""
    customer = F.col("customer_name") if customer is None else customer
    description = F.col("description") if description is None else description
    return F.coalesce(F.nullif(customer, F.lit("")), F.nullif(description, F.lit("")), F.lit("Unknown"))


def candidate_lines(ledger: DataFrame, keys: DataFrame, catalogue=CATALOGUE) -> DataFrame:
    """Ledger lines with each ``metric_name`` they count for, as far as ``keys`` may hold the KPI-month.

    The keys meet the lines inside the map tasks, as one row per company that holds a 64-bit set of metrics for each
    month, so other lines are never shuffled, however many anomalies there are, and a line costs one look-up. Names outside
    the catalogue can share a bit: callers still join the keys.
    """
    names = metric_names(catalogue)

    def bit(name: str) -> Column:
        place = F.array_position(F.lit(names), F.col(name)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.when(place > 0, place % 32).otherwise(32 + F.pmod(F.hash(name), F.lit(32))))

    wanted = (keys.filter(F.col("month").isNotNull()).groupBy("company_id", "month").agg(F.bit_or(bit("metric_name")).alias("bits"))
              .groupBy("company_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "bits"))).alias("_months")))
    own = F.when(~F.col("account_name").isin(names), F.array("account_name")).otherwise(F.array().cast("array<string>"))
    return (ledger.join(F.broadcast(wanted), "company_id")
            .select(*ledger.columns, F.try_element_at("_months", "month").alias("_bits")).filter(F.col("_bits").isNotNull())
            .select("*", F.explode(F.concat(matched_metrics(catalogue)["metric_name"], own)).alias("metric_name"))
            .filter(F.col("_bits").bitwiseAND(bit("metric_name")) != 0).drop("_bits"))


def anomaly_transactions(anomalies: DataFrame, ledger: DataFrame, catalogue=CATALOGUE) -> DataFrame:
    """One row per (anomaly, ledger line behind it); repeated ledger rows stay repeated."""
    a = anomalies.select("anomaly_id", *KPI_KEY)
    return (candidate_lines(ledger, a, catalogue).join(a, KPI_KEY)
            .select("anomaly_id", "source_report_id", "line_no", "tx_date", "account_code",
                    "account_name", "coa_name", "description", "customer_name", "amount"))


def label_totals(ledger: DataFrame, anomalies: DataFrame, catalogue=CATALOGUE) -> DataFrame:
    """Signed sum and line count per (company, month, metric, label) of anomalous KPI-months.

    Lines are summed per label inside each map task before anything is shuffled or joined,
    so a company's busiest month reaches the anomaly keys as one row per label and task.
    """
    keys = anomalies.select(*KPI_KEY).distinct()
    return (candidate_lines(ledger, keys, catalogue).groupBy(*KPI_KEY, counterparty_label().alias("label"))
            .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"), F.count(F.lit(1)).alias("line_count"))
            .join(keys, KPI_KEY, "left_semi"))


def contributor_totals(anomalies: DataFrame, ledger: DataFrame, catalogue=CATALOGUE) -> DataFrame:
    """Net amount and line count per counterparty label among each anomaly's lines."""
    return (label_totals(ledger, anomalies, catalogue)
            .join(anomalies.select("anomaly_id", *KPI_KEY), KPI_KEY)
            .select("anomaly_id", "label", "amount", "line_count"))


def change_drivers(anomalies: DataFrame, ledger: DataFrame, catalogue=CATALOGUE) -> DataFrame:
    """How much each label moved an anomaly's metric against the calendar month before."""
    a = anomalies.select("anomaly_id", *KPI_KEY, F.lit(True).alias("_now"))
    before = a.withColumns({"month": F.add_months("month", -1), "_now": F.lit(False)})
    both = a.unionByName(before)
    zero = F.lit(0).cast("decimal(18,2)")

    def amount(now: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_now") == now, F.col("amount"))), zero).cast("decimal(18,2)")

    return (label_totals(ledger, both, catalogue).join(both, KPI_KEY).groupBy("anomaly_id", "label")
            .agg(amount(True).alias("amount"), amount(False).alias("prev_amount"))
            .withColumn("change", (F.col("amount") - F.col("prev_amount")).cast("decimal(18,2)")).filter("change != 0"))


def change_root_causes(anomalies: DataFrame, ledger: DataFrame, store: TableStore, least_percent: int = 80, catalogue=CATALOGUE) -> DataFrame:
    """The most specific filters on account, customer and description that explain each anomaly's change.

    A change is the signed sum of a KPI-month's lines minus that of the calendar month before. A filter fixes some of the
    three columns (a missing value counts as ''), and explains the anomaly if its change has the sign and at least
    ``least_percent`` of the size of the whole change. Of explaining filters only those stay that no other one
    extends. Free columns are NULL. Lines are summed per combination before they meet the anomalies, and each sum is
    added to the eight filters it passes inside the map tasks.
    """
    wide = "decimal(38,2)"
    detail = [F.coalesce(c, F.lit("")).alias(c) for c in FILTER_COLUMNS]
    a = anomalies.select("anomaly_id", *KPI_KEY, F.lit(1).alias("_sign"))
    both = a.unionByName(a.withColumns({"month": F.add_months("month", -1), "_sign": F.lit(-1)}))
    sums = (candidate_lines(ledger, both, catalogue).select(*KPI_KEY, "amount", *detail)
            .groupBy(*KPI_KEY, *FILTER_COLUMNS).agg(F.sum("amount").cast(wide).alias("amount")))
    changes = sums.join(both, KPI_KEY).withColumn("amount", (F.col("amount") * F.col("_sign")).cast(wide))

    def filters(keep: Callable[[int], bool]) -> Column:
        """The row's filter with only the columns of each chosen subset fixed."""
        return F.array(*[F.struct(*[(F.col(c) if mask >> i & 1 else F.lit(None).cast("string")).alias(c) for i, c in enumerate(FILTER_COLUMNS)])
                         for mask in range(8) if keep(mask)])

    by_filter = store.write(changes.select("anomaly_id", "amount", F.inline(filters(lambda _: True)))
                            .groupBy("anomaly_id", *FILTER_COLUMNS).agg(F.sum("amount").cast(wide).alias("change")), "changes")
    free = reduce(Column.__and__, [F.col(c).isNull() for c in FILTER_COLUMNS])
    whole = by_filter.filter(free & (F.col("change") != 0)).select("anomaly_id", F.col("change").alias("_whole"))
    explaining = store.write(by_filter.join(whole, "anomaly_id").filter(
        (F.signum("change") == F.signum("_whole")) & (F.abs("change") * 100 >= F.abs("_whole") * least_percent)), "explaining")
    # What fixes fewer of the same values says less; freeing a column that is free already gives the filter itself.
    fixed = F.concat(*[F.col(c).isNotNull().cast("int") for c in FILTER_COLUMNS])
    less = (explaining.select("anomaly_id", fixed.alias("_of"), F.explode(filters(lambda mask: mask < 7)).alias("f")).select("anomaly_id", "_of", "f.*")
            .filter(fixed != F.col("_of")).drop("_of").distinct().withColumnRenamed("anomaly_id", "_id").withColumnsRenamed({c: f"_{c}" for c in FILTER_COLUMNS}))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FILTER_COLUMNS]
    return (explaining.join(less, reduce(Column.__and__, same, F.col("anomaly_id") == F.col("_id")), "left_anti")
            .select("anomaly_id", *FILTER_COLUMNS, F.col("change").cast("decimal(18,2)").alias("change"),
                    (F.col("change").cast("double") / F.col("_whole").cast("double")).alias("share")))


def rank_contributors(totals: DataFrame, top_n: int = 10, coverage: float = 0.8) -> DataFrame:
    """The largest labels that together reach ``coverage`` of the month's level, at most top_n.

    Labels are ranked by |amount| (ties by label); the first 2 * top_n form the total.
    A label is kept while the labels above it sum to strictly less than coverage * total,
    compared exactly in decimals, so the label that reaches coverage is kept and exactly
    80% stops. A zero total gives no rows.
    """
    order = Window.partitionBy("anomaly_id").orderBy(F.abs("amount").desc(), F.col("label").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= 2 * top_n)
    whole = Window.partitionBy("anomaly_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    r = ranked.select("*", F.sum(F.abs("amount")).over(whole).alias("_total"),
                      F.coalesce(F.sum(F.abs("amount")).over(before), F.lit(0)).alias("_before"))
    return (r.filter((F.col("_total") != 0) & (F.col("rank") <= top_n)
                     & (F.col("_before") < F.lit(Decimal(str(coverage))) * F.col("_total")))
            .select("anomaly_id", "label", "amount",
                    (F.abs("amount").cast("double") / F.col("_total").cast("double")).alias("share_of_total"),
                    F.col("rank").cast("int").alias("rank")))


def top_contributors(anomalies: DataFrame, ledger: DataFrame, top_n: int = 10, coverage: float = 0.8,
                     catalogue=CATALOGUE) -> DataFrame:
    """Top contributors of every anomaly, from the month's lines only."""
    return rank_contributors(contributor_totals(anomalies, ledger, catalogue), top_n, coverage)


def contributors_for_anomaly(contributors: DataFrame) -> DataFrame:
    """Stored contributors in display order: |amount| descending, then label, then id."""
    w = Window.partitionBy("anomaly_id").orderBy(F.abs("amount").desc(), F.col("label").asc(),
                                                 F.col("contributor_id").asc())
    return contributors.select("anomaly_id", "contributor_id", "label", "amount", "share_of_total",
                               F.row_number().over(w).cast("int").alias("position"))


def evidence_transactions(anomalies: DataFrame, ledger: DataFrame, k: int = 10,
                          catalogue=CATALOGUE) -> DataFrame:
    """The k largest lines by |amount| behind each anomaly, numbered 1..k.

    The per-key limit comes before any join (planned as a window group limit that also
    trims each map partition), so only k lines per key and task cross the network.
    """
    order = [F.abs("amount").desc()] + [F.col(c).asc_nulls_first() for c in EVIDENCE_COLUMNS]
    w = Window.partitionBy(*KPI_KEY).orderBy(*order)
    top = (candidate_lines(ledger, anomalies, catalogue).select(*KPI_KEY, *EVIDENCE_COLUMNS)
           .withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k))
    return (top.join(anomalies.select("anomaly_id", *KPI_KEY), KPI_KEY)
            .select("anomaly_id", F.col("position").cast("int").alias("position"), *EVIDENCE_COLUMNS))


def _lines_sql(catalogue=CATALOGUE) -> str:
    parts = [f"SELECT l.*, '{m.name}' AS metric_name FROM ledger_lines l WHERE {m.sql_filter}"
             for m in catalogue]
    names = ", ".join(f"'{m.name}'" for m in catalogue)
    parts.append("SELECT l.*, l.account_name AS metric_name FROM ledger_lines l WHERE EXISTS ("
                 "SELECT 1 FROM anomalies a WHERE a.company_id = l.company_id AND a.month = l.month "
                 f"AND a.metric_name = l.account_name AND a.metric_name NOT IN ({names}))")
    return "\nUNION ALL\n".join(parts)


def _change_drivers_sql(catalogue=CATALOGUE) -> str:
    names = ", ".join(f"'{m.name}'" for m in catalogue)
    tagged = [f"SELECT l.*, '{m.name}' AS metric_name FROM ledger_lines l WHERE {m.sql_filter}" for m in catalogue]
    tagged.append(f"SELECT l.*, l.account_name AS metric_name FROM ledger_lines l WHERE l.account_name NOT IN ({names})")
    return f"""
SELECT *, amount - prev_amount AS change FROM (
  SELECT a.anomaly_id, COALESCE(NULLIF(l.customer_name, ''), NULLIF(l.description, ''), 'Unknown') AS label,
    COALESCE(SUM(l.amount) FILTER (l.month = a.month), 0) AS amount,
    COALESCE(SUM(l.amount) FILTER (l.month <> a.month), 0) AS prev_amount
  FROM anomalies a JOIN ({" UNION ALL ".join(tagged)}) l ON l.company_id = a.company_id AND l.metric_name = a.metric_name
    AND (l.month = a.month OR l.month = a.month - INTERVAL 1 MONTH)
  GROUP BY ALL) x
WHERE amount <> prev_amount
"""


CHANGE_DRIVERS_SQL = _change_drivers_sql()


def _change_root_causes_sql(catalogue=CATALOGUE) -> str:
    names = ", ".join(f"'{m.name}'" for m in catalogue)
    tagged = [f"SELECT l.*, '{m.name}' AS metric_name FROM ledger_lines l WHERE {m.sql_filter}" for m in catalogue]
    tagged.append(f"SELECT l.*, l.account_name AS metric_name FROM ledger_lines l WHERE l.account_name NOT IN ({names})")
    return f"""
WITH changes AS (
  SELECT a.anomaly_id, COALESCE(l.account_code, '') AS account_code, COALESCE(l.customer_name, '') AS customer_name,
    COALESCE(l.description, '') AS description, CASE WHEN l.month = a.month THEN l.amount ELSE -l.amount END AS amount
  FROM anomalies a JOIN ({" UNION ALL ".join(tagged)}) l ON l.company_id = a.company_id AND l.metric_name = a.metric_name
    AND (l.month = a.month OR l.month = a.month - INTERVAL 1 MONTH)),
sums AS (SELECT anomaly_id, account_code, customer_name, description, SUM(amount) AS change FROM changes
  GROUP BY GROUPING SETS ((anomaly_id), (anomaly_id, account_code), (anomaly_id, customer_name), (anomaly_id, description),
    (anomaly_id, account_code, customer_name), (anomaly_id, account_code, description), (anomaly_id, customer_name, description),
    (anomaly_id, account_code, customer_name, description))),
explaining AS (SELECT s.*, w.change AS whole FROM sums s JOIN sums w ON w.anomaly_id = s.anomaly_id
    AND w.account_code IS NULL AND w.customer_name IS NULL AND w.description IS NULL
  WHERE w.change <> 0 AND SIGN(s.change) = SIGN(w.change) AND ABS(s.change) * 100 >= ABS(w.change) * 80)
SELECT anomaly_id, account_code, customer_name, description, change, CAST(change AS DOUBLE) / CAST(whole AS DOUBLE) AS share
FROM explaining e WHERE NOT EXISTS (SELECT 1 FROM explaining f WHERE f.anomaly_id = e.anomaly_id
  AND (e.account_code IS NULL OR e.account_code = f.account_code) AND (e.customer_name IS NULL OR e.customer_name = f.customer_name)
  AND (e.description IS NULL OR e.description = f.description)
  AND (f.account_code, f.customer_name, f.description) IS DISTINCT FROM (e.account_code, e.customer_name, e.description))
"""


CHANGE_ROOT_CAUSES_SQL = _change_root_causes_sql()

# Reference SQL (DuckDB) for the root-cause queries.
ANOMALY_LINES_SQL = f"""
SELECT a.anomaly_id, l.* EXCLUDE (company_id, month, metric_name)
FROM anomalies a JOIN ({_lines_sql()}) l USING (company_id, month, metric_name)
"""

ANOMALY_TRANSACTIONS_SQL = f"""
SELECT anomaly_id, source_report_id, line_no, tx_date, account_code, account_name, coa_name,
  description, customer_name, amount FROM ({ANOMALY_LINES_SQL}) x
"""

CONTRIBUTOR_TOTALS_SQL = f"""
SELECT anomaly_id, COALESCE(NULLIF(customer_name, ''), NULLIF(description, ''), 'Unknown') AS label,
  CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, COUNT(*) AS line_count
FROM ({ANOMALY_LINES_SQL}) x GROUP BY ALL
"""


def top_contributors_sql(top_n: int = 10, coverage: float = 0.8) -> str:
    """Reference SQL (DuckDB) for ``top_contributors``."""
    return f"""
WITH t AS ({CONTRIBUTOR_TOTALS_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY anomaly_id ORDER BY ABS(amount) DESC, label) AS rank FROM t),
k AS (SELECT *, SUM(ABS(amount)) OVER (PARTITION BY anomaly_id) AS total,
        COALESCE(SUM(ABS(amount)) OVER (PARTITION BY anomaly_id ORDER BY ABS(amount) DESC, label
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM r WHERE rank <= {2 * top_n})
SELECT anomaly_id, label, amount, CAST(ABS(amount) AS DOUBLE) / CAST(total AS DOUBLE) AS share_of_total,
  CAST(rank AS INTEGER) AS rank
FROM k WHERE total <> 0 AND rank <= {top_n} AND before < {coverage} * total
"""


TOP_CONTRIBUTORS_SQL = top_contributors_sql()

CONTRIBUTORS_FOR_ANOMALY_SQL = """
SELECT anomaly_id, contributor_id, label, amount, share_of_total,
  CAST(ROW_NUMBER() OVER (PARTITION BY anomaly_id ORDER BY ABS(amount) DESC, label, contributor_id) AS INTEGER) AS position
FROM anomaly_contributors
"""


def evidence_sql(k: int = 10) -> str:
    """Reference SQL (DuckDB) for ``evidence_transactions``."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in EVIDENCE_COLUMNS)
    return f"""
SELECT anomaly_id, CAST(position AS INTEGER) AS position, {', '.join(EVIDENCE_COLUMNS)} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY anomaly_id ORDER BY ABS(amount) DESC, {order}) AS position
  FROM ({ANOMALY_LINES_SQL}) x) y
WHERE position <= {k}
"""


EVIDENCE_TRANSACTIONS_SQL = evidence_sql()
