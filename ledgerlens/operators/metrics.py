"""Monthly KPIs: tag ledger lines with catalogue metrics and sum them per month.

All KPIs come from one scan of the ledger: each line is exploded into one row per
metric it matches (a narrow, shuffle-free step) and a single grouped sum follows,
instead of one query per metric. The aggregate is partial on the map side, so a
company that holds a large share of the lines never reaches one reducer unreduced.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import (
    CATALOGUE, EXPENSE_TOTAL_PARTS, REVENUE_TOTAL_PARTS, matched_metrics, metric_name_tr,
    metric_names, tagged_lines_sql,
)
from ledgerlens.functions.display import amount_text, month_label_tr

KPI_KEY = ["company_id", "month", "metric_name"]
MONEY = "decimal(18,2)"


def tag_metrics(ledger: DataFrame, catalogue=CATALOGUE) -> DataFrame:
    """One row per (ledger line, matched metric); unmatched lines give none."""
    return (ledger
            .select("source_report_id", "line_no", "company_id", "month", "amount",
                    F.explode(matched_metrics(catalogue)).alias("m"))
            .select("source_report_id", "line_no", "company_id", "month",
                    F.col("m.metric_name").alias("metric_name"),
                    F.col("m.is_revenue").alias("is_revenue"), "amount"))


def metric_transactions(ledger: DataFrame, metric: str, catalogue=CATALOGUE) -> DataFrame:
    """Ledger lines behind one metric; a name outside the catalogue means ``account_name = name``."""
    for m in catalogue:
        if m.name == metric:
            return ledger.filter(F.coalesce(m.predicate(), F.lit(False)))
    return ledger.filter(F.col("account_name") == F.lit(metric))


def monthly_kpis(ledger: DataFrame, catalogue=CATALOGUE) -> DataFrame:
    """Signed sum of amounts per (company, month, metric); series are sparse."""
    return (tag_metrics(ledger, catalogue)
            .groupBy(*KPI_KEY, "is_revenue")
            .agg(F.sum("amount").cast(MONEY).alias("value"))
            .select(*KPI_KEY, "value", "is_revenue"))


def _kpi_total(kpis: DataFrame, parts, name: str) -> DataFrame:
    return (kpis.filter(F.col("metric_name").isin(list(parts)))
            .groupBy("company_id", "month")
            .agg(F.sum("value").cast(MONEY).alias("value"))
            .select("company_id", "month", F.lit(name).alias("metric_name"), "value"))


def total_revenue(kpis: DataFrame, parts=REVENUE_TOTAL_PARTS) -> DataFrame:
    """Sum of revenue KPIs without returns; net_sales is added to its parts as defined."""
    return _kpi_total(kpis, parts, "total_revenue")


def total_expenses(kpis: DataFrame, parts=EXPENSE_TOTAL_PARTS) -> DataFrame:
    """Sum of the nine expense KPIs."""
    return _kpi_total(kpis, parts, "total_expenses")


def as_month(month) -> _dt.date:
    """First day of the month of a date or ``YYYY-MM[-DD]`` text."""
    if isinstance(month, str):
        parts = month.split("-")
        month = _dt.date(int(parts[0]), int(parts[1]), 1)
    return month.replace(day=1)


def kpis_for_month(kpis: DataFrame, month) -> DataFrame:
    """KPIs of every company for one month (any day of the month may be given)."""
    m = as_month(month)
    return (kpis.filter(F.col("month") == F.lit(m))
            .select("company_id", "metric_name", "value", "is_revenue"))


def latest_month(kpis: DataFrame) -> DataFrame:
    """Each company's newest KPI month, the month a run reports on."""
    return kpis.groupBy("company_id").agg(F.max("month").alias("month"))


def available_months(kpis: DataFrame) -> DataFrame:
    """Distinct KPI months per company with recency 1 for the newest."""
    months = kpis.select("company_id", "month").distinct()
    w = Window.partitionBy("company_id").orderBy(F.col("month").desc())
    return months.withColumn("recency", F.row_number().over(w))


def localized_kpis(kpis: DataFrame, catalogue=CATALOGUE) -> DataFrame:
    """KPIs with Turkish month label, Turkish metric label and compact amount text."""
    return kpis.select(*KPI_KEY,
                       month_label_tr(F.col("month")).alias("month_label_tr"),
                       metric_name_tr(F.col("metric_name"), catalogue).alias("metric_name_tr"),
                       amount_text(F.col("value")).alias("value_formatted"))


# Reference SQL (DuckDB) for the KPI queries, over the ledger_lines table.
KPI_SQL = f"""
WITH tagged AS ({tagged_lines_sql('ledger_lines')})
SELECT company_id, month, metric_name, CAST(SUM(amount) AS DECIMAL(18,2)) AS value, is_revenue
FROM tagged GROUP BY company_id, month, metric_name, is_revenue
"""

TAG_METRICS_SQL = f"""
SELECT source_report_id, line_no, company_id, month, metric_name, is_revenue, amount
FROM ({tagged_lines_sql('ledger_lines')}) t
"""

MONTHLY_KPIS_SQL = KPI_SQL

TOTAL_REVENUE_SQL = f"""
SELECT company_id, month, 'total_revenue' AS metric_name, CAST(SUM(value) AS DECIMAL(18,2)) AS value
FROM ({KPI_SQL}) k
WHERE metric_name IN ({', '.join(repr(p) for p in REVENUE_TOTAL_PARTS)})
GROUP BY company_id, month
"""

TOTAL_EXPENSES_SQL = f"""
SELECT company_id, month, 'total_expenses' AS metric_name, CAST(SUM(value) AS DECIMAL(18,2)) AS value
FROM ({KPI_SQL}) k
WHERE metric_name IN ({', '.join(repr(p) for p in EXPENSE_TOTAL_PARTS)})
GROUP BY company_id, month
"""

KPIS_FOR_MONTH_SQL = f"""
SELECT company_id, metric_name, value, is_revenue FROM ({KPI_SQL}) k WHERE month = DATE '2024-09-01'
"""

LATEST_MONTH_SQL = f"""
SELECT company_id, MAX(month) AS month FROM ({KPI_SQL}) k GROUP BY company_id
"""

AVAILABLE_MONTHS_SQL = f"""
SELECT company_id, month, CAST(ROW_NUMBER() OVER (PARTITION BY company_id ORDER BY month DESC) AS INTEGER) AS recency
FROM (SELECT DISTINCT company_id, month FROM ({KPI_SQL}) k) m
"""

METRIC_TRANSACTIONS_SQL = f"""
SELECT * FROM ledger_lines WHERE {next(m.sql_filter for m in CATALOGUE if m.name == 'advisory_expense')}
"""

def _localized_sql() -> str:
    from ledgerlens.functions.catalogue import metric_name_tr_sql
    from ledgerlens.functions.display import amount_text_sql, month_label_tr_sql

    return f"""
SELECT company_id, month, metric_name, {month_label_tr_sql('month')} AS month_label_tr,
  {metric_name_tr_sql('metric_name')} AS metric_name_tr, {amount_text_sql('value')} AS value_formatted
FROM ({KPI_SQL}) k
"""


LOCALIZED_KPIS_SQL = _localized_sql()
CATALOGUE_NAMES = metric_names()
