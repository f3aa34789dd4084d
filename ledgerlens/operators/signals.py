"""Detection signals over KPI series and the anomaly rule.

A series is the KPI rows of one (company, metric) ordered by month. Every frame
counts rows, not calendar months: "last year" is the row twelve rows back, which is
further back after a missing month. All frames share one partitioning and order, so
Catalyst plans them as a single shuffle and a single Window node. A series holds one
row per month, so no partition can grow beyond the number of months.

Percent thresholds are decided exactly on decimal sums without dividing:
``|v*n - s| * 100 >= t * |s|`` for a mean ``s/n``, so a 25.000% deviation qualifies.
The reported percentages are doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.metrics import KPI_SQL as _KPI

KPI_KEY = ["company_id", "month", "metric_name"]

DEFAULT_YOY_THRESHOLD = 30.0
DEFAULT_ROLLING_THRESHOLD = 25.0
DEFAULT_Z_THRESHOLD = 2.0
SEVERITY_Z_WEIGHT = 15


def _series() -> Window:
    return Window.partitionBy("company_id", "metric_name").orderBy("month")


def _pct(delta: Column, base: Column) -> Column:
    """``delta / |base| * 100`` as a double; NULL when base is NULL or 0."""
    return F.try_divide(delta.cast("double"), F.abs(base).cast("double")) * F.lit(100.0)


def _dec(x: float) -> Column:
    return F.lit(Decimal(str(x)))


def with_signals(kpis: DataFrame) -> DataFrame:
    """Add every signal column to the KPI rows in one select over one window spec.

    Added: prev_value, pct_change (vs |prev|), signed_pct_change (vs signed prev),
    yoy_value, yoy_pct, rolling_3m_avg, rolling_pct, zscore and the exact decimal
    parts used by the threshold tests (_s3, _n3).
    """
    w = _series()
    w3 = w.rowsBetween(-3, -1)
    w6 = w.rowsBetween(-6, -1)
    v = F.col("value")
    prev = F.lag(v, 1).over(w)
    yoy = F.lag(v, 12).over(w)
    s3 = F.sum(v).over(w3)
    n3 = F.count(v).over(w3)
    vd = v.cast("double")
    mean6 = F.avg(vd).over(w6)
    sd6 = F.stddev_samp(vd).over(w6)
    n6 = F.count(v).over(w6)
    df = kpis.select("*", prev.alias("prev_value"), yoy.alias("yoy_value"),
                     s3.alias("_s3"), n3.alias("_n3"), mean6.alias("_mean6"),
                     sd6.alias("_sd6"), n6.alias("_n6"))
    return (df
            .withColumn("pct_change", _pct(v - F.col("prev_value"), F.col("prev_value")))
            .withColumn("signed_pct_change",
                        F.try_divide((v - F.col("prev_value")).cast("double"),
                                     F.col("prev_value").cast("double")) * F.lit(100.0))
            .withColumn("yoy_pct", _pct(v - F.col("yoy_value"), F.col("yoy_value")))
            .withColumn("rolling_3m_avg", F.try_divide(F.col("_s3").cast("double"),
                                                       F.col("_n3").cast("double")))
            .withColumn("rolling_pct", _pct(v * F.col("_n3") - F.col("_s3"), F.col("_s3")))
            .withColumn("zscore", F.when((F.col("_n6") >= 2) & (F.col("_sd6") != 0),
                                         (vd - F.col("_mean6")) / F.col("_sd6"))))


def yoy_hit(t: float) -> Column:
    """At least ``t`` percent off the value a year earlier."""
    y = F.col("yoy_value")
    return (y.isNotNull() & (y != 0)
            & (F.abs(F.col("value") - y) * 100 >= _dec(t) * F.abs(y)))


def rolling_hit(t: float) -> Column:
    """At least ``t`` percent off the mean of the previous three rows."""
    s, n = F.col("_s3"), F.col("_n3")
    return (s.isNotNull() & (s != 0)
            & (F.abs(F.col("value") * n - s) * 100 >= _dec(t) * F.abs(s)))


def z_hit(t: float) -> Column:
    """At least ``t`` standard deviations off the mean of the previous six rows."""
    return F.col("zscore").isNotNull() & (F.abs(F.col("zscore")) >= F.lit(float(t)))


def reason(yoy_threshold=DEFAULT_YOY_THRESHOLD, rolling_threshold=DEFAULT_ROLLING_THRESHOLD,
           z_threshold=DEFAULT_Z_THRESHOLD) -> Column:
    """First matching detection reason; NULL when nothing fires. Bounds are inclusive."""
    y, r, z = yoy_hit(yoy_threshold), rolling_hit(rolling_threshold), z_hit(z_threshold)
    return (F.when(y & r, F.lit("yoy_and_rolling"))
            .when(y, F.lit("yoy"))
            .when(r, F.lit("rolling"))
            .when(z, F.lit("zscore")))


def severity() -> Column:
    """Largest of |yoy %|, |rolling %| and 15 x |z|, with NULL taken as 0."""
    return F.greatest(F.coalesce(F.abs(F.col("yoy_pct")), F.lit(0.0)),
                      F.coalesce(F.abs(F.col("rolling_pct")), F.lit(0.0)),
                      F.coalesce(F.abs(F.col("zscore")) * SEVERITY_Z_WEIGHT, F.lit(0.0)))


def kpis_with_change(kpis: DataFrame) -> DataFrame:
    """Previous row of the series and change in percent of the signed previous value."""
    return with_signals(kpis).select(*KPI_KEY, "value", "prev_value",
                                     F.col("signed_pct_change").alias("pct_change"))


def mom_change(kpis: DataFrame) -> DataFrame:
    """Change against the previous row, in percent of the absolute previous value."""
    return with_signals(kpis).select(*KPI_KEY, "prev_value", "pct_change")


def yoy_change(kpis: DataFrame) -> DataFrame:
    """Change against the row twelve rows back (same month last year when no month is missing)."""
    return with_signals(kpis).select(*KPI_KEY, "yoy_value", "yoy_pct")


def rolling_deviation(kpis: DataFrame) -> DataFrame:
    """Deviation from the mean of up to three earlier rows."""
    return with_signals(kpis).select(*KPI_KEY, "rolling_3m_avg", "rolling_pct")


def rolling_zscore(kpis: DataFrame) -> DataFrame:
    """Z-score against up to six earlier rows with the sample deviation."""
    return with_signals(kpis).select(*KPI_KEY, "zscore")


def severity_score(kpis: DataFrame) -> DataFrame:
    """Composite severity of every KPI-month, flagged or not."""
    return with_signals(kpis).select(*KPI_KEY, severity().alias("severity_score"))


def classify_anomalies(kpis: DataFrame, yoy_threshold=DEFAULT_YOY_THRESHOLD,
                       rolling_threshold=DEFAULT_ROLLING_THRESHOLD,
                       z_threshold=DEFAULT_Z_THRESHOLD) -> DataFrame:
    """Detection reason under the given thresholds; unflagged KPI-months are dropped."""
    r = reason(yoy_threshold, rolling_threshold, z_threshold)
    return (with_signals(kpis).select(*KPI_KEY, r.alias("reason"))
            .filter(F.col("reason").isNotNull()))


DETECTION_COLUMNS = [
    "company_id", "month", "metric_name", "prev_value", "curr_value", "pct_change",
    "yoy_value", "yoy_pct", "rolling_3m_avg", "rolling_pct", "zscore", "reason",
    "severity_score",
]


def detect_anomalies(kpis: DataFrame, yoy_threshold=DEFAULT_YOY_THRESHOLD,
                     rolling_threshold=DEFAULT_ROLLING_THRESHOLD,
                     z_threshold=DEFAULT_Z_THRESHOLD) -> DataFrame:
    """Flag KPI-months that break from last year, the recent mean or the recent spread.

    One row per flagged KPI row with its reason, signals and severity. pct_change is
    month-on-month for display only; it neither flags nor scores.
    """
    r = reason(yoy_threshold, rolling_threshold, z_threshold)
    return (with_signals(kpis)
            .select("*", r.alias("reason"), severity().alias("severity_score"))
            .filter(F.col("reason").isNotNull())
            .withColumnRenamed("value", "curr_value")
            .select(*DETECTION_COLUMNS))


def _signals_sql(kpi_sql: str) -> str:
    return f"""
WITH k AS ({kpi_sql}),
w AS (
  SELECT *,
    LAG(value, 1) OVER s AS prev_value,
    LAG(value, 12) OVER s AS yoy_value,
    SUM(value) OVER (s ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS s3,
    COUNT(value) OVER (s ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS n3,
    AVG(CAST(value AS DOUBLE)) OVER (s ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS mean6,
    STDDEV_SAMP(CAST(value AS DOUBLE)) OVER (s ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS sd6,
    COUNT(value) OVER (s ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS n6
  FROM k WINDOW s AS (PARTITION BY company_id, metric_name ORDER BY month)
),
sig AS (
  SELECT *,
    CASE WHEN prev_value <> 0 THEN CAST(value - prev_value AS DOUBLE) / ABS(CAST(prev_value AS DOUBLE)) * 100 END AS pct_change,
    CASE WHEN prev_value <> 0 THEN CAST(value - prev_value AS DOUBLE) / CAST(prev_value AS DOUBLE) * 100 END AS signed_pct_change,
    CASE WHEN yoy_value <> 0 THEN CAST(value - yoy_value AS DOUBLE) / ABS(CAST(yoy_value AS DOUBLE)) * 100 END AS yoy_pct,
    CASE WHEN n3 > 0 THEN CAST(s3 AS DOUBLE) / n3 END AS rolling_3m_avg,
    CASE WHEN s3 <> 0 THEN CAST(value * n3 - s3 AS DOUBLE) / ABS(CAST(s3 AS DOUBLE)) * 100 END AS rolling_pct,
    CASE WHEN n6 >= 2 AND sd6 <> 0 THEN (CAST(value AS DOUBLE) - mean6) / sd6 END AS zscore
  FROM w
)
"""


def _reason_sql(y=DEFAULT_YOY_THRESHOLD, r=DEFAULT_ROLLING_THRESHOLD, z=DEFAULT_Z_THRESHOLD) -> str:
    yh = f"(yoy_value <> 0 AND ABS(value - yoy_value) * 100 >= {y} * ABS(yoy_value))"
    rh = f"(s3 <> 0 AND ABS(value * n3 - s3) * 100 >= {r} * ABS(s3))"
    zh = f"(zscore IS NOT NULL AND ABS(zscore) >= {z})"
    return (f"CASE WHEN {yh} AND {rh} THEN 'yoy_and_rolling' WHEN {yh} THEN 'yoy' "
            f"WHEN {rh} THEN 'rolling' WHEN {zh} THEN 'zscore' END")


SEVERITY_SQL = ("GREATEST(COALESCE(ABS(yoy_pct), 0), COALESCE(ABS(rolling_pct), 0), "
                "COALESCE(ABS(zscore) * 15, 0))")


def signals_sql(kpi_sql: str, select: str) -> str:
    """Reference SQL (DuckDB) that computes the signals over ``kpi_sql`` and selects ``select``."""
    return _signals_sql(kpi_sql) + f"SELECT {select} FROM sig"


def detection_sql(kpi_sql: str, y=DEFAULT_YOY_THRESHOLD, r=DEFAULT_ROLLING_THRESHOLD,
                  z=DEFAULT_Z_THRESHOLD) -> str:
    """Reference SQL (DuckDB) for detection over ``kpi_sql``."""
    return _signals_sql(kpi_sql) + f"""
SELECT company_id, month, metric_name, prev_value, value AS curr_value, pct_change, yoy_value,
  yoy_pct, rolling_3m_avg, rolling_pct, zscore, reason, severity_score
FROM (SELECT *, {_reason_sql(y, r, z)} AS reason, {SEVERITY_SQL} AS severity_score FROM sig) x
WHERE reason IS NOT NULL
"""


# Reference SQL (DuckDB) for the signal queries over the ledger_lines table.
KPIS_WITH_CHANGE_SQL = signals_sql(_KPI, "company_id, month, metric_name, value, prev_value, signed_pct_change AS pct_change")
MOM_CHANGE_SQL = signals_sql(_KPI, "company_id, month, metric_name, prev_value, pct_change")
YOY_CHANGE_SQL = signals_sql(_KPI, "company_id, month, metric_name, yoy_value, yoy_pct")
ROLLING_DEVIATION_SQL = signals_sql(_KPI, "company_id, month, metric_name, rolling_3m_avg, rolling_pct")
ROLLING_ZSCORE_SQL = signals_sql(_KPI, "company_id, month, metric_name, zscore")
SEVERITY_SCORE_SQL = signals_sql(_KPI, f"company_id, month, metric_name, {SEVERITY_SQL} AS severity_score")
CLASSIFY_ANOMALIES_SQL = (_signals_sql(_KPI) + f"SELECT company_id, month, metric_name, reason FROM "
                          f"(SELECT *, {_reason_sql(50.0, 40.0, 3.0)} AS reason FROM sig) x WHERE reason IS NOT NULL")
DETECT_ANOMALIES_SQL = detection_sql(_KPI)


def yoy_misaligned_months(kpis: DataFrame) -> DataFrame:
    """KPI-months whose year-over-year signal compares with another month than last year's.

    "Last year" is twelve rows back in a series, so after a missing month the compared row
    lies more than twelve calendar months back. One row per KPI row with a compared row
    that is not exactly twelve months earlier, with that month and the distance in months.
    """
    back = F.lag("month", 12).over(_series())
    df = kpis.select(*KPI_KEY, back.alias("compared_month"))
    apart = (F.year("month") * 12 + F.month("month")) - (F.year("compared_month") * 12 + F.month("compared_month"))
    return (df.filter(F.col("compared_month").isNotNull())
            .select(*KPI_KEY, "compared_month", apart.cast("int").alias("months_apart"))
            .filter(F.col("months_apart") != 12))


YOY_MISALIGNED_MONTHS_SQL = f"""
SELECT company_id, month, metric_name, compared_month,
  CAST((year(month) * 12 + month(month)) - (year(compared_month) * 12 + month(compared_month)) AS INTEGER) AS months_apart
FROM (SELECT *, LAG(month, 12) OVER (PARTITION BY company_id, metric_name ORDER BY month) AS compared_month
      FROM ({_KPI}) k) x
WHERE compared_month IS NOT NULL
  AND (year(month) * 12 + month(month)) - (year(compared_month) * 12 + month(compared_month)) <> 12
"""
