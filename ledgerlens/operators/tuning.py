"""How detection would differ: under other thresholds, at earlier cut-offs, without double loads."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import CATALOGUE, MetricDefinition
from ledgerlens.operators import ingest, metrics, signals
from ledgerlens.sources.store import TableStore

KPI_KEY = ["company_id", "month", "metric_name"]


def judged(kpis: DataFrame) -> DataFrame:
    """Every KPI-month with its value and its detection reason (NULL: not flagged)."""
    return signals.with_signals(kpis).select(*KPI_KEY, "value", signals.reason().alias("reason"))


def threshold_tuning(kpis: DataFrame, anomalies: DataFrame, yoy: Sequence[float] = (30, 50, 100, 200),
                     rolling: Sequence[float] = (25, 50, 100, 200), z: Sequence[float] = (2, 3, 4)) -> DataFrame:
    """Flagged KPI-months per combination of thresholds, and how many of them people confirmed or muted.

    Thresholds are given in ascending order. KPI-months are first counted by how many
    thresholds of each kind they reach, so the combinations meet a few hundred counts only.
    """
    def reached(hit: Callable[[float], Column], thresholds: Sequence[float]) -> Column:
        return F.size(F.array_compact(F.array(*[F.when(hit(t), 1) for t in thresholds])))

    triage = anomalies.groupBy(*KPI_KEY).agg(*[F.bool_or(F.col("status") == s).alias(s) for s in ("confirmed", "muted")])
    levels = signals.with_signals(kpis).select(*KPI_KEY, reached(signals.yoy_hit, yoy).alias("y"),
                                               reached(signals.rolling_hit, rolling).alias("r"),
                                               reached(signals.z_hit, z).alias("z"))
    counts = (levels.join(triage, KPI_KEY, "left").groupBy("y", "r", "z")
              .agg(F.count("*").alias("flagged"), F.count_if("confirmed").alias("confirmed"), F.count_if("muted").alias("muted")))
    nothing = kpis.sparkSession.createDataFrame([(0, 0, 0, 0, 0, 0)], counts.schema)  # an empty ledger gives zeros too
    settings = F.array(*[
        F.struct(F.lit(float(a)).alias("yoy_threshold"), F.lit(float(b)).alias("rolling_threshold"),
                 F.lit(float(c)).alias("z_threshold"), ((F.col("y") > i) | (F.col("r") > j) | (F.col("z") > k)).alias("hit"))
        for (i, a), (j, b), (k, c) in product(enumerate(yoy), enumerate(rolling), enumerate(z))])
    return (counts.unionByName(nothing).select("flagged", "confirmed", "muted", F.inline(settings))
            .groupBy("yoy_threshold", "rolling_threshold", "z_threshold")
            .agg(*[F.sum(F.when(F.col("hit"), F.col(c)).otherwise(0)).alias(c) for c in ("flagged", "confirmed", "muted")]))


def detection_backtest(ledger: DataFrame) -> DataFrame:
    """Flags that later postings created or removed, per company and cut-off month.

    A report is posted in its newest month. Lines are summed per posting month first, so
    each cut-off adds up sums instead of reading lines again.
    """
    report = ["company_id", "source_report_id"]
    posted = ledger.groupBy(*report).agg(F.max("month").alias("posted")).withColumnsRenamed({c: f"_{c}" for c in report})
    sums = (metrics.tag_metrics(ledger).groupBy(*report, "month", "metric_name").agg(F.sum("amount").alias("value")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in report]
    by_posting = (sums.join(posted, same[0] & same[1]).groupBy(*KPI_KEY, "posted").agg(F.sum("value").alias("value")))

    cutoffs = posted.select(F.col("_company_id").alias("company_id"), F.col("posted").alias("cutoff_month")).distinct()
    run = F.struct("company_id", "cutoff_month")  # each cut-off is a series of its own
    then = judged(by_posting.join(cutoffs, "company_id").filter("posted <= cutoff_month")
                  .groupBy(run.alias("company_id"), "month", "metric_name").agg(F.sum("value").cast(metrics.MONEY).alias("value")))
    then = then.select("company_id.*", "month", "metric_name", F.col("value").alias("cutoff_value"), F.col("reason").alias("_then"))
    now = (judged(metrics.monthly_kpis(ledger)).join(cutoffs, "company_id").filter("month <= cutoff_month")
           .withColumnsRenamed({"value": "final_value", "reason": "_now"}))
    key = ["company_id", "cutoff_month", "month", "metric_name"]
    return (now.join(then, key, "left").filter(F.col("_now").isNull() != F.col("_then").isNull())
            .select(*key, F.when(F.col("_then").isNull(), F.lit("created")).otherwise(F.lit("removed")).alias("change"),
                    F.coalesce("_now", "_then").alias("reason"), "cutoff_value", "final_value"))


def marked(ledger: DataFrame, columns: Sequence[str], store: TableStore | None, name: str) -> DataFrame:
    """``ledger`` with ``_again``: whether another line has the same hash over ``columns``.

    Whole lines are shuffled once, without a sort. With a ``store`` the result is written as ``name``, to be read more than once.
    """
    hashed = ledger.select(*ingest.LEDGER_COLUMNS, F.xxhash64(*columns).alias("_h"))
    again = hashed.groupBy("_h").agg(F.count("*").alias("_n")).filter("_n > 1").hint("shuffle_hash")
    lines = hashed.join(again, "_h", "left").select(*ingest.LEDGER_COLUMNS, F.col("_n").isNotNull().alias("_again"))
    return store.write(lines, name) if store else lines


def without_copies(ledger: DataFrame, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """``(repaired ledger, removed copies)``: one row stays of rows that agree in every column.

    Only rows whose hash repeats are grouped on all columns; the others stay where they are.
    """
    cols = ingest.LEDGER_COLUMNS
    lines = marked(ledger, cols, store, "lines_by_copies")
    counted = lines.filter("_again").groupBy(*cols).agg(F.count("*").cast("int").alias("_n"))
    repaired = lines.filter("NOT _again").select(*cols).unionByName(counted.select(*cols))
    extra = F.explode(F.sequence(F.lit(2), F.col("_n")))
    return repaired, counted.filter("_n > 1").select(*cols, extra.alias("copy"))


def plain(name: str) -> str:
    """A name without case, accents and outer blanks."""
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
    return bare.lower().replace("ı", "i").strip()


def forgiving(catalogue: Sequence[MetricDefinition] = CATALOGUE) -> list[MetricDefinition]:
    """The catalogue for lines whose names ``with_plain_names`` has rewritten: its own names and words are plain too."""
    return [replace(m, sql_filter=re.sub("'([^']*)'", lambda quoted: f"'{plain(quoted[1])}'", m.sql_filter)) for m in catalogue]


def with_plain_names(ledger: DataFrame) -> DataFrame:
    """The ledger with plain account names. Each distinct name is rewritten once."""
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{f"_{c}": batch[c].map(plain, na_action="ignore") for c in ("account_name", "coa_name")})

    names = ["account_name", "coa_name"]
    known = (ledger.select(*names).distinct().mapInPandas(rewrite, "account_name string, coa_name string, _account_name string, _coa_name string")
             .withColumnsRenamed({c: f"_of{c}" for c in names}))
    same = [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in names]
    return ledger.join(known, same[0] & same[1]).withColumns({c: F.col(f"_{c}") for c in names}).select(*ledger.columns)


def catalogue_trial(ledger: DataFrame, store: TableStore, catalogue: Sequence[MetricDefinition] = CATALOGUE) -> DataFrame:
    """Every KPI-month whose value or flag changes if the catalogue forgives case, accents and outer blanks.

    ``added_lines`` counts the lines that only the forgiving catalogue puts there; a flag can change without any, through
    other months of its series. Old values are NULL where a KPI-month is new.
    """
    def found(lines: DataFrame, metrics_: Sequence[MetricDefinition], name: str) -> DataFrame:
        tagged = metrics.tag_metrics(lines, metrics_).groupBy(*KPI_KEY).agg(F.sum("amount").cast(metrics.MONEY).alias("value"), F.count("*").alias("lines"))
        kpis = store.write(tagged, f"{name}_kpis")
        reasons = judged(kpis.drop("lines")).withColumnsRenamed({"value": f"{name}_value", "reason": f"{name}_reason"})
        return reasons.join(kpis.select(*KPI_KEY, F.col("lines").alias(f"{name}_lines")), KPI_KEY)

    both = found(with_plain_names(ledger), forgiving(catalogue), "new").join(found(ledger, catalogue, "old"), KPI_KEY, "left")
    same = F.col("old_value").eqNullSafe(F.col("new_value")) & F.col("old_reason").eqNullSafe(F.col("new_reason"))
    return both.filter(~same).select(*KPI_KEY, "old_value", "new_value", "old_reason", "new_reason",
                                     (F.col("new_lines") - F.coalesce("old_lines", F.lit(0))).alias("added_lines"))


#: What makes two ledger lines alike, whatever report and place they come from.
LINE_CONTENT = [c for c in ingest.LEDGER_COLUMNS if c not in ("source_report_id", "line_no")]


def without_resent(ledger: DataFrame, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """``(remaining ledger, resent lines)`` of a ledger without copies.

    Alike lines of one report are numbered. A line is resent if a report with a smaller id holds an alike line of the same
    number, so what remains of a line is the most that any one report holds. Resent lines carry that report as
    ``first_report_id``. Only lines whose content occurs again are compared in full.
    """
    lines = marked(ledger, LINE_CONTENT, store, "lines_by_content")
    content = F.struct(*LINE_CONTENT).alias("_content")  # a struct's NULLs are equal to each other when grouped or joined
    number = F.row_number().over(Window.partitionBy("_content", "source_report_id").orderBy("line_no")).alias("_number")
    numbered = lines.filter("_again").select("source_report_id", "line_no", content).select("*", number)
    first = (numbered.groupBy(F.col("_content").alias("_alike"), F.col("_number").alias("_same"))
             .agg(F.min("source_report_id").alias("first_report_id")))
    told = (numbered.join(first, F.col("_content").eqNullSafe(F.col("_alike")) & (F.col("_number") == F.col("_same")))
            .select("source_report_id", "line_no", "first_report_id", "_content.*"))
    fresh = F.col("first_report_id") == F.col("source_report_id")
    remaining = lines.filter("NOT _again").select(*ingest.LEDGER_COLUMNS).unionByName(
        told.filter(fresh).select(*ingest.LEDGER_COLUMNS))
    return remaining, told.filter(~fresh).select(*ingest.LEDGER_COLUMNS, "first_report_id")


def changed_kpis(old: DataFrame, new: DataFrame) -> DataFrame:
    """KPI-months whose value or detection reason differs between two KPI tables with the same keys."""
    a, b = (judged(k).withColumnsRenamed({"value": f"{n}_value", "reason": f"{n}_reason"}) for k, n in ((old, "old"), (new, "new")))
    same = F.col("old_value").eqNullSafe(F.col("new_value")) & F.col("old_reason").eqNullSafe(F.col("new_reason"))
    return a.join(b, KPI_KEY).filter(~same).select(*KPI_KEY, "old_value", "new_value", "old_reason", "new_reason")


# Reference SQL (DuckDB): lines that a later report sent again.
RESENT_LINES_SQL = f"""
WITH lines AS (SELECT DISTINCT {", ".join(ingest.LEDGER_COLUMNS)} FROM ledger_lines),
numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source_report_id, {", ".join(LINE_CONTENT)} ORDER BY line_no) AS number FROM lines)
SELECT * FROM (
  SELECT source_report_id, line_no, company_id, month, amount,
    MIN(source_report_id) OVER (PARTITION BY number, {", ".join(LINE_CONTENT)}) AS first_report_id FROM numbered) x
WHERE first_report_id < source_report_id
"""
