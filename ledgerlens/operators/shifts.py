"""Lasting changes of a KPI's level, told apart from one-off spikes."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KPI_KEY = ["company_id", "month", "metric_name"]


def run_costs(values: list[int], start: int, shortest: int) -> Iterator[tuple[int, int]]:
    """``(end, cost)`` of every run from ``start`` with ``shortest`` values or more.

    The cost is the sum of distances to the run's median, the lower one of two.
    """
    seen: list[int] = []
    for end, value in enumerate(values[start:], start + 1):
        insort(seen, value)
        if len(seen) >= shortest:
            middle = (len(seen) - 1) // 2
            low, high = seen[:middle], seen[middle:]
            yield end, sum(high) - sum(low) - seen[middle] * (len(high) - len(low))


def level_runs(values: list[int], shortest: int = 6, part: int = 5) -> list[int]:
    """Where the runs of the best cut start, 0 first.

    The best cut has the least sum of run costs plus, for each run after the first, the uncut series' cost divided by
    ``part``. Of equal cuts the one with fewest runs counts, then the one whose second run starts first, and so on.
    """
    if len(values) < 2 * shortest:
        return [0]
    whole = dict(run_costs(values, 0, len(values)))[len(values)]
    best = {0: (0, 0, ())}  # by where the last run ends: cost times part, number of runs, starts
    for start in range(len(values) - shortest + 1):
        if start not in best:
            continue
        cost, runs, starts = best[start]
        for end, own in run_costs(values, start, shortest):
            cut = cost + part * own + (whole if start else 0), runs + 1, (*starts, start)
            best[end] = min(best.get(end, cut), cut)
    return list(best[len(values)][2])


def level_shifts(kpis: DataFrame, detected: DataFrame, shortest: int = 6) -> DataFrame:
    """Every new level of every KPI series, with the level before, its months and how many of them are flagged.

    A series is one list per company and metric, one value per month, and is cut by ``level_runs``. Missing months are
    skipped. ``detected`` has the flagged KPI-months. Columns: ``company_id, metric_name, month, old_level, new_level,
    months, flagged``.
    """
    flags = detected.select(*KPI_KEY, F.lit(1).alias("flag"))
    point = F.struct("month", (F.col("value") * 100).cast("bigint").alias("value"), F.coalesce("flag", F.lit(0)).alias("flag"))
    series = (kpis.join(flags, KPI_KEY, "left").groupBy("company_id", "metric_name").agg(F.sort_array(F.collect_list(point)).alias("points"))
              .select("company_id", "metric_name", F.col("points.month").alias("months"), F.col("points.value").alias("values"),
                      F.col("points.flag").alias("flags")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for company, metric, months, values, flags in batch.itertuples(index=False):
                values = [int(v) for v in values]
                starts = level_runs(values, shortest)
                ends = [*starts[1:], len(values)]
                levels = [Decimal(sorted(values[a:b])[(b - a - 1) // 2]).scaleb(-2) for a, b in zip(starts, ends)]
                rows += [(company, metric, months[a], old, new, b - a, int(sum(flags[a:b])))
                         for a, b, old, new in zip(starts[1:], ends[1:], levels, levels[1:])]
            yield pd.DataFrame(rows, columns=["company_id", "metric_name", "month", "old_level", "new_level", "months", "flagged"])

    return series.mapInPandas(cut, "company_id string, metric_name string, month date, old_level decimal(18,2), new_level decimal(18,2), "
                                   "months bigint, flagged bigint")
