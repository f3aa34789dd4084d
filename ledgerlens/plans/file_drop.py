"""Loading a folder of report files on top of the reports stored so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ingest
from ledgerlens.plans.loading import append_lines
from ledgerlens.sources.report_files import read_report_files
from ledgerlens.sources.store import TableStore

FILE_COLUMNS = ["report_id", *ingest.PERIOD_KEY, "ingested_at"]


def new_files(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Files (``FILE_COLUMNS``) with what their company-period alone decides.

    ``outcome`` is ``already_stored`` where a stored report has the same company and period, ``repeated`` where an
    earlier file has (by ingested_at, then report_id), and NULL for files that are to be read.
    """
    known = stored.select(*ingest.PERIOD_KEY).distinct().withColumn("known", F.lit(True))
    first = arrived.groupBy(*ingest.PERIOD_KEY).agg(F.min(F.struct("ingested_at", "report_id")).report_id.alias("first"))
    outcome = (F.when(F.col("known"), F.lit("already_stored"))
               .when(F.col("first") != F.col("report_id"), F.lit("repeated")))
    # Few company-periods repeat so often that their files would fill a task: these rows hold no payload.
    return (arrived.join(first, ingest.PERIOD_KEY).join(known, ingest.PERIOD_KEY, "left")
            .select("report_id", "company_id", outcome.alias("outcome")))


def file_drop_load(spark: SparkSession, folder: str, manifest: DataFrame, stored: DataFrame, ledger: DataFrame,
                   companies: DataFrame, store: TableStore, as_of=None) -> DataFrame:
    """Load the report files in ``folder`` and say what became of each: ``report_id, company_id, outcome, lines_added``.

    ``manifest`` has path, report_id, company_id, period_start, period_end and ingested_at; entries without a file give
    no row. A company-period that ``stored`` (the bronze table) holds is not loaded again, whatever its report looks like;
    of several files for one period the first counts, even if it is ``invalid``. The others are ``loaded``: their lines
    join the ledger unless it has lines of that report already. Only those files are parsed.

    Writes ``raw_reports`` (stored and new reports, invalid ones as ``error``), ``ledger_lines_added`` and ``companies``,
    where unseen companies are called Unknown. With these tables, a second run finds every file already stored.
    """
    arrived = store.write(manifest.select("path", *FILE_COLUMNS), "manifest")
    files = read_report_files(spark, folder, arrived).join(arrived.select("report_id", "ingested_at"), "report_id")
    files = store.write(files, "files")
    decided = store.write(new_files(files.select(*FILE_COLUMNS), stored), "decided")

    to_read = files.join(decided.filter("outcome is null"), ["report_id", "company_id"], "left_semi")
    items = store.write(ingest.exploded_items(to_read, as_of), "staged_items")
    outcomes = store.write(ingest.report_outcomes(items), "load_outcomes")
    loaded = ingest.loaded_report_ids(ledger)
    lines = ingest.lines_of_valid_reports(items, outcomes).join(loaded.withColumnRenamed("report_id", "source_report_id"), "source_report_id", "left_anti")
    append_lines(store, ledger, lines)

    status = F.when(F.col("reason").isNull(), F.lit("processed")).otherwise(F.lit("error"))
    new = to_read.join(outcomes.select("report_id", status.alias("status")), "report_id").select(*stored.columns)
    store.write(stored.unionByName(new), "raw_reports")
    registered = ingest.register_companies(companies, files, files)
    store.write(ingest.company_table(registered, companies), "companies")

    read = (outcomes.join(loaded.withColumn("present", F.lit(True)), "report_id", "left")
            .select("report_id", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("invalid")).alias("read"),
                    F.when(F.col("reason").isNull() & F.col("present").isNull(), F.col("n_items")).alias("added")))
    return (decided.join(read, "report_id", "left")
            .select("report_id", "company_id", F.coalesce("outcome", "read").alias("outcome"),
                    F.coalesce("added", F.lit(0)).cast("bigint").alias("lines_added")))
