"""Streaming upkeep of bronze, KPIs and anomaly alerts as report payloads land.

Each stream is a ``readStream`` of bronze rows processed with ``foreachBatch``. Every
micro-batch writes its outputs to folders named by batch id and overwrites them on a
replay, and the stream's checkpoint records which batches committed, so a restart
neither loses nor repeats a report. Tables that the batches feed are read as the union
of those folders:

* landed payloads, their typed items, and the first arrival per company-period (small rows, no payload);
* KPI deltas: per batch, the signed sums of the lines of newly loaded reports;
* KPIs and detections: series are dealt to a fixed number of buckets by hash. A batch reads
  the buckets that its deltas fall into as the batch before left them, adds the deltas, detects
  anew (signals count rows, so a late month changes later months of its series) and writes
  these buckets. All others stay as they are, so a batch costs what it changes, not
  how long the stream has run;
* heads: per batch, the buckets it wrote. The latest batch of each bucket holds its current state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ingest, metrics, signals

KPI_KEY = ["company_id", "month", "metric_name"]
SERIES = ["company_id", "metric_name"]


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Union of all batch folders under ``root`` (only ids below ``before`` if given).

    Only a folder that does not exist yet counts as empty; any other error stops the batch.
    """
    try:
        df = spark.read.schema(schema + ", batch_id bigint").parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return df if before is None else df.filter(F.col("batch_id") < before)


FIRST_SCHEMA = "company_id string, period_start date, period_end date, ingested_at timestamp, report_id bigint"
KPI_SCHEMA = "company_id string, month date, metric_name string, is_revenue boolean, value decimal(28,2)"
LOADED_SCHEMA = "report_id bigint"
DETECTION_SCHEMA = ("company_id string, month date, metric_name string, prev_value decimal(18,2), "
                    "curr_value decimal(18,2), pct_change double, yoy_value decimal(18,2), yoy_pct double, "
                    "rolling_3m_avg double, rolling_pct double, zscore double, reason string, severity_score double")
STATE_SCHEMAS = {"kpis": KPI_SCHEMA, "detections": DETECTION_SCHEMA}


def _as_money(kpis: DataFrame) -> DataFrame:
    return kpis.select(*KPI_KEY, F.col("value").cast("decimal(18,2)").alias("value"), "is_revenue")


class ReportStream:
    """Incremental bronze, KPI and alert upkeep over a stream of bronze rows.

    ``root`` is a shared folder for this stream's tables. ``ledger`` is the ledger at the
    first start; its KPIs and report ids are kept then, so a restart may pass a ledger that
    has gained the streamed lines since, and counts none of them twice. ``buckets`` stays the
    same for the life of the stream.
    """

    def __init__(self, spark: SparkSession, root: str, ledger: DataFrame, as_of=None, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")
        self.ledger = ledger
        self.as_of = as_of

    def path(self, name: str) -> str:
        """Folder of one of the stream's tables."""
        return f"{self.root}/{name}"

    # -- per micro-batch ---------------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; every output is keyed by ``batch_id`` so a replay overwrites it."""
        spark = self.spark
        batch = batch.select("report_id", "company_id", "period_start", "period_end", "payload",
                             "ingested_at", "status")
        batch.write.mode("overwrite").parquet(_batch_path(self.path("landed"), batch_id))
        landed = spark.read.parquet(_batch_path(self.path("landed"), batch_id))
        (ingest.first_payload_per_period(landed).select(*FIRST_SCHEMA_COLS)
         .write.mode("overwrite").parquet(_batch_path(self.path("firsts"), batch_id)))

        # Reports append_transactions would load: pending, valid, not in the ledger and
        # not loaded by an earlier batch.
        earlier = _read_batches(spark, self.path("loaded"), LOADED_SCHEMA, before=batch_id).select("report_id")
        # New reports have new ids, so this range skips most files of ids by their statistics.
        first, last = landed.agg(F.min("report_id"), F.max("report_id")).first()
        known = spark.read.parquet(self.path("base_loaded")).unionByName(earlier).filter(F.col("report_id").between(first, last))
        fresh = landed.filter(F.col("status") == "pending").join(known, "report_id", "left_anti")
        # A batch often lands as one file, which one task would read: dealt out by report, all tasks parse, and only once.
        staged = _batch_path(self.path("staged_items"), batch_id)
        ingest.exploded_items(fresh.repartition("report_id"), self.as_of).write.mode("overwrite").parquet(staged)
        items = spark.read.parquet(staged)
        loaded = _batch_path(self.path("loaded"), batch_id)
        (ingest.report_outcomes(items).filter(F.col("reason").isNull()).select("report_id")
         .write.mode("overwrite").parquet(loaded))
        lines = ingest.lines_of_reports(items, spark.read.parquet(loaded))
        delta = (metrics.tag_metrics(lines).groupBy(*KPI_KEY, "is_revenue")
                 .agg(F.sum("amount").alias("value")))
        delta.write.mode("overwrite").parquet(_batch_path(self.path("kpi_deltas"), batch_id))
        delta = spark.read.parquet(_batch_path(self.path("kpi_deltas"), batch_id))
        touched = [r.bucket for r in delta.select(self._bucket()).distinct().collect()]
        added = delta.select(*KPI_KEY, F.col("value").cast("decimal(28,2)"), "is_revenue")
        sums = (self._state("kpis", before=batch_id, only=touched).unionByName(added)
                .groupBy(*KPI_KEY, "is_revenue").agg(F.sum("value").cast("decimal(28,2)").alias("value")))
        self._write_state(sums, batch_id)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*SERIES), F.lit(self.buckets)).alias("bucket")

    def _write_state(self, kpis: DataFrame, batch_id: int) -> None:
        """Write whole buckets of KPIs and their detections; only then do they count as current."""
        def write(rows: DataFrame, name: str) -> None:
            (rows.withColumn("bucket", self._bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket")
             .parquet(_batch_path(self.path(name), batch_id)))

        write(kpis, "kpis")
        now = self.spark.read.schema(KPI_SCHEMA).parquet(_batch_path(self.path("kpis"), batch_id))
        write(signals.detect_anomalies(_as_money(now)), "detections")
        now.select(self._bucket()).distinct().coalesce(1).write.mode("overwrite").parquet(_batch_path(self.path("heads"), batch_id))

    def _state(self, name: str, before: int | None = None, only: list[int] | None = None) -> DataFrame:
        """KPIs or detections as the last batch (below ``before``) left them, of all buckets or ``only`` some."""
        latest = (_read_batches(self.spark, self.path("heads"), "bucket int", before).groupBy("bucket")
                  .agg(F.max("batch_id").alias("batch_id")).collect())  # one row per bucket
        kept = [r for r in latest if only is None or r.bucket in only]
        state = self.spark.createDataFrame([], STATE_SCHEMAS[name])
        for batch_id in sorted({r.batch_id for r in kept}):
            part = self.spark.read.schema(f"{STATE_SCHEMAS[name]}, bucket int").parquet(_batch_path(self.path(name), batch_id))
            state = state.unionByName(part.filter(F.col("bucket").isin([r.bucket for r in kept if r.batch_id == batch_id])).drop("bucket"))
        return state

    # -- tables fed by the batches -----------------------------------------------------
    def bronze(self) -> DataFrame:
        """Bronze as ingest_reports gives it: the first payload per company-period, pending."""
        firsts = _read_batches(self.spark, self.path("firsts"), FIRST_SCHEMA)
        winners = (firsts.groupBy(*ingest.PERIOD_KEY).agg(F.min(F.struct("ingested_at", "report_id")).alias("w"))
                   .select("w.report_id"))
        landed = (_read_batches(self.spark, self.path("landed"), RAW_REPORTS_SCHEMA).drop("batch_id")
                  .dropDuplicates(["report_id"]))
        return (landed.join(winners, "report_id", "left_semi")
                .select("report_id", "company_id", "period_start", "period_end", "ingested_at",
                        F.lit("pending").alias("status")))

    def prepare(self) -> None:
        """Write report ids, KPIs and detections of the starting ledger, unless an earlier start has.

        KPIs and detections become the state before the first batch.
        """
        self._written_once("base_loaded", lambda: ingest.loaded_report_ids(self.ledger))
        kpis = self._written_once("base_kpis", lambda: metrics.monthly_kpis(self.ledger))
        if not _read_batches(self.spark, self.path("heads"), "bucket int").take(1):
            self._write_state(kpis.select(*KPI_KEY, "is_revenue", F.col("value").cast("decimal(28,2)")), -1)

    def _written_once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # absent, or cut off before any file
                raise
        make().write.mode("append").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def kpis(self) -> DataFrame:
        """Current KPIs: those of the starting ledger plus the lines of every report loaded since."""
        return _as_money(self._state("kpis"))

    def alerts(self) -> DataFrame:
        """The anomaly set of the current KPIs."""
        return self._state("detections")

    # -- running ---------------------------------------------------------------------
    def start(self, source: DataFrame, checkpoint: str, trigger_once: bool = True):
        """Start the stream over ``source`` (a streaming DataFrame of bronze rows)."""
        self.prepare()
        writer = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if trigger_once else writer
        return writer.start()


FIRST_SCHEMA_COLS = ["company_id", "period_start", "period_end", "ingested_at", "report_id"]

RAW_REPORTS_SCHEMA = ("report_id bigint, company_id string, period_start date, period_end date, payload string, "
                      "ingested_at timestamp, status string")


def report_stream_source(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of bronze rows from Parquet files landing in ``folder``."""
    return (spark.readStream.schema(RAW_REPORTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
