"""Merges of fresh results into stored tables, as pure functions (stored, incoming) -> new.

Parquet tables cannot be updated in place, so every merge builds the new table with
joins and the caller writes it to a new folder. Triage status, creation times and
model text cannot be recomputed, so the merges carry them forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.narrative import parse_highlight_reply

KPI_KEY = ["company_id", "month", "metric_name"]


def stable_id(*cols: Column) -> Column:
    """A non-negative bigint id derived from a natural key, stable across reruns."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def upsert_kpis(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming values overwrite on the key; keys only in the stored table stay."""
    new = incoming.select(*KPI_KEY, F.col("value").alias("n_value"),
                          F.col("is_revenue").alias("n_rev"), F.lit(True).alias("_in"))
    old = existing.select(*KPI_KEY, F.col("value").alias("o_value"),
                          F.col("is_revenue").alias("o_rev"))
    j = old.join(new, KPI_KEY, "full_outer")
    inc = F.col("_in").isNotNull()
    return j.select(*KPI_KEY,
                    F.when(inc, F.col("n_value")).otherwise(F.col("o_value")).alias("value"),
                    F.when(inc, F.col("n_rev")).otherwise(F.col("o_rev")).alias("is_revenue"),
                    inc.alias("from_incoming"))


def _joined_anomalies(stored: DataFrame, detected: DataFrame) -> DataFrame:
    s = stored.select(*KPI_KEY, *[F.col(c).alias(f"s_{c}") for c in stored.columns
                                  if c not in KPI_KEY], F.lit(True).alias("_stored"))
    d = detected.select(*KPI_KEY, *[F.col(c).alias(f"d_{c}") for c in detected.columns
                                    if c not in KPI_KEY], F.lit(True).alias("_fresh"))
    return s.join(d, KPI_KEY, "full_outer")


def upsert_anomalies(stored: DataFrame, detected: DataFrame) -> DataFrame:
    """Refresh measures of detected keys, keep triage status, keep old anomalies.

    A detected key takes every fresh measure, even a NULL one; its status is the stored
    one if the key was stored (a muted anomaly stays muted), else ``open``. A stored key
    not detected now keeps its stored values and the stored detection reason.
    """
    j = _joined_anomalies(stored, detected)
    fresh = F.col("_fresh").isNotNull()

    def pick(col: str) -> Column:
        return F.when(fresh, F.col(f"d_{col}")).otherwise(F.col(f"s_{col}")).alias(col)

    return j.select(
        F.col("s_anomaly_id").alias("anomaly_id"), *KPI_KEY,
        pick("prev_value"), pick("curr_value"), pick("pct_change"), pick("severity_score"),
        F.when(fresh, F.col("d_reason")).otherwise(F.col("s_meta.detection_reason")).alias("reason"),
        F.coalesce(F.col("s_status"), F.lit("open")).alias("status"),
        F.col("_stored").isNull().alias("is_new"))


def merged_anomaly_table(stored: DataFrame, detected: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The full anomaly table after an upsert, in the stored schema.

    New keys get a stable id from their key and ``as_of`` (default: now) as creation time;
    stored rows keep id, status and creation time.
    """
    j = _joined_anomalies(stored, detected)
    fresh = F.col("_fresh").isNotNull()
    created = as_of if as_of is not None else F.current_timestamp()

    def pick(col: str) -> Column:
        return F.when(fresh, F.col(f"d_{col}")).otherwise(F.col(f"s_{col}")).alias(col)

    fresh_meta = F.struct(F.col("d_reason").alias("detection_reason"),
                          F.col("d_yoy_value").alias("yoy_value"), F.col("d_yoy_pct").alias("yoy_pct"),
                          F.col("d_rolling_3m_avg").alias("rolling_3m_avg"),
                          F.col("d_rolling_pct").alias("rolling_pct"), F.col("d_zscore").alias("zscore"))
    return j.select(
        F.coalesce(F.col("s_anomaly_id"), stable_id(*[F.col(c) for c in KPI_KEY])).alias("anomaly_id"),
        *KPI_KEY, pick("prev_value"), pick("curr_value"), pick("pct_change"), pick("severity_score"),
        F.coalesce(F.col("s_status"), F.lit("open")).alias("status"),
        F.when(fresh, fresh_meta).otherwise(F.col("s_meta")).alias("meta"),
        F.coalesce(F.col("s_created_at"), created).alias("created_at"))


def replace_contributors(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Swap each anomaly's contributor set for its fresh one; no fresh rows keeps the old set."""
    fresh_ids = fresh.select("anomaly_id").distinct()
    kept = (stored.join(fresh_ids, "anomaly_id", "left_anti")
            .select("anomaly_id", "label", "amount", "share_of_total", F.lit(False).alias("is_new")))
    new = fresh.select("anomaly_id", "label", "amount", "share_of_total", F.lit(True).alias("is_new"))
    return kept.unionByName(new)


def contributor_table(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The stored contributor schema after ``replace_contributors``; new rows get stable ids."""
    cols = ["contributor_id", "anomaly_id", "label", "amount", "share_of_total"]
    fresh_ids = fresh.select("anomaly_id").distinct()
    kept = stored.join(fresh_ids, "anomaly_id", "left_anti").select(*cols)
    new = fresh.select(stable_id(F.col("anomaly_id"), F.col("label")).alias("contributor_id"),
                       "anomaly_id", "label", "amount", "share_of_total")
    return kept.unionByName(new)


def anomaly_outcomes(anomalies: DataFrame, contributors: DataFrame, highlights: DataFrame, detected: DataFrame, causes: DataFrame) -> DataFrame:
    """What today's ledger makes of each stored anomaly: ``anomaly_id, outcome, causes_changed, texts_dropped``.

    ``flagged`` if ``detected`` has its KPI-month, else ``retired`` if it is open, else ``kept``, since people have
    triaged it. Causes changed if the stored labels are not those of ``causes``, whatever the amounts. Texts of retired
    anomalies, and of flagged ones whose causes changed, explain nothing any more and are dropped.
    """
    sides = [c.select("anomaly_id", "label", F.lit(side).alias("side")) for side, c in ((1, contributors), (2, causes))]
    changed = (sides[0].unionByName(sides[1]).groupBy("anomaly_id", "label").agg(F.countDistinct("side").alias("n"))
               .filter("n = 1").select("anomaly_id", F.lit(True).alias("_changed")).distinct())
    texts = highlights.groupBy("anomaly_id").agg(F.count("*").alias("_texts"))
    flagged = detected.select(*KPI_KEY, F.lit(True).alias("_flagged")).distinct()
    judged = (anomalies.select("anomaly_id", *KPI_KEY, "status").join(flagged, KPI_KEY, "left")
              .join(changed, "anomaly_id", "left").join(texts, "anomaly_id", "left")
              .withColumn("outcome", F.when(F.col("_flagged"), F.lit("flagged")).when(F.col("status") == "open", F.lit("retired"))
                          .otherwise(F.lit("kept")))
              .withColumn("causes_changed", F.coalesce("_changed", F.lit(False))))
    dropped = (F.col("outcome") == "retired") | ((F.col("outcome") == "flagged") & F.col("causes_changed"))
    return judged.select("anomaly_id", "outcome", "causes_changed",
                         F.when(dropped, F.coalesce("_texts", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("texts_dropped"))


def latest_highlight_replies(replies: DataFrame) -> DataFrame:
    """Each anomaly's latest highlight reply (latest replied_at, then larger reply_id)."""
    return (replies.filter(F.col("kind") == "highlight")
            .groupBy("anomaly_id")
            .agg(F.max_by(F.struct("reply_id", "reply", "error", "replied_at"),
                          F.struct("replied_at", "reply_id")).alias("r"))
            .select("anomaly_id", "r.*"))


def parsed_texts(latest: DataFrame) -> DataFrame:
    """One row per (anomaly_id, language) with the non-empty parsed text of a reply."""
    p = latest.select("anomaly_id", parse_highlight_reply(F.col("reply")).alias("p"))
    return (p.select("anomaly_id", F.explode(F.array(
                F.struct(F.lit("tr").alias("language"), F.col("p.tr_text").alias("text")),
                F.struct(F.lit("en").alias("language"), F.col("p.en_text").alias("text")))).alias("h"))
            .select("anomaly_id", "h.language", "h.text")
            .filter(F.col("text").isNotNull() & (F.col("text") != "")))


def highlight_table(stored: DataFrame, texts: DataFrame) -> DataFrame:
    """The highlight table with ``texts`` (``anomaly_id, language, text``): stored rows take a new text, others are added."""
    key = ["anomaly_id", "language"]
    return (stored.join(texts.select(*key, F.col("text").alias("_new")), key, "full_outer")
            .select(F.coalesce("highlight_id", stable_id(*[F.col(c) for c in key])).alias("highlight_id"), *key,
                    F.coalesce("_new", "text").alias("text"), F.coalesce("created_at", F.current_timestamp()).alias("created_at")))


def upsert_highlights(stored: DataFrame, anomalies: DataFrame, replies: DataFrame) -> DataFrame:
    """Store each anomaly's latest reply as tr/en rows; only the text of existing rows changes."""
    latest = latest_highlight_replies(replies).join(anomalies.select("anomaly_id"), "anomaly_id", "left_semi")
    new = parsed_texts(latest).withColumnRenamed("text", "n_text")
    old = stored.select("anomaly_id", "language", F.col("text").alias("o_text"))
    return (old.join(new, ["anomaly_id", "language"], "full_outer")
            .select("anomaly_id", "language", F.coalesce("n_text", "o_text").alias("text")))


def set_anomaly_status(anomalies: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest triage update per anomaly, stored verbatim."""
    latest = (updates.groupBy("anomaly_id")
              .agg(F.max_by("status", F.struct("updated_at", "update_id")).alias("new_status")))
    return (anomalies.select("anomaly_id", "status").join(latest, "anomaly_id", "left")
            .select("anomaly_id", F.coalesce("new_status", "status").alias("status"),
                    F.col("new_status").isNotNull().alias("updated")))


def status_update_misses(anomalies: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates whose anomaly does not exist."""
    return updates.join(anomalies.select("anomaly_id"), "anomaly_id", "left_anti").select(
        "update_id", "anomaly_id", "status", "updated_at")


def prune_orphans(anomalies: DataFrame, contributors: DataFrame, highlights: DataFrame) -> DataFrame:
    """Contributor and highlight rows whose anomaly no longer exists (what a cascade removes)."""
    ids = anomalies.select("anomaly_id")
    c = contributors.join(ids, "anomaly_id", "left_anti").select(
        F.lit("anomaly_contributors").alias("source"), F.col("contributor_id").alias("row_id"), "anomaly_id")
    h = highlights.join(ids, "anomaly_id", "left_anti").select(
        F.lit("anomaly_highlights").alias("source"), F.col("highlight_id").alias("row_id"), "anomaly_id")
    return c.unionByName(h)


def without_orphans(anomalies: DataFrame, child: DataFrame) -> DataFrame:
    """``child`` rows whose anomaly still exists."""
    return child.join(anomalies.select("anomaly_id"), "anomaly_id", "left_semi")


def _upsert_anomalies_sql() -> str:
    from ledgerlens.operators.metrics import KPI_SQL
    from ledgerlens.operators.signals import detection_sql

    return f"""
WITH d AS ({detection_sql(KPI_SQL)})
SELECT s.anomaly_id, COALESCE(d.company_id, s.company_id) AS company_id, COALESCE(d.month, s.month) AS month,
  COALESCE(d.metric_name, s.metric_name) AS metric_name,
  CASE WHEN d.company_id IS NOT NULL THEN d.prev_value ELSE s.prev_value END AS prev_value,
  CASE WHEN d.company_id IS NOT NULL THEN d.curr_value ELSE s.curr_value END AS curr_value,
  CASE WHEN d.company_id IS NOT NULL THEN d.pct_change ELSE s.pct_change END AS pct_change,
  CASE WHEN d.company_id IS NOT NULL THEN d.severity_score ELSE s.severity_score END AS severity_score,
  CASE WHEN d.company_id IS NOT NULL THEN d.reason ELSE s.meta.detection_reason END AS reason,
  COALESCE(s.status, 'open') AS status, s.anomaly_id IS NULL AS is_new
FROM anomalies s FULL OUTER JOIN d ON s.company_id = d.company_id AND s.month = d.month AND s.metric_name = d.metric_name
"""


def _replace_contributors_sql() -> str:
    from ledgerlens.operators.contributors import TOP_CONTRIBUTORS_SQL

    return f"""
WITH f AS ({TOP_CONTRIBUTORS_SQL})
SELECT anomaly_id, label, amount, share_of_total, FALSE AS is_new FROM anomaly_contributors
WHERE anomaly_id NOT IN (SELECT anomaly_id FROM f)
UNION ALL SELECT anomaly_id, label, amount, share_of_total, TRUE FROM f
"""


# Reference SQL (DuckDB) for the merges.
UPSERT_ANOMALIES_SQL = _upsert_anomalies_sql()
REPLACE_CONTRIBUTORS_SQL = _replace_contributors_sql()

SET_ANOMALY_STATUS_SQL = """
WITH u AS (SELECT anomaly_id, status FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY anomaly_id
             ORDER BY updated_at DESC, update_id DESC) AS rn FROM status_updates) x WHERE rn = 1)
SELECT a.anomaly_id, COALESCE(u.status, a.status) AS status, u.status IS NOT NULL AS updated
FROM anomalies a LEFT JOIN u USING (anomaly_id)
"""

PRUNE_ORPHANS_SQL = """
SELECT 'anomaly_contributors' AS source, contributor_id AS row_id, anomaly_id FROM anomaly_contributors
WHERE anomaly_id NOT IN (SELECT anomaly_id FROM anomalies)
UNION ALL
SELECT 'anomaly_highlights', highlight_id, anomaly_id FROM anomaly_highlights
WHERE anomaly_id NOT IN (SELECT anomaly_id FROM anomalies)
"""
