"""Exact deduplication by a tree-merge of sorted digest runs.

Each scan partition is a run of text digests. In every round ``fan_in`` neighbouring runs
exchange their entries and merge: equal digests fold into one entry that carries the best
row so far and the number of copies. A minimum over a struct makes Spark aggregate in
digest order, so map tasks sort and fold their run and reduce tasks merge sorted runs. The
digest space of a merged run stays spread over all tasks, and a group of copies shrinks to
one entry per run before it moves. The winners then travel back down the same tree, so no
join meets a key that holds more rows than one run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.store import TableStore

#: Characters that do not count when texts are compared: space and U+0009 to U+000D.
BLANKS = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without blanks, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), BLANKS, ""), 256))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fan_in: int = 16) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when they agree after removing all blanks. The row with the most
    characters stays, then the one with the smallest id; of rows that also share the id,
    one stays. Null and empty texts form one group; a null id loses to any other. Columns:
    ``<id_col>, keep_id, group_size, kept, text_sha256``.
    """
    store = TableStore.for_run(docs.sparkSession, "exact-dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    entry = F.struct((-F.length(text)).alias("shortness"), F.col(id_col).isNull().alias("no_id"),
                     F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    rows = store.write(docs.select(entry.alias("entry"), text_digest(F.col(text_col)).alias("digest"),
                                   F.spark_partition_id().alias("run")), "digests")
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1

    levels = [rows.groupBy("run", "digest").agg(F.min("entry").alias("best"), F.count("*").alias("size"))]
    while runs > 1:
        runs = -(-runs // fan_in)
        levels.append(levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                      .groupBy("run", "digest").agg(F.min("best").alias("best"), F.sum("size").alias("size")))

    winners = levels.pop()
    while levels:
        below = levels.pop().select("run", "digest", F.floor(F.col("run") / fan_in).cast("int").alias("parent"))
        winners = (below.join(winners.withColumnRenamed("run", "parent"), ["parent", "digest"])
                   .select("run", "digest", "best", "size"))
    return rows.join(winners, ["run", "digest"]).select(
        F.col("entry.id").alias(id_col), F.col("best.id").alias("keep_id"),
        F.col("size").cast("long").alias("group_size"), (F.col("entry.row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    Rows that repeat both id and text count as one row.
    """
    kept = (exact_duplicates(docs, id_col, text_col).filter("kept")
            .select(F.col(id_col).alias("__id"), F.unhex("text_sha256").alias("__digest")))
    marked = docs.withColumns({"__id": F.col(id_col), "__digest": text_digest(F.col(text_col))})
    same = marked["__id"].eqNullSafe(kept["__id"]) & (marked["__digest"] == kept["__digest"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["__id", "__digest"]).drop("__id", "__digest")
