"""Uniform random shards of exact sizes from a hypergeometric communication matrix.

How many rows each scan partition sends to each shard is drawn first, from the distribution
that a uniform shuffle of all rows would give. The matrix is drawn top-down: a set of
partitions knows how many of its rows go to each shard, splits into halves, and the left
half's share of every shard is a hypergeometric draw; what is left belongs to the right
half. Then each partition deals its rows in random order by its own line of the matrix,
and each shard permutes what it received. No task sees more than one partition or one bin
of a shard, and shard sizes are exact.

Everything is DataFrame expressions; random numbers are hashes of stored row numbers, so a
task that runs again deals the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.store import TableStore


def uniform(*key: Column) -> Column:
    """A number in [0, 1) that only depends on ``key``."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") * F.lit(2.0 ** -53)


def hypergeometric(u: Column, total: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``drawn`` items from ``total``, of which ``marked`` are marked, are marked.

    Inverse transform of ``u`` over the counts within twelve standard deviations of the
    mean; what lies outside has less weight than a double can hold. All arguments are
    whole doubles.
    """
    share = marked / F.greatest(total, F.lit(1.0))
    mean = drawn * share
    reach = 12 * F.sqrt(mean * (1 - share)) + 12
    low = F.greatest(F.lit(0.0), drawn - total + marked, F.floor(mean - reach).cast("double"))
    high = F.least(drawn, marked, F.ceil(mean + reach).cast("double"))
    steps = F.when(high > low, F.sequence(low.cast("long"), (high - 1).cast("long"))).otherwise(F.array().cast("array<long>"))

    def heavier(weight: Column, k: Column) -> Column:
        return weight * (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))

    mass = F.aggregate(steps, F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("sum")),
                       lambda s, k: F.struct(heavier(s["weight"], k).alias("weight"),
                                             (s["sum"] + heavier(s["weight"], k)).alias("sum")), lambda s: s["sum"])
    start = F.struct(F.lit(1.0).alias("weight"), (u * mass - 1).alias("left"), low.alias("count"))
    return F.aggregate(steps, start, lambda s, k: F.struct(
        heavier(s["weight"], k).alias("weight"), (s["left"] - heavier(s["weight"], k)).alias("left"),
        F.when(s["left"] >= 0, F.lit(1.0) + k).otherwise(s["count"]).alias("count")), lambda s: s["count"])


def left_share(quota: Column, size: Column, seed: Column) -> Column:
    """Of ``quota`` rows per shard, how many lie among the ``size`` rows of the left half."""
    start = F.struct(F.array().cast("array<double>").alias("taken"), F.aggregate(quota, F.lit(0.0), lambda a, b: a + b)
                     .alias("total"), size.cast("double").alias("open"))

    def draw(s: Column, marked: Column) -> Column:
        taken = hypergeometric(uniform(seed, F.size(s["taken"])), s["total"], marked, s["open"])
        return F.struct(F.concat(s["taken"], F.array(taken)).alias("taken"), (s["total"] - marked).alias("total"), s["open"].alias("open"))

    def settle(s: Column) -> Column:
        return F.struct(s["taken"].alias("taken"), s["total"].alias("total"),
                        (s["open"] - F.element_at(s["taken"], -1)).alias("open"))

    return F.aggregate(quota, start, lambda s, marked: F.transform(F.array(draw(s, marked)), settle)[0], lambda s: s["taken"])


def communication_matrix(sizes: DataFrame, runs: int, quota: list[int], seed: int) -> DataFrame:
    """``(run, quota)``: how many rows each run sends to each shard.

    ``sizes`` holds ``run`` (0 to ``runs`` - 1) and its row count ``n``; ``quota`` is the
    exact size of every shard.
    """
    depth = (runs - 1).bit_length()
    nodes = sizes.sparkSession.createDataFrame([(0, [float(q) for q in quota])], "run long, quota array<double>")
    for level in range(depth - 1, -1, -1):
        half = F.shiftright("run", level).cast("long")
        left = (sizes.filter(half % 2 == 0).groupBy(F.shiftright(half, 1).alias("run")).agg(F.sum("n").alias("n")))
        key = F.xxhash64(F.lit(seed), F.lit(level), F.col("run"))
        split = (nodes.join(left, "run", "left")
                 .withColumn("left", left_share(F.col("quota"), F.coalesce("n", F.lit(0)), key)))
        right = F.zip_with("quota", "left", lambda a, b: a - b)
        nodes = split.select(F.inline(F.array(F.struct((F.col("run") * 2).alias("run"), F.col("left").alias("quota")),
                                              F.struct((F.col("run") * 2 + 1).alias("run"), right.alias("quota")))))
    return nodes


def shard(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
          bin_rows: int = 100_000) -> DataFrame:
    """A uniformly random shard and slot for every row; shard sizes differ by at most one row.

    Null texts count as empty. Equal texts and repeated rows are dealt independently. One
    row per row of ``docs``: ``<id_col>, size`` (UTF-8 bytes plus one), ``text_crc32,
    shard, slot`` (gapless from 0 in each shard).
    """
    store = TableStore.for_run(docs.sparkSession, "sharding")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = store.write(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.spark_partition_id().alias("run"),
                                   F.monotonically_increasing_id().alias("row")), "rows")
    sizes = rows.groupBy("run").agg(F.count("*").alias("n"))
    count, last = sizes.agg(F.sum("n"), F.max("run")).first()
    count = count or 0
    quota = [count // shards + (s < count % shards) for s in range(shards)]
    matrix = communication_matrix(sizes, (last or 0) + 1, quota, seed)

    ends = F.aggregate("quota", F.array().cast("array<double>"),
                       lambda a, q: F.concat(a, F.array(q + F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0.0)))))
    local = Window.partitionBy("run").orderBy(F.xxhash64(F.lit(seed + 1), F.col("row")), "row")
    bins = -(-count // (shards * bin_rows)) or 1
    dealt = store.write(
        rows.withColumn("turn", F.row_number().over(local)).join(matrix.select("run", ends.alias("ends")), "run")
        .select("id", "size", "text_crc32", "row", F.size(F.filter("ends", lambda e: e < F.col("turn"))).alias("shard"),
                F.pmod(F.xxhash64(F.lit(seed + 2), F.col("row")), F.lit(bins)).alias("bin")), "dealt")

    earlier = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("shard", "bin").agg(F.count("*").alias("n"))
              .select("shard", "bin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    again = Window.partitionBy("shard", "bin").orderBy(F.xxhash64(F.lit(seed + 3), F.col("row")), "row")
    return (dealt.withColumn("turn", F.row_number().over(again)).join(before, ["shard", "bin"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("before") + F.col("turn") - 1).cast("long").alias("slot")))
