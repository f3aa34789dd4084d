"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.store import TableStore


def components(links: DataFrame, store: TableStore, name: str) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest id reachable. Each round points all larger neighbours of
    a node at the smallest one (large star), then all smaller ones (small star), until the
    links form stars; the number of rounds grows with the logarithm of a component's size.
    Rounds are written tables, so a lost executor costs one round at most.
    """
    edges = store.write(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .filter("u != v").distinct(), f"{name}-0")
    state, step = _fingerprint(edges), 0
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
            .select("e.*").filter("u != v").distinct())
        step += 1
        edges = store.write(small, f"{name}-{step}")
        last, state = state, _fingerprint(edges)
        if state == last:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
