"""Near-duplicate documents by min-max hashing with links confirmed on full shingle sets.

Under each hash function a document keeps both the smallest and the largest shingle hash,
so ``functions`` hash evaluations give twice as many signature values. A band joins the
values of a few functions; documents that share a band are candidates. Documents with the
same shingle set are one class from the start, and only classes are compared. In each
bucket every class is first compared with one pivot, which settles a group of copies in as
many comparisons as it has members. Buckets whose classes are still in different components
are then searched for links between these components, in tiles of bounded size, and only
links that join two components leave a tile. Every link is confirmed on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import numbered
from ledgerlens.llm.words import STEP, WordHashes, window_hashes
from ledgerlens.operators.components import components
from ledgerlens.sources.store import TableStore

#: A-Z to a-z and nothing else.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Words whose hashes a task remembers: some 20 MB. Frequent words are soon known again after it forgets.
CACHED_WORDS = 250_000


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; fewer words make one shingle."""
    words = hashes.of(text.encode("utf-8", "surrogatepass").translate(LOWER).split() if text else [])
    return np.unique(window_hashes(words, min(width, len(words)) or 1))


def min_max_bands(shingles: np.ndarray, multipliers: np.ndarray, per_band: int) -> list[int]:
    """Signed 64-bit band keys from the minimum and maximum under every multiplier."""
    low = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    high = np.zeros(len(multipliers), np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)  # 32-bit values run several to an instruction
    for part in np.array_split(short, len(short) // 1000 + 1):  # a part and its products fit the cache
        values = multipliers[:, None] * part[None, :]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    keys = np.stack([low, high], axis=1).astype(np.uint64).reshape(-1, 2 * per_band)
    weights = np.array([pow(STEP, i + 1, 1 << 64) for i in range(2 * per_band)], np.uint64)
    return (keys * weights).sum(axis=1, dtype=np.uint64).astype(np.int64).tolist()


def functions_needed(percent: int, per_band: int, miss: float) -> int:
    """Hash functions with which a pair at ``percent`` shares no band with a chance of ``miss`` at most."""
    same = (percent / 100) ** (2 * per_band)  # all minima and maxima of a band
    return per_band * (math.ceil(math.log(miss) / math.log1p(-same)) if same < 1 else 1)


def signatures(docs: DataFrame, width: int, functions: int, per_band: int) -> DataFrame:
    """``id, n_shingles, set_key, bands`` of every row of ``docs`` (``id, text``)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes(CACHED_WORDS)
        multipliers = np.random.default_rng(7).integers(0, 1 << 32, functions, np.uint32) | np.uint32(1)
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width, hashes)
                sizes.append(len(shingles))
                keys.append(int((shingles * (shingles | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64)))
                bands.append(min_max_bands(shingles, multipliers, per_band) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                                              pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "bands"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {id_type}, n_shingles long, set_key long, bands array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a, b``) whose whole shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, right = WordHashes(CACHED_WORDS), None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                if last is None or b.as_py() != last:  # rows come sorted by b, mostly
                    last, right = b.as_py(), shingle_set(text_b.as_py(), width, hashes)
                left = shingle_set(text_a.as_py(), width, hashes)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    id_type = texts.schema["id"].dataType.simpleString()
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, f"a {id_type}, b {id_type}")


def links_across(tiles: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join different components within a tile (``band, key, i, j``).

    Sets become bit rows over the shingles that at least two members have, so one row is
    held against the whole tile at once. A link merges its components, hence a tile gives
    fewer links than it has components.
    """
    def search(table: pa.Table) -> pa.Table:
        hashes = WordHashes(CACHED_WORDS)
        sets = [shingle_set(t.as_py(), width, hashes) for t in table.column("text")]
        ids, component = table.column("id"), np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = np.cumsum(count > 1) - 1
        seen = count[place] > 1
        bits = np.zeros((len(sets), int(common[-1]) // 8 + 1), np.uint8)
        column = common[place[seen]]
        np.bitwise_or.at(bits, (owner[seen], column >> 3), (1 << (column & 7)).astype(np.uint8))
        links = []
        for i in range(len(sets)):
            others = np.flatnonzero(component[i + 1:] != component[i]) + i + 1
            others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
            shared = np.bitwise_count(bits[others] & bits[i]).sum(axis=1, dtype=np.int64)
            for j in others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]:
                if component[j] != component[i]:
                    links.append((i, int(j)))
                    component[component == component[j]] = component[i]
        return pa.table({"a": ids.take(pa.array([i for i, _ in links], pa.int64())),
                         "b": ids.take(pa.array([j for _, j in links], pa.int64()))})

    id_type = tiles.schema["id"].dataType.simpleString()
    return tiles.groupBy("band", "key", "i", "j").applyInArrow(search, f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, miss: float = 1e-4, per_band: int = 3, tile: int = 1000) -> DataFrame:
    """One row per row of ``docs``: its set size, its component and whether it stays.

    Words are runs without blanks, A-Z in lower case. Documents whose sets of ``width``-word
    shingles overlap by at least ``percent`` (shared over united) are linked; a component is
    named by its smallest id, and that document stays. Null texts and texts without words
    have no shingles and no links. There are as many bands as it takes to miss a pair at
    ``percent`` with a chance of ``miss`` at most: by default 1 in 10,000, with 31 bands at
    80% and 20 at 85%. Rows are told apart by ``id_col``. Columns: ``<id_col>, n_shingles, component_id, kept``.
    """
    store = TableStore.for_run(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = store.write(signatures(texts, width, functions_needed(percent, per_band, miss), per_band), "signatures")
    same_set = ["n_shingles", "set_key"]
    classes = store.write(signed.filter("n_shingles > 0").groupBy(*same_set)
                          .agg(F.min("id").alias("class"), F.first("bands").alias("bands")), "classes")

    members = classes.select("class", F.posexplode("bands").alias("band", "key"))
    pivots = (members.groupBy("band", "key").agg(F.min("class").alias("pivot"), F.max("class").alias("last"))
              .filter("pivot != last").drop("last"))
    shared = store.write(members.join(pivots, ["band", "key"]), "shared-bands")
    involved = shared.select(F.col("class").alias("id")).distinct()
    candidates = store.write(texts.join(involved, "id", "left_semi").dropDuplicates(["id"]), "candidates")

    near = store.write(confirmed(shared.filter("class != pivot").select(F.col("class").alias("a"), F.col("pivot").alias("b"))
                                 .distinct(), candidates, width, percent), "links-to-pivots")
    found = components(near, store, "by-pivots").withColumnsRenamed({"id": "class"})

    placed = (shared.join(found, "class", "left")
              .select("band", "key", "class", F.coalesce("component", "class").alias("component")))
    mixed = (placed.groupBy("band", "key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("class")).alias("members"),
                                               F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low != high").dropDuplicates(["n", "members"])  # bands often gather the same classes
             .select("band", "key", F.ceil(F.col("n") / tile).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    tiles = (placed.join(mixed, ["band", "key"]).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("band", "key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                     F.col("class").alias("id"), "component"))
    rest = store.write(links_across(tiles.join(candidates, "id"), width, percent), "links-across")
    final = components(near.union(rest), store, "all").withColumnsRenamed({"id": "class"})

    component = F.coalesce("component", "class", "id")
    named = classes.select(*same_set, "class").join(final, "class", "left")
    return (signed.select("id", *same_set).join(named, same_set, "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One row of each component of :func:`near_duplicates`, columns unchanged.

    The row with the smallest id stays. Ids may repeat or be null; null ids come last.
    """
    rows = numbered(docs, TableStore.for_run(docs.sparkSession, "near-dedup-rows"))
    found = near_duplicates(rows.select("row", F.col("doc")[text_col].alias("text")), "row", "text", **settings)
    groups = found.filter("not kept").select("component_id").distinct()
    members = (found.join(groups, "component_id", "left_semi").select("row", "component_id")
               .join(rows.select("row", F.col("doc")[id_col].alias("id")), "row"))
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    dropped = members.join(first, "component_id").filter("row != first.row").select("row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
