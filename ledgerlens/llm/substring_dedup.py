"""Removal of passages that repeat earlier text, by fixed-block anchors.

Any passage of ``window`` words holds a whole block of half that length that starts at a
multiple of the block length in its document. Such blocks, which do not overlap, are the
index; every rolling block of every document probes it. Only around hits are whole windows
hashed and compared, to find where each was seen first, and neighbouring repeated windows
add up to maximal repeats.

Documents are dealt into chunks by a hash of their id, and each chunk sends every distinct
hash once, whatever its number of occurrences, so a passage that a third of all documents
share costs one entry per chunk. Hashes travel packed, grouped by value range.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import WordHashes, split_words, window_hashes


class Chunk:
    """Words of the documents of one chunk, in document order, as one sequence of hashes."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.words = [split_words(t.as_py()) for t in self.table.column("text")]
        hashes = WordHashes()
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.hashes = np.concatenate([np.empty(0, np.uint64), *map(hashes.of, self.words)])
        self.document = np.repeat(np.arange(len(self.words)), self.sizes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start places and hashes of all windows that lie inside one document."""
        found = window_hashes(self.hashes, width)
        start = np.flatnonzero(np.arange(len(found)) + width <= self.ends[self.document[:len(found)]])
        return start, found[start]


def by_bucket(hashes: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """``(bucket, indices)`` of the hashes of each value range."""
    bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    return [(int(bucket[part[0]]), part) for part in np.split(order, cuts) if len(part)]


def packed(columns: dict[str, list], types: dict[str, pa.DataType]) -> pa.Table:
    """A table of the given columns, also when they are empty."""
    return pa.table({name: pa.array(columns[name], t) for name, t in types.items()})


def unpacked(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """All values of a column of packed arrays."""
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(v.as_buffer(), kind) for v in column)])


SENT = {"bucket": pa.int32(), "chunk": pa.int32(), "hashes": pa.binary(), "more": pa.binary()}
ANSWER = {"chunk": pa.int32(), "hashes": pa.binary()}


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                   chunk_bytes: int = 8 << 20) -> DataFrame:
    """Every document without the words that repeat earlier text.

    Words are runs without blanks. A word goes when a window of ``window`` words around it
    also starts earlier: in a document of smaller id, or before in the same document. All
    windows are judged on the texts as given. Rows that share an id count as one place, in
    the order of their texts; null texts have no words. Ids are whole numbers, a null id counts
    as the smallest; number rows with other ids first. One row per row of ``docs``:
    ``<id_col>, n_words, n_removed, text`` (the words that stay, joined by single spaces).
    """
    block = window // 2
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = size // chunk_bytes + 1
    texts = (docs.select(F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int").alias("chunk"),
                         F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartition("chunk"))

    def blocks(key: tuple, table: pa.Table) -> pa.Table:
        """Distinct rolling blocks; ``more``: 1 seen twice here, 2 starts an index block."""
        chunk = Chunk(table)
        start, found = chunk.windows(block)
        offset = start - (chunk.ends - chunk.sizes)[chunk.document[start]]
        values, place, count = np.unique(found, return_inverse=True, return_counts=True)
        flags = (count > 1).astype(np.uint8)
        flags[place[offset % block == 0]] |= 2
        rows = [(b, key[0].as_py(), values[i].astype("<u4").tobytes(), flags[i].tobytes()) for b, i in by_bucket(values, parts)]
        return packed(dict(zip(SENT, zip(*rows, strict=True), strict=True)) if rows else dict.fromkeys(SENT, []), SENT)

    def hits(key: tuple, table: pa.Table) -> pa.Table:
        """Probes that meet an index block at another place, for each chunk."""
        value, flags = unpacked(table.column("hashes"), "<u4"), unpacked(table.column("more"), "u1")
        kinds, place, count = np.unique(value, return_inverse=True, return_counts=True)
        repeated, indexed = count > 1, np.zeros(len(kinds), bool)
        repeated[place[flags & 1 > 0]] = True
        indexed[place[flags & 2 > 0]] = True
        return answer(table, value, (repeated & indexed)[place], key[0].as_py())

    def answer(table: pa.Table, value: np.ndarray, chosen: np.ndarray, bucket: int = 0) -> pa.Table:
        cuts = np.cumsum([len(v.as_buffer()) // value.itemsize for v in table.column("hashes")])[:-1]
        full = value.astype(np.uint64) | np.uint64(bucket << 32) if value.itemsize == 4 else value
        rows = [(c.as_py(), v[k].tobytes()) for c, v, k in
                zip(table.column("chunk"), np.split(full, cuts), np.split(chosen, cuts), strict=True) if k.any()]
        return packed(dict(zip(ANSWER, zip(*rows, strict=True), strict=True)) if rows else dict.fromkeys(ANSWER, []), ANSWER)

    def whole_windows(key: tuple, table: pa.Table, met: pa.Table) -> pa.Table:
        """Distinct windows around hits; ``more``: the smallest document id of each."""
        chunk = Chunk(table)
        start, found = chunk.windows(block)
        keys = (found >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | found & np.uint64(0xFFFFFFFF)
        hit = np.zeros(len(chunk.hashes) + 1, np.int64)
        hit[start[np.isin(keys, unpacked(met.column("hashes"), "<u8"))] + 1] = 1
        total = np.cumsum(hit)
        start, found = chunk.windows(window)
        near = total[np.minimum(start + window - block + 1, len(total) - 1)] > total[start]
        values, first = np.unique(found[near], return_index=True)
        ids = chunk.table.column("id").cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        document = ids[chunk.document[start[near][first]]]
        rows = [(b, key[0].as_py(), values[i].tobytes(), document[i].tobytes()) for b, i in by_bucket(values, parts)]
        return packed(dict(zip(SENT, zip(*rows, strict=True), strict=True)) if rows else dict.fromkeys(SENT, []), SENT)

    def seen_before(table: pa.Table) -> pa.Table:
        """Windows that a smaller document of another chunk has, for each chunk."""
        value, document = unpacked(table.column("hashes"), "<u8"), unpacked(table.column("more"), "<i8")
        order = np.lexsort((document, value))
        kinds, first, place = np.unique(value[order], return_index=True, return_inverse=True)
        later = np.empty(len(value), bool)
        later[order] = document[order] > document[order][first][place]
        return answer(table, value, later)

    def remove(key: tuple, table: pa.Table, seen: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        start, found = chunk.windows(window)
        _, first, place = np.unique(found, return_index=True, return_inverse=True)
        again = (np.arange(len(found)) != first[place]) | np.isin(found, unpacked(seen.column("hashes"), "<u8"))
        edge = np.zeros(len(chunk.hashes) + 1, np.int64)
        np.add.at(edge, start[again], 1)
        np.add.at(edge, start[again] + window, -1)
        stays = np.split(np.cumsum(edge)[:-1] == 0, chunk.ends[:-1])
        return pa.table({"id": chunk.table.column("id"), "n_words": chunk.sizes,
                         "n_removed": np.array([len(s) - int(s.sum()) for s in stays], np.int64),
                         "text": pa.array([b" ".join(compress(w, s)).decode("utf-8", "surrogatepass")
                                           for w, s in zip(chunk.words, stays, strict=True)], pa.string())})

    sent, answered = "bucket int, chunk int, hashes binary, more binary", "chunk int, hashes binary"
    chunks = texts.groupBy("chunk")
    met = chunks.applyInArrow(blocks, sent).groupBy("bucket").applyInArrow(hits, answered)
    around = chunks.cogroup(met.groupBy("chunk")).applyInArrow(whole_windows, sent)
    seen = around.groupBy("bucket").applyInArrow(seen_before, answered)
    id_type = docs.schema[id_col].dataType.simpleString()
    left = chunks.cogroup(seen.groupBy("chunk")).applyInArrow(remove, f"id {id_type}, n_words long, n_removed long, text string")
    return left.withColumnRenamed("id", id_col)
