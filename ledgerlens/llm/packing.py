"""Packing documents into fixed-length training sequences by cutting-stock column generation.

Every document becomes full sequences plus one shorter rest. The rests are a cutting-stock
problem: few distinct lengths, many pieces of each, sequences as the stock. A linear
program over patterns (how many pieces of each length share a sequence) is solved on the
length histogram alone; new patterns are priced by a knapsack over the dual values. Its
solution, rounded down and completed greedily, says which ranks of each length go to which
sequence, so each document finds its place from its own rank without a global sort.

The histogram, the linear program and the pattern table have a size fixed by ``capacity``
and ``grain``, whatever the number of documents.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.store import TableStore

#: The split pattern of byte-level BPE.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Blocks whose letters, digits and spaces every Unicode version classes alike: Latin to
#: Cyrillic, punctuation, kana, unified ideographs, Hangul.
SETTLED = re.compile("[\x00-ԯ‐- 　-ヿ一-龥가-힣]*")


class TokenIds:
    """Token ids of whole texts under a byte-level BPE in the tokenizers JSON format.

    The same vocabulary and merge order run in tiktoken, which is several times faster.
    Texts with characters that the two libraries may class differently go through
    tokenizers itself, so ids are always those of the file's own library.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # The file writes each byte as a printable character: itself where it prints, else one from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.fast = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        if SETTLED.fullmatch(text):
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits ``capacity``: (value, count of each size)."""
    value, take = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        value[room] = value[room - 1]
        if fits:
            gains = value[room - sizes[:fits]] + worth[:fits]
            i = int(gains.argmax())
            if gains[i] > value[room]:
                value[room], take[room] = gains[i], i
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if take[room] < 0:
            room -= 1
        else:
            counts[take[room]] += 1
            room -= int(sizes[take[room]])
    return float(value[capacity]), counts


def largest_first(sizes: np.ndarray, left: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """Use up ``left`` by patterns of the largest pieces that fit, each as often as it can be."""
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= pattern * times
        yield pattern, times


def times_vector(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Matrix times vector without BLAS, whose threads can hang in a process that has started the JVM."""
    return np.einsum("ij,j->i", matrix, vector)


def inverted(matrix: np.ndarray) -> np.ndarray:
    """Gauss-Jordan inverse, without BLAS for the same reason."""
    n = len(matrix)
    work = np.hstack([matrix, np.eye(n)])
    for i in range(n):
        best = i + int(np.abs(work[i:, i]).argmax())
        work[[i, best]] = work[[best, i]]
        work[i] /= work[i, i]
        factors = work[:, i].copy()
        factors[i] = 0
        work -= np.outer(factors, work[i])
    return work[:, n:]


def cutting_stock(demand: dict[int, int], capacity: int, gap: float = 2e-4,
                  rounds: int = 20_000) -> list[tuple[dict[int, int], int]]:
    """Patterns and how often to use each, covering ``demand`` (size to count) exactly.

    Column generation stops once the linear program is within ``gap`` of its lower bound;
    ``rounds`` bounds the steps, since every intermediate solution is valid too.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n))
    if not len(sizes):
        return []
    need = np.array([demand[s] for s in sizes], float)
    basis, left, unmet = np.zeros((len(sizes), len(sizes))), need.copy(), list(range(len(sizes)))
    while unmet:  # a first solution: the largest unmet sizes first, each pattern until it meets one of them
        pattern, room = np.zeros(len(sizes)), capacity
        for i in reversed(unmet):
            pattern[i], room = room // sizes[i], room % sizes[i]
        inside = np.flatnonzero(pattern)
        met = inside[np.argmin(left[inside] / pattern[inside])]
        left -= pattern * (left[met] / pattern[met])
        basis[:, met] = pattern
        unmet.remove(met)
    inverse = inverted(basis)
    safe = sizes / capacity  # dual values under which no pattern is worth more than one sequence
    for step in range(1, rounds + 1):
        used = times_vector(inverse, need)
        worth = inverse.sum(axis=0)
        if used.sum() <= (1 + gap) * (safe @ need):
            break
        for pull in (0.9, 0.5, 0.0):  # pricing near the safe values first avoids most useless patterns
            mixed = pull * safe + (1 - pull) * worth
            value, pattern = best_pattern(sizes, mixed, capacity)
            if mixed @ need > value * (safe @ need):
                safe = mixed / value
            if pattern @ worth > 1 + 1e-9:
                break
        else:
            break
        change = times_vector(inverse, pattern)
        up = change > 1e-9
        leaves = np.flatnonzero(up)[np.argmin(np.maximum(used[up], 0) / change[up])]
        basis[:, leaves] = pattern
        if step % 100:
            row = inverse[leaves] / change[leaves]
            inverse -= np.outer(change, row)
            inverse[leaves] = row
        else:
            inverse = inverted(basis)

    plan, left = [], need.astype(np.int64)
    for pattern, times in zip(basis.T.astype(np.int64), np.floor(used + 1e-6).astype(np.int64), strict=True):
        times = min(times, (left[pattern > 0] // pattern[pattern > 0]).min())
        if times > 0:
            plan.append((pattern, int(times)))
            left -= pattern * times
    plan += largest_first(sizes, left, capacity)  # what rounding left over
    return [({int(s): int(k) for s, k in zip(sizes, p, strict=True) if k}, t) for p, t in plan]


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 1024, end_id: int = 0, grain: int = 4) -> DataFrame:
    """Every token of ``docs`` placed in a sequence of at most ``capacity`` tokens.

    A document's tokens are the ids of its text (null: none) and ``end_id``. Documents of
    more than ``capacity`` tokens fill whole sequences first; only the rest shares one.
    Lengths are planned in steps of ``grain`` tokens. One row per piece: ``<id_col>, start,
    length, ids_crc32`` (of the little-endian 32-bit ids), ``doc_tokens, sequence_id,
    offset`` (gapless from 0 in each sequence).
    """
    store = TableStore.for_run(docs.sparkSession, "packing")
    top = -(-capacity // grain)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, run = TokenIds(tokenizer_file), TaskContext.get().partitionId()
        seen = [0] * (top + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    size = -(-len(piece) // grain)
                    rows.append((doc_id.as_py(), start, len(piece), zlib.crc32(piece.tobytes()), len(ids), run, size, seen[size]))
                    seen[size] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             [n for n, _ in names])

    id_type = docs.schema[id_col].dataType.simpleString()
    names = [("id", id_type), ("start", "long"), ("length", "long"), ("ids_crc32", "long"), ("doc_tokens", "long"),
             ("run", "int"), ("size", "int"), ("place", "long")]
    types = [None, *[pa.int64()] * 4, pa.int32(), pa.int32(), pa.int64()]
    pieces = store.write(docs.select(id_col, text_col).mapInArrow(cut, ", ".join(map(" ".join, names))), "pieces")

    per_run = pieces.groupBy("run", "size").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("size").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = per_run.select("run", "size", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["size"]: r["n"] for r in per_run.groupBy("size").agg(F.sum("n").alias("n")).collect()}  # at most `top` rows

    slots, first, done = [], 0, dict.fromkeys(histogram, 0)
    for pattern, times in cutting_stock(histogram, top):
        for size, k in pattern.items():
            slots.append((size, done[size], done[size] + k * times, first, times))
            done[size] += k * times
        first += times
    places = docs.sparkSession.createDataFrame(slots, "size int, low long, high long, first long, times long")

    ranked = pieces.join(before, ["run", "size"]).withColumn("rank", F.col("before") + F.col("place"))
    inside = (ranked["size"] == places["size"]) & (ranked["rank"] >= places["low"]) & (ranked["rank"] < places["high"])
    placed = (ranked.join(F.broadcast(places), inside)  # a few thousand rows at most, by construction
              .withColumn("sequence_id", F.col("first") + (F.col("rank") - F.col("low")) % F.col("times")))
    ahead = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "id", "start", "rank")
             .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))
