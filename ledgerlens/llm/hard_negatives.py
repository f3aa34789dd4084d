"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products of integer vectors. Each row is stored with its length and its angles to a few
reference directions. By the triangle inequality, the angles of an anchor and of a tile of rows to the same
direction enclose the angle between them, and so its cosine. Times the lengths, and widened by what
rounding can add, that bounds every score of the tile. Tiles whose bounds miss the window of scores that
an anchor still looks for are skipped; all others are scored exactly.

Anchors are a stated query set. They are taken in blocks that every task can hold, and each block scans the stored
rows twice: once for the positives, once for the rows whose scores lie in the windows below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.store import TableStore

#: Rows that share one set of bounds.
TILE = 256
STORED = "id long, label long, vector array<double>, length double, angles array<double>"


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as one row of numbers per value; all lists have the same length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors from ``sample``, each as far as possible from those before it."""
    length = np.linalg.norm(sample, axis=1)
    unit = sample[length > 0] / length[length > 0, None]
    if not len(unit):
        return np.eye(1, sample.shape[1])
    chosen, nearest = [unit[0]], unit @ unit[0]
    while len(chosen) < count and nearest.min() < 1 - 1e-9:
        chosen.append(unit[nearest.argmin()])
        nearest = np.maximum(nearest, unit @ chosen[-1])
    return np.array(chosen)


def angles_to(vectors: np.ndarray, length: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between vectors and reference directions; a zero vector, whose scores are all 0, gets right angles."""
    return np.arccos(np.clip(vectors @ references.T / np.maximum(length, 1e-300)[:, None], -1, 1))


def score_bounds(length: np.ndarray, angles: np.ndarray, tile_length: np.ndarray, tile_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest score that each anchor can have with any row of a tile."""
    low, high = tile_angles.min(axis=0), tile_angles.max(axis=0)
    closest = np.maximum(np.maximum(angles - high, low - angles), 0).max(axis=1)
    furthest = np.minimum(np.minimum(angles + high, 2 * np.pi - angles - low), np.pi).min(axis=1)
    least, most = np.cos(np.maximum(furthest, closest)), np.cos(closest)
    short, long = tile_length.min(), tile_length.max()
    slack = 1e-6 * length * long + 1  # angles near 0 are only good to about 1e-8
    return length * np.minimum(least * short, least * long) - slack, length * np.maximum(most * short, most * long) + slack


class Windows:
    """The best ``keep`` rows for each window of scores, over all tiles that a task has seen.

    Window ``i`` belongs to row ``anchor[i]`` of ``anchors`` and takes scores from ``low[i]`` to ``high[i]``, of rows
    with the anchor's label or, if ``same`` is false, with another one.
    """

    def __init__(self, anchors: dict[str, np.ndarray], anchor: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, keep: int):
        self.anchors, self.anchor, self.low, self.high, self.same, self.keep = anchors, anchor, low.astype(float), high, same, keep
        self.found = np.empty((3, 0))  # window, score, row id

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, length: np.ndarray, angles: np.ndarray) -> None:
        """Take the rows of one tile into account."""
        a = self.anchors
        least, most = score_bounds(a["length"], a["angles"], length, angles)
        open_ = np.flatnonzero((least[self.anchor] <= self.high) & (most[self.anchor] >= self.low))
        if not len(open_):
            return
        who, back = np.unique(self.anchor[open_], return_inverse=True)
        score = a["vector"][who] @ vectors.T
        fits = (a["label"][who][:, None] == labels) == self.same
        fits &= a["id"][who][:, None] != ids
        score[~fits] = np.nan
        score = score[back]
        window, row = np.nonzero((score >= self.low[open_, None]) & (score <= self.high[open_, None]))
        if not len(window):
            return
        new = np.array([open_[window], score[window, row], row])
        self._merge(new, ids)

    def _merge(self, new: np.ndarray, ids: np.ndarray) -> None:
        window = np.concatenate([self.found[0], new[0]]).astype(np.int64)
        score = np.concatenate([self.found[1], new[1]])
        row = np.concatenate([self.found[2].astype(np.int64), ids[new[2].astype(np.int64)]])
        order = np.lexsort((row, -score, window))
        window, score, row = window[order], score[order], row[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        full = place == self.keep - 1
        self.low[window[full]] = score[full]  # from now on only rows at least as good count
        kept = place < self.keep
        self.found = (window[kept], score[kept], row[kept])


def best_rows(stored: DataFrame, windows: dict, keep: int) -> DataFrame:
    """``window, id, score, rank`` of the best ``keep`` rows of each window: highest score, then smallest id."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Windows(**windows, keep=keep)
        for batch in batches:
            ids, labels, length = (batch[c].to_numpy() for c in ("id", "label", "length"))
            vectors, angles = matrix(batch["vector"]), matrix(batch["angles"])
            for i in range(0, len(ids), TILE):
                part = slice(i, i + TILE)
                best.add(ids[part], labels[part], vectors[part], length[part], angles[part])
        window, score, row = best.found
        yield pa.RecordBatch.from_arrays([pa.array(np.asarray(window, np.int64)), pa.array(np.asarray(row, np.int64)),
                                          pa.array(np.asarray(score).astype(np.int64))], ["window", "id", "score"])

    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    return stored.mapInArrow(scan, "window long, id long, score long").withColumn("rank", rank).filter(F.col("rank") <= keep)


def stored_rows(rows: DataFrame, store: TableStore, scale: float, references: int, max_sample: int) -> DataFrame:
    """Rows (``id, label, vector``) as integer vectors with lengths and angles, similar ones next to each other."""
    sample = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(max_sample).toArrow()["vector"].combine_chunks()
    axes = directions(np.floor(scale * matrix(sample).astype(float)), references)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.floor(scale * matrix(batch["vector"]).astype(float))
            length = np.linalg.norm(vectors, axis=1)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
                     for x in (vectors, angles_to(vectors, length, axes))]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], lists[0], pa.array(length), lists[1]],
                                             ["id", "label", "vector", "length", "angles"])

    near = F.array_min("angles")
    return store.write(rows.mapInArrow(measure, STORED).sortWithinPartitions("label", F.array_position("angles", near), near, "id"), "rows")


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256, references: int = 16,
                   block: int = 10_000, max_sample: int = 5_000) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of another label.

    A component x counts as ``floor(scale * x)``. An anchor's positives are the ``positives`` other rows of its label
    with the highest scores; a positive's negatives are the ``negatives`` best rows of other labels that score at most
    as much and at least ``least_percent`` of it. Equal scores go by id. ``block`` anchors are held at a time, and
    the reference directions come from ``max_sample`` rows; all rows are searched.

    Rows take no part if id, label, vector or a component is null, if a component is not finite, or if the vector
    has another length than most. Rows that share an id are never each other's matches. Columns: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.
    """
    store = TableStore.for_run(rows.sparkSession, "hard-negatives")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
              .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & sound & (F.size("vector") > 0)))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    usual = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return rows.sparkSession.createDataFrame([], schema)
    usable = usable.filter(F.size("vector") == usual["size"])
    stored = stored_rows(usable.select("id", "label", "vector"), store, scale, references, max_sample)
    anchors = store.write(stored.join(usable.filter("is_anchor").select("id").distinct(), "id", "left_semi"), "anchors")
    blocks = -(-anchors.count() // block)

    def search(number: int) -> DataFrame:
        table = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        held = {c: table[c].to_numpy() for c in ("id", "label", "length")}
        held |= {c: matrix(table[c].combine_chunks()) for c in ("vector", "angles")}
        every = np.arange(len(table))
        found = best_rows(stored, {"anchors": held, "anchor": every, "low": np.full(len(table), -np.inf),
                                   "high": np.full(len(table), np.inf), "same": True}, positives)
        found = store.write(found, f"positives-{number}").toArrow()
        anchor, score = found["window"].to_numpy(), found["score"].to_numpy()
        below = best_rows(stored, {"anchors": held, "anchor": anchor, "low": -(-least_percent * score // 100), "high": score.astype(float),
                                   "same": False}, negatives)
        names = rows.sparkSession.createDataFrame(pa.table({
            "window": np.arange(len(anchor)), "anchor_id": held["id"][anchor], "positive_id": found["id"], "positive_score": score}))
        return store.write(below.join(F.broadcast(names), "window").select(  # at most block * positives short rows
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), f"negatives-{number}")

    return reduce(DataFrame.unionByName, map(search, range(blocks)), rows.sparkSession.createDataFrame([], schema))
