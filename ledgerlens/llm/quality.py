"""Text quality by regularised quadratic discriminant analysis.

Each document becomes a few statistics of its characters, words and lines, as logarithms of
smoothed shares, so that they spread roughly like normal variables. Each class (good, bad) is a
normal distribution with a covariance of its own, shrunk towards the joint one and towards
its diagonal, since bad texts are few and of many kinds. A document's score is the chance of
the good class: the difference of the two log densities, whose Mahalanobis distances come
from Cholesky factors that are computed once when the model is fitted.

Fitting sees a bounded sample of labelled documents; scoring reads every whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.store import TableStore

STATISTICS = ("words", "word_length", "line_length", "capitals", "digits", "stops", "symbols", "new_words", "repeats", "new_lines", "packing")
#: Bytes that open a letter of more than one byte in UTF-8; its other bytes are below 192.
_CODE = np.arange(256)
_CAPITAL = (_CODE >= 65) & (_CODE <= 90)
_LETTER = _CAPITAL | ((_CODE >= 97) & (_CODE <= 122)) | (_CODE >= 192)
_DIGIT = (_CODE >= 48) & (_CODE <= 57)
_STOP = np.isin(_CODE, list(b".,;:?'-\"()"))
_SYMBOL = (_CODE > 32) & (_CODE < 127) & ~(_LETTER | _DIGIT | _STOP)


def statistics(text: str | None) -> np.ndarray:
    """The figures named in ``STATISTICS``; null and empty texts have those of no words."""
    raw = (text or "").encode("utf-8", "replace")
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.splitlines()
    letters = seen[_LETTER].sum()

    def share(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole + 50)))

    return np.array([
        np.log1p(len(words)), share(letters, len(words)), share(len(raw), len(lines)), share(seen[_CAPITAL].sum(), letters),
        share(seen[_DIGIT].sum(), len(raw)), share(seen[_STOP].sum(), len(raw)), share(seen[_SYMBOL].sum(), len(raw)),
        share(len(set(words)), len(words)), share(sum(map(bytes.__eq__, words, words[1:])), len(words)),
        share(len(lines) - len(set(lines)), len(lines)), share(len(zlib.compress(raw, 1)), len(raw))])


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log weights of the bad and the good class."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance that each row of statistics is of the good class."""
        bad, good = (((rows - m) @ w.T)**2 @ np.full(rows.shape[1], -0.5) + o for m, w, o in zip(self.means, self.whiten, self.offsets))
        return 1 / (1 + np.exp(np.clip(bad - good, -50, 50)))


def fit_discriminant(rows: np.ndarray, good: np.ndarray, to_joint: float = 0.3, to_diagonal: float = 0.1) -> QualityModel:
    """A model of both classes, each with at least one row.

    A class covariance is mixed with the joint one by ``to_joint``, then with its own diagonal by ``to_diagonal``.
    """
    groups = [rows[~good], rows[good]]
    means = np.array([g.mean(axis=0) for g in groups])
    own = [(g - m).T @ (g - m) / len(g) for g, m in zip(groups, means)]
    joint = sum(c * len(g) for c, g in zip(own, groups)) / len(rows)
    whiten, offsets = [], []
    for group, covariance in zip(groups, own):
        mixed = (1 - to_joint) * covariance + to_joint * joint
        mixed = (1 - to_diagonal) * mixed + to_diagonal * np.diag(np.diag(mixed)) + 1e-6 * np.eye(len(mixed))
        factor = np.linalg.cholesky(mixed)
        whiten.append(np.linalg.inv(factor))
        offsets.append(np.log(len(group) / len(rows)) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(whiten), np.array(offsets))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                max_labelled: int = 20_000) -> QualityModel:
    """A model from at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``<id_col>, <label_col>`` (1 is good, 0 is bad, null counts as unlabelled; of several labels the
    highest counts). If all labels agree, or there are none, every document gets the same score.
    """
    store = TableStore.for_run(docs.sparkSession, "quality")
    chosen = (labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")  # max_labelled short rows

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array([statistics(t.as_py()).tolist() for t in batch["text"]], pa.list_(pa.float64()))],
                                             ["label", "statistics"])

    seen = store.write(texts.select(F.col("label").cast("int"), "text").mapInArrow(measure, "label int, statistics array<double>"), "labelled").toArrow()
    good = seen["label"].to_numpy() == 1
    if good.all() or not good.any():
        share = (good.sum() + 0.5) / (len(good) + 1)
        blank = np.zeros((2, len(STATISTICS)))
        return QualityModel(blank, np.zeros((2, len(STATISTICS), len(STATISTICS))), np.log([1 - share, share]))
    return fit_discriminant(np.array(seen["statistics"].to_pylist()), good)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score`` for every row: the chance that its text is good. Null and empty texts are scored as texts without words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py()) for t in batch.column(1)]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows))], ["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)
