"""Expected toxicity severity by cumulative-link ordinal regression.

Labels only say toxic or not. Severity grades come from the labelled documents themselves:
toxic ones are graded by how many words they hold that toxic documents use far more often.
Word starts count beside whole words, so that inflected forms of a stem add up.
The model gives each telling word or start one weight, shared by all grades, and each grade its own
threshold: P(grade > j) = sigmoid(w x - t_j) with ordered thresholds. The expected severity
is the sum of these probabilities.

Fitting sees a bounded sample of labelled documents; scoring reads every word of every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.store import TableStore

#: Runs of letters.
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word starts that are features of their own.
STARTS = (5, 7)


def features(text: str | None) -> Counter:
    """How often each word occurs, and each start of longer words, written with a hyphen."""
    words = Counter(WORD.findall((text or "").lower()))
    found = Counter(words)
    for word, n in words.items():
        for length in STARTS:
            if len(word) > length:
                found[f"{word[:length]}-"] += n
    return found


@dataclass(frozen=True)
class SeverityModel:
    """Word weights and the ordered thresholds between severity grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def exceed(self, text: str | None) -> np.ndarray:
        """P(grade > j) for every threshold."""
        score = sum(self.weights[w] * np.log1p(n) for w, n in features(text).items() if w in self.weights)
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -50, 50)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int,
                penalty: float = 1e-4, steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the penalised likelihood (Adam, full batch).

    Features are sparse: entry i adds ``values[i]`` at ``(rows[i], columns[i])``.
    """
    top = int(grades.max(initial=1))
    share = np.clip([(grades > j).mean() for j in range(top)], 1e-3, 1 - 1e-3)
    first = np.log(1 / share - 1)
    p = np.concatenate([np.zeros(width), first[:1], np.log(np.maximum(np.diff(first), 0.05))])
    m, v = np.zeros_like(p), np.zeros_like(p)
    n, levels = len(grades), np.arange(top)
    for step in range(1, steps + 1):
        gaps = np.exp(p[width + 1:])
        cuts = p[width] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, p[columns] * values, n)
        above = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50)))  # P(grade > j)
        edge = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1)
        slope = edge * (1 - edge)
        chance = np.maximum(edge[np.arange(n), grades] - edge[np.arange(n), grades + 1], 1e-12)
        upper, lower = slope[np.arange(n), grades] / chance, slope[np.arange(n), grades + 1] / chance
        by_cut = (upper[:, None] * (grades[:, None] == levels + 1) - lower[:, None] * (grades[:, None] == levels)).mean(axis=0)
        grad = np.concatenate([
            -np.bincount(columns, (upper - lower)[rows] * values, width) / n + penalty * p[:width],
            [by_cut.sum()], gaps * np.cumsum(by_cut[::-1])[::-1][1:]])
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return p[:width], p[width] + np.concatenate([[0.0], np.cumsum(np.exp(p[width + 1:]))])


def fit_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_labelled: int = 20_000, vocabulary: int = 500, grades: int = 3) -> SeverityModel:
    """A model from at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``<id_col>, toxic`` (0 or 1; null counts as unlabelled). Equal texts count once, with their highest label. Without toxic
    examples the model calls nothing toxic.
    """
    store = TableStore.for_run(docs.sparkSession, "toxicity")
    chosen = (labels.filter("toxic is not null").groupBy(id_col).agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_labelled))
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)  # max_labelled short rows

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([list(c.items()) for c in found], pa.map_(pa.string(), pa.int32()))],
                                             ["toxic", "words"])

    counted = store.write(texts.groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))
                          .mapInArrow(words, "toxic int, words map<string,int>"), "labelled")
    n, toxic = counted.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == n:
        return SeverityModel({}, (50.0,))
    share = toxic / n
    use = (counted.select("toxic", F.explode(F.map_keys("words")).alias("word")).groupBy("word")
           .agg(F.count("*").alias("n"), F.sum("toxic").alias("k")).filter("n >= 3")
           .withColumn("surplus", (F.col("k") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share)))
           .filter("abs(surplus) >= 4")  # standard deviations: words that chance ties to a label stay out
           .orderBy(F.desc(F.abs("surplus")), "word").limit(vocabulary).collect())
    if not use:
        return SeverityModel({}, (50.0,))
    place = {r["word"]: i for i, r in enumerate(use)}
    telling = np.array([r["surplus"] > 0 and r["k"] / toxic > 5 * (r["n"] - r["k"] + 0.5) / (n - toxic) for r in use])
    data = counted.select("toxic", F.map_filter("words", lambda w, _: w.isin(*place)).alias("words")).collect()

    entries = np.array([(i, place[w], c) for i, r in enumerate(data) for w, c in r["words"].items()], float).reshape(-1, 3)
    rows, columns, times = entries[:, 0].astype(int), entries[:, 1].astype(int), entries[:, 2]
    is_toxic = np.array([r["toxic"] for r in data], bool)
    amount = np.bincount(rows, times * telling[columns], len(data))
    cuts = np.unique(np.quantile(amount[is_toxic], np.arange(1, grades) / grades))
    grade = np.where(is_toxic, 1 + np.searchsorted(cuts, amount, side="left"), 0)
    grade = np.unique(grade, return_inverse=True)[1]  # no empty grades
    weights, thresholds = fit_ordinal(rows, columns, np.log1p(times), grade, len(place))
    return SeverityModel({w: float(weights[i]) for w, i in place.items()}, tuple(map(float, thresholds)))


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text",
                   reject: float = 0.5) -> DataFrame:
    """``<id_col>, expected_severity, toxic`` for every row; null and empty texts have no telling words.

    ``toxic``: the chance of any severity above none is at least ``reject``.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [model.exceed(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(c.sum()) for c in chances], pa.float64()),
                 pa.array([bool(c[0] >= reject) for c in chances], pa.bool_())], ["id", "expected_severity", "toxic"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, text_col).mapInArrow(score, f"id {id_type}, expected_severity double, toxic boolean")
            .withColumnRenamed("id", id_col))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that a model fitted on ``labels`` calls toxic, columns unchanged."""
    model = fit_severity(docs, labels, id_col, text_col)

    @F.pandas_udf("boolean")
    def toxic(texts):
        return texts.map(lambda t: bool(model.exceed(t)[0] >= 0.5))

    return docs.filter(~toxic(F.coalesce(text_col, F.lit(""))))
