"""Quality classifier: a linear support vector machine over Naive Bayes features.

Each text is a set of character n-grams (2 and 3 bytes) and markers for repeated words.
An n-gram's value is its log-count ratio: how much likelier it is in good texts than in
bad ones. A linear model with hinge loss is fitted to these values by dual coordinate
descent, and a logistic curve, fitted on rows kept back from that, turns its margins
into probabilities.

The model is fitted on a bounded sample of labelled rows and applied to every text in
one pass without a shuffle. Results for odd input: a null or empty text has no n-gram
and gets the score of the intercept; with labels of one class only, or none, every
score is the share of good labels (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repscope.llm import words as w

BITS = 18


def text_features(texts: w.Texts) -> Iterator[np.ndarray]:
    """For each text, the sorted numbers (below 2**BITS) of the n-grams that occur in it."""
    data = texts.data.astype(np.uint32)
    pairs = (data[:-1] << np.uint32(8)) | data[1:]
    triples = (pairs[:-1] << np.uint32(8)) | data[2:]
    pairs = ((pairs + np.uint32(1 << 24)) * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    triples = (triples * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    words = w.split_words(texts)
    hashes = w.word_hashes(words)
    twice = np.concatenate([hashes[:-1] == hashes[1:], [False]]) if len(hashes) else np.zeros(0, bool)
    runs = np.diff(np.concatenate([[0], np.cumsum(twice)])[words.first])
    shares = np.minimum(8 * runs // np.maximum(np.diff(words.first), 1), 4)
    seen = np.zeros(1 << BITS, bool)
    for a, b, run, share in zip(texts.bounds[:-1], texts.bounds[1:], runs, shares):
        seen[pairs[a : max(a, b - 1)]] = True
        seen[triples[a : max(a, b - 2)]] = True
        if run > 2:
            seen[: share + 1] = True  # an eighth of the words repeats the one before, two eighths, ...
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found


@dataclass
class Model:
    """ratio: value of each n-gram; weight: its weight in the margin; the rest: intercept and logistic curve."""

    ratio: np.ndarray
    weight: np.ndarray
    intercept: float
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        values = self.ratio[features]
        return float(self.weight[features] @ values) / (float(np.sqrt(values @ values)) or 1.0) + self.intercept

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 15, seed: int = 7) -> Model:
    """Fit to the features of labelled rows; each fifth row only serves the logistic curve."""
    size = 1 << BITS
    share = float(good.mean()) if len(good) else 0.5
    if not len(good) or good.all() or not good.any():
        p = min(max(share, 1e-6), 1 - 1e-6)
        return Model(np.zeros(size, np.float32), np.zeros(size, np.float32), 0.0, 0.0, float(np.log(p / (1 - p))))
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    train, rest = (order[len(rows) // 5 :], order[: len(rows) // 5]) if len(rows) >= 50 else (order, order)
    if len(set(good[train])) < 2:
        train = order
    counts = np.ones((2, size))
    for i in train:
        counts[int(good[i]), rows[i]] += 1
    totals = np.bincount(good[train].astype(int), minlength=2) + 1
    ratio = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    values = {i: ratio[rows[i]] / (np.linalg.norm(ratio[rows[i]]) or 1.0) for i in order}
    sign = np.where(good, 1.0, -1.0)
    weight, intercept, dual = np.zeros(size), 0.0, np.zeros(len(rows))
    for _ in range(passes):
        for i in random.permutation(train):
            x, at = values[i], rows[i]
            slack = sign[i] * (weight[at] @ x + intercept) - 1
            new = min(max(dual[i] - slack / (x @ x + 1), 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weight[at] += step * x
                intercept += step
                dual[i] = new
    margins = np.array([weight[rows[i]] @ values[i] + intercept for i in rest])
    slope, shift = logistic_curve(margins, good[rest].astype(float))
    return Model(ratio.astype(np.float32), weight.astype(np.float32), float(intercept), slope, shift)


def logistic_curve(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that make a logistic curve of the margins fit the labels, by Newton's method."""
    x = np.stack([margins, np.ones_like(margins)], 1)
    target = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    beta = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * beta)
        beta += np.clip(change, -2, 2)
    return float(max(beta[0], 1e-3)), float(beta[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> Model:
    """Fit on at most ``sample_rows`` labelled documents, chosen evenly by a hash of their id.

    The driver receives the n-gram numbers of the sample, never texts.
    """
    chosen = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .select(id_column, F.col(label_column).cast("int").alias("good"))
        .orderBy(F.xxhash64(F.col(id_column).cast("string")), id_column, "good").limit(sample_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch, texts: w.Texts) -> pa.RecordBatch:
            found = [x.astype("<i4").tobytes() for x in text_features(texts)]
            return pa.RecordBatch.from_arrays([batch["good"], pa.array(found, pa.binary())], ["good", "features"])

        return w.map_texts(batches, text_column, rows)

    sample = docs.select(id_column, text_column).join(chosen, id_column).select("good", text_column).mapInArrow(run, "good int, features binary").toArrow()
    return fit([np.frombuffer(x.as_py(), "<i4") for x in sample["features"]], np.array(sample["good"].to_pylist(), bool))


def score_quality(docs: DataFrame, model: Model, cut: float = 0.7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document: its id, ``score`` (probability of good quality) and ``predicted`` (1 from ``cut``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value

        def rows(batch: pa.RecordBatch, texts: w.Texts) -> pa.RecordBatch:
            scores = fitted.scores(np.fromiter(map(fitted.margin, text_features(texts)), float, batch.num_rows))
            return pa.RecordBatch.from_arrays([batch[id_column], pa.array(scores), pa.array((scores >= cut).astype(np.int32))], [id_column, "score", "predicted"])

        return w.map_texts(batches, text_column, rows)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, score double, predicted int")
