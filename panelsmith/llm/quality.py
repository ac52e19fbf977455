"""Quality scores from document statistics: kernel ridge regression on random
Fourier features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import words

FEATURES = 256
BINS = 500
_RIDGE = 1e-3
_STATS = 12

# Character classes of UTF-8 bytes: lower case and all non-ASCII, upper case,
# digits, white space, sentence marks, other symbols.
_CLASSES = np.zeros((256, 6))
for _byte in range(256):
    _char = chr(_byte)
    _kind = 0 if _byte > 127 or _char.islower() else 1 if _char.isupper() else 2 if _char.isdigit() else 5
    _CLASSES[_byte, 3 if _char.isspace() and _byte < 128 else 4 if _char in ".,;:'\"?-()" else _kind] = 1


def text_statistics(text: str | None) -> list[float]:
    """Length, character classes, word lengths and repetition of a whole text;
    all zero for a missing or empty one."""
    if not text:
        return [0.0] * _STATS
    data = text.encode("utf-8", "surrogatepass")
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / len(data)
    found, lines = words(text), text.split("\n")
    n = max(len(found), 1)
    repeated = sum(a == b for a, b in zip(found, found[1:], strict=False))
    return [
        *shares,
        np.log1p(len(found)),
        len(data) / n / 10,
        len(set(found)) / n,
        repeated / n,
        1 - len(set(lines)) / len(lines),
        np.log1p(len(data) / len(lines)),
    ]


@dataclass
class QualityModel:
    """Scores statistics between 0 and 1; higher means more likely good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel, and a constant."""
        rng = np.random.default_rng(5)
        directions, phases = rng.normal(0, 0.5, (_STATS, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((stats - self.mean) / self.scale @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def column(self, text: Column) -> Column:
        """The score of each text, an empty or missing one included."""

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            stats = np.array([text_statistics(t) for t in texts]).reshape(-1, _STATS)
            return pd.Series(np.interp(self.raw(stats), self.edges, self.levels))

        return score(text)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Least-squares fit that never falls, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, size = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1:] = [last[1] + weight, last[2] + size]
    return np.concatenate([np.full(int(size), value) for value, _, size in pools]) if pools else values


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from every document (doc_id, text) that ``labels`` (doc_id,
    quality) marks, whatever their number.

    Each partition sums its part of the normal equations; a quarter of the
    labelled documents, chosen by id, calibrates the scores instead. Repeated
    labels of a document are averaged, NULL labels ignored. Without labels every
    score is 1, so nothing would be rejected.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [text_statistics(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))], names=["doc_id", "stats"])

    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    known = docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, stats array<double>").join(marks, "doc_id")
    known = known.withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).checkpoint()
    each = [F.col("stats")[i] for i in range(_STATS)]
    row = known.agg(F.count("label"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not row[0]:
        return QualityModel(np.zeros(_STATS), np.ones(_STATS), np.zeros(FEATURES + 1), np.array([0.0]), np.array([1.0]))
    mean, scale = np.array(row[1 : _STATS + 1]), np.array(row[_STATS + 1 :])
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.ones(1))
    side = FEATURES + 2

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side))
        for batch in batches:
            stats = np.array(batch.column("stats").to_pylist()).reshape(-1, _STATS)
            rows = np.hstack([model.features(stats), batch.column("label").to_numpy()[:, None]])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(side * side)
        for batch in batches:
            for part in batch.column("total"):
                total += np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    parts = known.where("not calibrates").select("stats", "label").mapInArrow(equations, "total binary")
    sums = parts.repartition(8).mapInArrow(added, "total binary").collect()
    total = np.sum([np.frombuffer(part["total"]) for part in sums], axis=0).reshape(side, side)
    model.weights = np.linalg.solve(total[:-1, :-1] + _RIDGE * max(total[-2, -2], 1) / FEATURES * np.eye(side - 1), total[:-1, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(np.array(batch.column("stats").to_pylist()).reshape(-1, _STATS))
            bins = np.clip(np.round((raw + 0.5) * BINS / 2), 0, BINS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("label")], names=["bin", "label"])

    held = known.where("calibrates").select("stats", "label").mapInArrow(binned, "bin int, label double")
    levels = held.groupBy("bin").agg(F.count("label").alias("n"), F.avg("label").alias("label")).orderBy("bin").collect()
    if levels:
        model.edges = np.array([row["bin"] for row in levels]) * 2 / BINS - 0.5
        model.levels = rising(np.array([row["label"] for row in levels]), np.array([row["n"] for row in levels], float))
    else:
        model.edges = model.levels = np.array([0.0, 1.0])
    return model
