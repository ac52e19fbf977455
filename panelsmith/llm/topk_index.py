"""Exact top-k search by inner product over an impact-ordered index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of an index block, and queries searched in it at a time.
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
SEGMENTS = 32
LEVELS = 8


class ImpactIndex:
    """Postings of one block: per dimension, the rows in segments of similar
    value, each with the largest value that it holds."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        rows, dims = values.shape
        width = -(-rows // SEGMENTS)
        order = np.argsort(values, axis=0, kind="stable").T
        padded = np.full((dims, width * SEGMENTS), rows)
        padded[:, :rows] = order
        self.postings = padded.reshape(dims, SEGMENTS, width)
        ranked = np.take_along_axis(values.T, order, axis=1)
        first = np.minimum(np.arange(SEGMENTS) * width, rows - 1)
        last = np.minimum(np.arange(SEGMENTS) * width + width - 1, rows - 1)
        self.low, self.high = ranked[:, first], ranked[:, last]

    def best(self, query: np.ndarray, k: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact scores of a superset of the k best allowed rows.

        Segments are added to the rows' sums by descending quantised impact: the
        most that a posting can add above its dimension's least. After each
        level, the k-th best exact score so far is compared with what the
        remaining levels can still add. The search stops only when few enough
        rows can reach that score; those are scored exactly.
        """
        rows = len(self.values)
        most = np.maximum(query[:, None] * self.low, query[:, None] * self.high)
        floor = most.min(axis=1, keepdims=True)
        impact = (most - floor).astype(np.float64)
        level = np.ceil(impact / max(impact.max(), 1) * LEVELS)
        sums = np.full(rows + 1, float(floor.sum()))
        for step in range(LEVELS, -1, -1):
            chosen = level == step
            if step and chosen.any():
                added = np.repeat(impact[chosen], self.postings.shape[2])
                sums += np.bincount(self.postings[chosen].reshape(-1), added, rows + 1)
            ahead = np.where(level < step, impact, 0).max(axis=1).sum()
            reach = np.where(allowed, sums[:-1] + ahead, -np.inf)
            top = np.argpartition(-reach, min(k, rows - 1))[:k]
            exact = self.values[top] @ query
            exact = exact[allowed[top]]
            members = np.flatnonzero(allowed & (reach >= exact.min() - 0.5)) if len(exact) == k else np.flatnonzero(allowed)
            if len(members) <= max(4 * k, rows // 64) or step <= 1:
                break
        return members, self.values[members] @ query


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k best vectors by inner product: query_id, rank (from 1),
    vec_id, score. Ties go to the smaller vec_id; a vector with the query's
    own id is no candidate. Fewer than k candidates give fewer rows.

    Both tables have ``vec_id`` and ``values`` (array<long> without NULLs).
    Vectors are dealt by id to blocks, each indexed on its own; every block
    answers every query with at most k rows. Shorter vectors count as padded
    with zeros.
    """
    blocks = 1 + vectors.count() // BLOCK_ROWS
    parts = 1 + queries.count() // QUERY_ROWS

    def dealt(rows: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        rows = rows.select("vec_id", "values", F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias(own))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
        out = np.zeros((len(column), width), np.int64)
        for i, row in enumerate(column):
            out[i, : len(row)] = row.values.to_numpy()
        return out

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            width = max(len(row) for side in (left, right) for row in side.column("values"))
            ids, index = left.column("vec_id").to_numpy(), ImpactIndex(matrix(left.column("values"), width))
            for query_id, query in zip(right.column("vec_id").to_pylist(), matrix(right.column("values"), width), strict=True):
                rows, scores = index.best(query, k, ids != query_id)
                order = np.lexsort((ids[rows], -scores))[:k]
                found.append((np.full(len(order), query_id), ids[rows[order]], scores[order]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))

    left = dealt(vectors, "block", blocks, "part", parts).groupBy("block", "part")
    right = dealt(queries, "part", parts, "block", blocks).groupBy("block", "part")
    found = left.cogroup(right).applyInArrow(answer, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
