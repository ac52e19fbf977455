"""Near-duplicate vectors within a label, by counting collisions of projections."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .draws import least_matches

PROJECTIONS = 40
#: Vectors of a block; two blocks are compared in one task.
BLOCK_ROWS = 2048
#: Chance that a pair right at the threshold is not even verified.
MISSED = 1e-5


def window_collisions(vectors: np.ndarray, queries: np.ndarray, cosine: float) -> list[np.ndarray]:
    """For each query, the vectors near it on enough one-dimensional
    projections. A window reaches one standard deviation of what a pair at the
    threshold differs by; the count needed misses such a pair with chance
    ``MISSED``."""
    reach = math.sqrt(max(2 - 2 * cosine, 1e-12))
    needed = least_matches(PROJECTIONS, math.erf(math.sqrt(0.5)), MISSED)
    directions = np.random.default_rng(11).normal(size=(vectors.shape[1], PROJECTIONS))
    lines, centres = (vectors @ directions).T, (queries @ directions).T
    order = np.argsort(lines, axis=1)
    lines = np.take_along_axis(lines, order, axis=1)
    low = np.array([np.searchsorted(line, centre - reach) for line, centre in zip(lines, centres, strict=True)]).T
    high = np.array([np.searchsorted(line, centre + reach, "right") for line, centre in zip(lines, centres, strict=True)]).T
    return [
        np.flatnonzero(np.bincount(np.concatenate([o[a:b] for o, a, b in zip(order, *ends, strict=True)]), minlength=1) >= needed)
        for ends in zip(low.tolist(), high.tolist(), strict=True)
    ]


def link_near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding, label): n_links, the
    number of other vectors with the same label and at least this cosine, and
    component_id, the smallest vec_id that links lead to, itself included.

    Rows whose label is NULL and vectors that are NULL, zero or hold NULL or
    non-finite components link with nothing. Equal vectors of a label are one
    class, compared once. Large labels are cut into blocks and every pair of
    blocks compared in a task of its own, which returns counts per vector and a
    spanning forest of the links, never all pairs.
    """
    usable = F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    held = vectors.select("vec_id", "label", "embedding", (usable & F.col("label").isNotNull()).alias("usable"))
    classes = (
        held.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("head"), F.count("vec_id").alias("copies"))
    ).checkpoint()
    sizes = classes.groupBy("label").agg(F.ceil(F.count("head") / BLOCK_ROWS).cast("int").alias("blocks"))
    rows = classes.join(sizes, "label").withColumn("own", F.pmod(F.xxhash64("head"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(table: pa.Table) -> pa.Table:
        heads, copies, own = (table.column(name).to_numpy() for name in ("head", "copies", "own"))
        lists = table.column("embedding").combine_chunks()
        width = max(len(row) for row in lists)
        values = np.zeros((len(lists), width))
        for i, row in enumerate(lists):
            values[i, : len(row)] = row.values.to_numpy()
        values /= np.abs(values).max(axis=1, keepdims=True)
        values /= np.linalg.norm(values, axis=1, keepdims=True)
        first = np.flatnonzero(own == own.min())
        second = np.flatnonzero(own != own.min())
        same = table.column("low")[0] == table.column("high")[0]
        second = first if same else second
        counts, parent, forest = np.zeros(len(heads), np.int64), list(range(len(heads))), []

        def root(node: int) -> int:
            while parent[node] != node:
                parent[node] = node = parent[parent[node]]
            return node

        if len(first) and len(second):
            for a, near in zip(second.tolist(), window_collisions(values[first], values[second], cosine), strict=True):
                near = first[near]
                near = near[(near != a) & (values[near] @ values[a] >= cosine)]
                counts[a] += copies[near].sum()
                if not same:
                    counts[near] += copies[a]
                for b in near.tolist():
                    if (x := root(a)) != (y := root(b)):
                        parent[x] = y
                        forest.append((heads[a], heads[b]))
        some = np.flatnonzero(counts)
        a = np.concatenate([heads[some], np.array([x for x, _ in forest], np.int64)])
        b = [None] * len(some) + [int(y) for _, y in forest]
        return pa.table({"a": a, "b": pa.array(b, pa.int64()), "n": np.concatenate([counts[some], np.zeros(len(forest), np.int64)])})

    columns = ["label", "low", "high", "own", "head", "copies", "embedding"]
    found = rows.select(*columns).groupBy("label", "low", "high").applyInArrow(compare, "a long, b long, n long").checkpoint()
    counts = found.where("b is null").groupBy(F.col("a").alias("head")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null")).withColumnRenamed("node", "head")
    classes = classes.join(counts, "head", "left").join(groups, "head", "left")
    linked = held.join(classes.withColumn("usable", F.lit(True)), ["usable", "label", "embedding"], "left")
    return linked.select(
        "vec_id",
        F.coalesce(F.coalesce("n", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "head", "vec_id").alias("component_id"),
    )
