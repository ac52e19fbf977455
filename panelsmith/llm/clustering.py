"""Centroid clustering of integer vectors by tables of squared differences."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that are coded and compared at a time.
BLOCK_ROWS = 8192
#: Components beyond this count as this, so that every squared distance fits
#: 64 bits for up to 64 dimensions.
LARGEST = 2**27
_MOST = 2**63 - 1

_BLOCK = "vec_ids array<long>, codes binary, sizes array<int>, found binary"


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors, each dimension as its values that occur in the block
    and every vector's place among them."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            some = batch.slice(start, BLOCK_ROWS)
            values = some.column("values").flatten().to_numpy().reshape(some.num_rows, -1)
            parts = [np.unique(column, return_inverse=True) for column in np.clip(values, -LARGEST, LARGEST).T]
            columns = [
                pa.array([some.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([np.array([place for _, place in parts], np.uint16).tobytes()], pa.binary()),
                pa.array([[len(found) for found, _ in parts]], pa.list_(pa.int32())),
                pa.array([np.concatenate([found for found, _ in parts]).tobytes()], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_ids", "codes", "sizes", "found"])


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], np.ndarray, list[np.ndarray]]]:
    """vec_ids, codes (a row per dimension) and occurring values of each block."""
    for row in batch.to_pylist():
        found = np.split(np.frombuffer(row["found"], np.int64), np.cumsum(row["sizes"])[:-1])
        yield row["vec_ids"], np.frombuffer(row["codes"], np.uint16).reshape(len(found), -1), found


def nearest(codes: np.ndarray, found: Sequence[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the first) and squared distance.
    Per dimension, the squared difference of each occurring value and each
    centroid is computed once and looked up for every vector."""
    distances = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for places, values, centres in zip(codes, found, centroids.T, strict=True):
        distances += ((values[:, None] - centres) ** 2)[places]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def _sums(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per cluster: its vectors' componentwise sums, and their number last."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for _, codes, found in _blocks(batch):
                cluster, _ = nearest(codes, found, centroids)
                for i in range(len(centroids)):
                    own = codes[:, cluster == i]
                    total[i] += [*(int(values[places].sum()) for places, values in zip(own, found, strict=True)), own.shape[1]]
        cluster, place = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (cluster, place, total.reshape(-1))], names=["cluster", "place", "n"])

    # Sums over all vectors may need more than 64 bits.
    sums = blocks.mapInArrow(add, "cluster long, place long, n long").groupBy("cluster", "place").agg(F.sum(F.col("n").cast("decimal(38)")).alias("n"))
    out = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for row in sums.collect():
        out[row["cluster"], row["place"]] = int(row["n"])
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster ``vectors`` (vec_id, values: array<long> of one length, at most
    64, without NULLs) by squared Euclidean distance.

    The first centroids are the vectors whose seeded hash of vec_id is
    smallest. Each round assigns every vector to the nearest centroid and
    replaces a centroid by its vectors' mean, rounded down; one without vectors
    stays. Rounds end early once nothing changes. All arithmetic is exact.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all, at most 2**63 - 1) and centroid_sha256 (of the
    centroid's components as decimal numbers joined by commas). Fewer vectors
    than ``clusters`` start as many centroids as there are. Repeated rows and
    missing vec_ids count like others; the latter start a centroid only if the
    others are too few. An empty table gives no rows. Only sums per cluster
    reach the driver.
    """
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    vectors = vectors.select("vec_id", "values")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(name.asc_nulls_last(), "values").limit(clusters).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], schema)
    centroids = np.clip(np.array([row["values"] for row in first], np.int64), -LARGEST, LARGEST)
    blocks = vectors.mapInArrow(_coded, _BLOCK).checkpoint()
    for _ in range(rounds):
        sums = _sums(blocks, centroids)
        means = np.array([row[:-1] // row[-1] if row[-1] else old for row, old in zip(sums, centroids, strict=True)], np.int64)
        if (means == centroids).all():
            break
        centroids = means

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vec_ids, codes, found in _blocks(batch):
                cluster, distance = nearest(codes, found, centroids)
                columns = [pa.array(vec_ids, pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    assigned = blocks.mapInArrow(assign, "vec_id long, cluster int, distance long")
    inertia = {row["cluster"]: int(row["n"]) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38)")).alias("n")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    rows = [(i, min(inertia.get(i, 0), _MOST), min(sum(inertia.values()), _MOST), text) for i, text in enumerate(hashes)]
    named = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select(*[part.split()[0] for part in schema.split(", ")])
