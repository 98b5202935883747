"""Clusters of vectors around centroids, in exact integers, with most distances spared by pivots.

Components are scaled and rounded down to integers, so every distance, sum and
centroid is exact and a rerun gives the same clusters on any cluster size.

The distance of every vector to a few fixed pivots is stored once.  In each
round the centroids' distances to the same pivots are known too, and by the
triangle inequality a vector is at least as far from a centroid as their
distances to any pivot differ.  Only centroids that this bound does not rule
out are compared exactly.  The first centroids serve as pivots.

A round reads the stored vectors where they lie and shuffles one partial sum
per task, centroid and component; only the centroids reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.tables import read, written

DIMENSIONS = 64
SCALE = 1024
#: Scaled components from here on would let a squared distance outgrow 64 bits.
TOO_LARGE = 1 << 27
ROWS_AT_ONCE = 4096
#: Bounds are computed in floating point; this share of the distances covers their rounding.
ROUNDING = 1e-6


def scaled(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """``(id, components)`` of usable vectors; the components are 32-bit integers in one binary value."""
    for batch in batches:
        batch = batch.filter(pc.equal(pc.fill_null(pc.list_value_length(batch.column(1)), -1), dimensions))
        if batch.num_rows:
            x = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            with np.errstate(over="ignore", invalid="ignore"):
                x = np.floor(x * SCALE)
                keep = (np.abs(x) < TOO_LARGE).all(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(keep)), packed(x[keep].astype("<i4"))], ["id", "components"])


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1] * rows.itemsize), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def unpacked(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    """The matrix behind ``packed``."""
    at = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[at[0]:at[-1]].view(dtype).reshape(-1, width)


def squared_distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = rows.astype(np.int64) - point
    return np.einsum("ij,ij->i", apart, apart)


def to_points(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every row to every point."""
    return np.stack([np.sqrt(squared_distances(rows, p).astype(np.float64)) for p in points], axis=1)


def nearest(rows: np.ndarray, pivot_distances: np.ndarray, centroids: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every row, the first of equally near ones, and the squared distance to it.

    ``pivot_distances`` and ``reach`` are the distances of rows and centroids to the pivots.
    """
    least = np.zeros((len(rows), len(centroids)))
    for p in range(reach.shape[1]):
        far = pivot_distances[:, p:p + 1]
        np.maximum(least, np.abs(far - reach[:, p]) - ROUNDING * (far + reach[:, p]), out=least)
    cluster = least.argmin(axis=1)
    distance = np.empty(len(rows), np.int64)
    for c in np.unique(cluster):
        own = np.flatnonzero(cluster == c)
        distance[own] = squared_distances(rows[own], centroids[c])
    first = cluster.copy()
    for c in range(len(centroids)):
        left = np.flatnonzero((least[:, c] <= np.sqrt(distance.astype(np.float64)) * (1 + ROUNDING)) & (first != c))
        if len(left):
            found = squared_distances(rows[left], centroids[c])
            nearer = (found < distance[left]) | ((found == distance[left]) & (c < cluster[left]))
            cluster[left[nearer]], distance[left[nearer]] = c, found[nearer]
    return cluster, distance


@dataclass(frozen=True)
class Clusters:
    """``members`` holds ``(id, cluster, distance)``; ``centroids`` their integer components, by number."""

    members: DataFrame
    centroids: list[list[int]]


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", centroids: int = 8, rounds: int = 10,
                    seed: int = 3, dimensions: int = DIMENSIONS) -> Clusters:
    """Assign every vector to one of ``centroids`` clusters, moving the centroids for ``rounds`` rounds.

    Vectors that are null, have another number of components, or hold a null,
    an infinite value, a NaN or a value of 131,072 or more are left out.  The
    first centroids are the vectors whose ids have the smallest digests; equal
    vectors may be among them, and then the later ones stay empty and keep
    their place.  Rows that repeat an id count as vectors of their own, a null
    id is kept, and with fewer vectors than centroids each has its own.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .mapInArrow(lambda batches: scaled(batches, dimensions), "id long, components binary"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "components").limit(centroids).collect()
    if not first:
        return Clusters(rows.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    pivots = np.array([np.frombuffer(r.components, "<i4") for r in first], np.int64)

    def with_pivot_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = to_points(unpacked(batch.column(1), "<i4", dimensions), pivots).astype("<f4")
                yield pa.RecordBatch.from_arrays([*batch.columns, packed(far)], ["id", "components", "pivots"])

    def assigned(batches: Iterator[pa.RecordBatch], points: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        reach = to_points(points, pivots)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                own = unpacked(part.column(1), "<i4", dimensions)
                yield part.column(0), own, *nearest(own, unpacked(part.column(2), "<f4", len(pivots)).astype(np.float64), points, reach)

    stored = written(rows.mapInArrow(with_pivot_distances, "id long, components binary, pivots binary"), "vectors")
    points = pivots
    for _ in range(rounds):
        def totals(batches: Iterator[pa.RecordBatch], points: np.ndarray = points) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(len(points), np.int64), np.zeros(points.shape, np.int64)
            for _, own, cluster, _ in assigned(batches, points):
                counts += np.bincount(cluster, minlength=len(points))
                for c in np.unique(cluster):
                    sums[c] += own[cluster == c].sum(axis=0, dtype=np.int64)
            used = np.repeat(np.arange(len(points)), dimensions)
            yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "place": np.tile(np.arange(dimensions, dtype=np.int32), len(points)),
                                              "n": np.repeat(counts, dimensions), "total": sums.ravel()}).filter(pa.array(counts[used] > 0))

        moved = points.copy()
        for r in (stored.mapInArrow(totals, "cluster int, place int, n long, total long").groupBy("cluster", "place")
                  .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()):
            moved[r.cluster, r.place] = int(r.total) // r.n
        if (moved == points).all():
            break
        points = moved

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches, points):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    found = written(stored.mapInArrow(members, "id long, cluster int, distance long"), "clusters")
    return Clusters(found.withColumnRenamed("id", id_col), points.tolist())


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with its distance, the inertia of its cluster and of all, and its centroid's digest."""
    clusters = cluster_vectors(read(spark, folder, "embeddings"))
    inertia = {r.cluster: int(r.total) for r in clusters.members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, clusters.centroids[c])).encode()).hexdigest()) for c, total in inertia.items()]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clusters.members.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
