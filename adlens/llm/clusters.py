"""Clustering of embeddings around centroids, with distances looked up in tables.

Vectors are turned into whole numbers, so every result is exact and does not
depend on how the rows are partitioned. Each round goes over all vectors once:
for each dimension, the squared difference between every whole number that
occurs there and every centroid is tabulated, and a vector's distances are the
sum of the entries that its components pick. Tasks return sums per centroid,
never vectors.

Only vectors with the expected number of components, none of them null or
non-finite, take part; the others are left out. With fewer vectors than
centroids each vector starts one, and without any the result is empty. Repeated
rows count as often as they occur. Whole numbers are held within ``LARGEST``, so
that a distance always fits into a long. Only ``vec_id`` and ``embedding`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import saved

DIMENSIONS = 64
CENTROIDS = 16
ROUNDS = 3
# Components are multiplied by this before they are rounded down.
SCALE = 64
LARGEST = 1 << 27


def usable(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``embedding``, as doubles, of the vectors that can be clustered."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.size("embedding") == dimensions).where(~broken))


def whole_numbers(column: pa.Array, dimensions: int, scale: int = SCALE) -> np.ndarray:
    """The components of each vector, scaled and rounded down to whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    return np.clip(np.floor(values * float(scale)), -LARGEST, LARGEST).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector, the smallest of several, and its squared distance."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for dimension in range(vectors.shape[1]):
        occurring, place = np.unique(vectors[:, dimension], return_inverse=True)
        table = (occurring[:, None] - centroids[:, dimension]) ** 2
        distances += table[place]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def first_centroids(vectors: DataFrame, count: int, seed: int, dimensions: int) -> np.ndarray:
    """The vectors whose hashed ids come first, which is a random choice that reruns repeat."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.orderBy(order, "embedding").limit(count).select("embedding").toArrow()
    return whole_numbers(chosen.column(0).combine_chunks(), dimensions)


def move(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean, rounded down, of the vectors nearest to each centroid; one without vectors stays."""
    count, dimensions = centroids.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            whole = whole_numbers(batch.column(0), dimensions)
            cluster, _ = nearest(whole, centroids)
            sizes += np.bincount(cluster, minlength=count)
            for number in np.unique(cluster):
                sums[number] += whole[cluster == number].sum(axis=0)
        at = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (*at, sums.ravel(), np.repeat(sizes, dimensions))],
            names=["cluster", "dimension", "total", "size"])

    # One row per centroid and dimension comes back, however many vectors there are.
    rows = (vectors.select("embedding").mapInArrow(total, "cluster long, dimension long, total long, size long")
            .groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
            .where("size > 0").collect())
    moved = centroids.copy()
    for row in rows:
        moved[row.cluster, row.dimension] = row.total // row["size"]
    return moved


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id`` with its ``cluster`` and the squared ``distance`` to that centroid."""
    dimensions = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(whole_numbers(batch.column("embedding"), dimensions), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, cluster int, distance long")


def cluster(embeddings: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 1,
            dimensions: int = DIMENSIONS) -> DataFrame:
    """Cluster all usable vectors and describe how close each cluster is.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all; null if the
    sum exceeds a long) and ``centroid_sha256``, a digest of the centroid's components.
    """
    vectors = usable(embeddings, dimensions)
    places = first_centroids(vectors, centroids, seed, dimensions)
    if not len(places):
        return (vectors.select("vec_id").withColumns({
            "cluster": F.lit(0), "distance": F.lit(0).cast("long"), "cluster_inertia": F.lit(0).cast("long"),
            "inertia": F.lit(0).cast("long"), "centroid_sha256": F.lit("")}))
    for _ in range(rounds):
        places = move(vectors, places)
    assigned = saved(assign(vectors, places), "clustered-vectors")
    digests = [hashlib.sha256(",".join(map(str, place)).encode()).hexdigest() for place in places.tolist()]
    sums = (assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
            .withColumn("centroid_sha256", F.get(F.array(*map(F.lit, digests)), F.col("cluster"))))
    inertia = assigned.agg(F.try_sum("distance").alias("inertia")).first().inertia
    # One row per centroid is small enough for every task.
    return (assigned.join(F.broadcast(sums), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia",
                    F.lit(inertia).cast("long").alias("inertia"), "centroid_sha256"))
