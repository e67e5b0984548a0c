"""k-means on whole numbers, with distances to pivots that rule out most centroids.

A few pivots span a simplex. From its distances to them, any vector gets coordinates:
its projection onto the simplex's space, and its height above it. The true distance of
two vectors lies between the distances of these apexes with their heights on one side
and on opposite sides. The vectors' coordinates are computed once and stored; in every
round, only centroids whose lower bound does not exceed the smallest upper bound are
compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensura.llm.tables import column_types, settle

# Components are kept within these bounds, so that squared distances fit 64 bits.
MOST = 2**27 - 1


class Simplex:
    """Pivots, and the coordinates of vectors relative to them."""

    def __init__(self, candidates: np.ndarray, pivots: int) -> None:
        """Choose up to `pivots` of the candidates, each the farthest from the space of those before it."""
        self.pivots = candidates[:1].astype(np.float64)
        self.base = np.zeros((len(self.pivots), 0))
        while 0 < len(self.pivots) < pivots:
            apexes = self.apexes(candidates)
            far = apexes[:, -1].argmax()
            # Pivots in one plane with the others would add nothing but rounding errors.
            if apexes[far, -1] < 1e-3 * max(1.0, np.abs(apexes).max()):
                break
            self.base = np.vstack([np.pad(self.base, ((0, 0), (0, 1))), apexes[far]])
            self.pivots = np.vstack([self.pivots, candidates[far]])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector, its coordinates in the simplex's space and its height above it."""
        squares = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1)
        base = self.base[1:]
        right = (squares[:, :1] - squares[:, 1:] + (base**2).sum(axis=1)) / 2
        flat = np.linalg.solve(base, right.T).T if len(base) else right
        height = np.sqrt(np.maximum(squares[:, 0] - (flat**2).sum(axis=1), 0))
        return np.column_stack([flat, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, corners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of every vector's nearest centroid; the smaller number where distances are equal."""
    lower = (apexes**2).sum(axis=1)[:, None] + (corners**2).sum(axis=1) - 2 * apexes @ corners.T
    upper = lower + 4 * np.outer(apexes[:, -1], corners[:, -1])
    # Room for rounding errors, which grow with the numbers that were squared.
    room = 1e-6 * (1 + (apexes**2).sum(axis=1)[:, None] + (corners**2).sum(axis=1).max())
    rows, found = np.nonzero(lower <= upper.min(axis=1, keepdims=True) + room)
    exact = np.full(lower.shape, np.iinfo(np.int64).max)
    exact[rows, found] = ((vectors[rows] - centroids[found]) ** 2).sum(axis=1)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(best)), best]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(embeddings: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, vector): usable vectors with every component x as floor(scale * x)."""
    usable = F.coalesce(
        (F.size("embedding") == width)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
        F.lit(False),
    )
    def whole(x):
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(MOST))), F.lit(-float(MOST)))).cast("int")

    return embeddings.filter(usable).select("vec_id", F.transform("embedding", whole).alias("vector"))


def cluster(
    embeddings: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2, pivots: int = 12
) -> DataFrame:
    """Clusters of the vectors in `embeddings`, which has columns vec_id and embedding.

    Only vectors of `width` finite components take part; each component x becomes
    floor(scale * x), kept within 2^27 on both sides. The centroids start as the
    vectors whose sha256 of `<seed>:<vec_id>` is smallest. In each round every vector goes to the nearest centroid,
    and each centroid moves to the mean of its vectors, rounded down; one without
    vectors stays.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (the sums
    of distances over the cluster and over all vectors) and centroid_sha256. All
    numbers are exact. Repeated rows take part one by one. Vectors with a null vec_id
    are clustered but never start a cluster; with fewer than `k` others there are
    fewer clusters. Without any start the result is empty.
    """
    vectors = settle(whole_vectors(embeddings, width, scale), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.filter("vec_id IS NOT NULL").orderBy(order, "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)
    simplex = Simplex(centroids, pivots)
    schema = column_types(vectors, "vec_id", "vector")
    name_type = column_types(vectors, "vec_id")
    size = len(simplex.pivots)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column("vector"), width).astype(np.int64))
            lists = pa.ListArray.from_arrays(np.arange(len(apexes) + 1, dtype=np.int32) * size, apexes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "apex"])

    if not len(centroids):
        projected = vectors.limit(0).withColumn("apex", F.array().cast("array<double>"))
    else:
        projected = settle(vectors.mapInArrow(project, f"{schema}, apex array<double>"), "apexes")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
        corners = simplex.apexes(centroids)
        for batch in batches:
            for begin in range(0, batch.num_rows, 4096):
                part = batch.slice(begin, 4096)
                rows = _matrix(part.column("vector"), width).astype(np.int64)
                yield part, rows, *nearest(rows, _matrix(part.column("apex"), size), centroids, corners)

    for _ in range(rounds if len(centroids) else 0):

        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for _, rows, best, _ in assigned(batches, centroids):
                np.add.at(total, best, rows)
                counts += np.bincount(best, minlength=len(counts))
            held = np.flatnonzero(counts)
            cells = [np.repeat(held, width), np.tile(np.arange(width), len(held)), total[held].ravel(), np.repeat(counts[held], width)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cells], ["cluster", "place", "total", "n"])

        parts = projected.mapInArrow(sums, "cluster bigint, place bigint, total bigint, n bigint")
        exact = [F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in ("total", "n")]
        centroids = centroids.copy()
        # k times `width` numbers.
        for r in parts.groupBy("cluster", "place").agg(*exact).collect():
            centroids[r["cluster"], r["place"]] = int(r["total"]) // int(r["n"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, best, distance in assigned(batches, centroids):
            columns = [part.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    members = settle(projected.select("vec_id", "vector", "apex").mapInArrow(
        assign, f"{name_type}, cluster int, distance bigint"
    ), "members")
    inertia = {r[0]: int(r[1]) for r in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    marks = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    # One row for each cluster.
    about = members.sparkSession.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), marks[i]) for i in sorted(inertia)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
