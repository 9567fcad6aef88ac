"""k-means over whole numbers, skipping the vectors whose nearest centroid cannot have changed.

Vectors become whole numbers, so that distances, sums and means are exact and
equal on every cluster layout. Besides its centroid each vector keeps a lower
bound: no other centroid is nearer than that. When centroids move, the bound
must be loosened, but seldom by the full length of the move:

The vectors of a cluster lie in a sphere around its centroid. Take another
centroid that moves from p to q, and m half way between them. A vector x is
|x-p| - |x-q| nearer to q than to p, which is at most |p-q| * cos(angle at m
between x and q). Seen from m, the sphere fills a cone around its centre; the
plane through the centre, p and q holds the direction in that cone that is
closest to q. Its cosine times |p-q| is what the bound loses, and nothing if the
cone lies on the far side.

A vector nearer to its own centroid than its bound keeps it; any other vector is
compared with all centroids. Each pass reads what the one before it wrote, with
sums of the vectors per centroid, so a lost executor costs no more than its tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dronewatch.sources.workdir import new_run_folder, remove_run_folder

#: Squared distances of whole-number components up to this size are exact in double precision.
EXACT = 1 << 22
#: Added to distances before they are compared, for the rounding of square roots.
ROUNDING = 1e-6


@dataclass(frozen=True)
class Centroids:
    """Whole-number centroids, and for each cluster and other centroid how much a lower bound loses."""

    points: np.ndarray
    loss: np.ndarray | None = None


def whole_numbers(vectors: DataFrame, size: int, scale: int, key: str, vector: str) -> DataFrame:
    """(key, v): vectors of exactly `size` finite components as floor(scale * x); all others are left out."""
    def held(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    v = F.col(f"`{vector}`")
    kept = vectors.select(F.col(f"`{key}`").alias("key"), v.alias("v")).where((F.size("v") == size) & F.forall("v", held))
    return kept.select("key", F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v"))


def first_centroids(numbers: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose hashed keys are smallest, in the order of the hashes; fewer if there are fewer vectors."""
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    rows = numbers.select(named.alias("h"), "v").orderBy(F.col("h").asc_nulls_last(), "v").limit(k).collect()
    return np.array([r.v for r in rows], np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """All squared distances between two sets of whole-number points, exact."""
    a, b = vectors.astype(np.float64), centroids.astype(np.float64)
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)[None, :]


def bound_losses(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much the distance of its vectors to any other centroid can have shrunk.

    `radius` is the greatest distance of a cluster's vectors to its old centroid, negative for an empty cluster.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    move = new - old
    length = np.sqrt((move * move).sum(1))
    view = old[:, None, :] - (old + new)[None, :, :] / 2  # from half way of each move to each sphere's centre
    far = np.sqrt((view * view).sum(2))
    outside = far > radius[:, None] + ROUNDING
    with np.errstate(divide="ignore", invalid="ignore"):
        towards = np.arccos(np.clip((view * move[None]).sum(2) / (far * length[None]), -1, 1))
        cone = np.arcsin(np.clip(radius[:, None] / far, 0, 1))
        loss = length[None] * np.clip(np.cos(np.maximum(towards - cone, 0)), 0, 1)
    loss = np.where(outside, loss, length[None])
    loss = np.where(length[None] == 0, 0, loss)
    np.fill_diagonal(loss, 0)
    return loss.max(axis=1) + ROUNDING


def assign(v: np.ndarray, cluster: np.ndarray, bound: np.ndarray,
           to: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid (the smaller number of equal ones), squared distance, new lower bound and vectors compared in full."""
    distance = np.zeros(len(v), np.int64)
    if to.loss is None:
        full = np.arange(len(v))
    else:
        away = v - to.points[cluster]
        distance = (away * away).sum(1)
        bound = bound - to.loss[cluster]
        full = np.flatnonzero(np.sqrt(distance) + ROUNDING >= bound)
    if len(full):
        d = squared_distances(v[full], to.points)
        near = d.argmin(1)
        cluster, bound = cluster.copy(), bound.copy()
        cluster[full], distance[full] = near, d[np.arange(len(full)), near]
        d[np.arange(len(full)), near] = np.inf
        bound[full] = np.sqrt(d.min(1)) - ROUNDING
    return cluster, distance, bound, len(full)


_STATE = "key {key}, v array<int>, cluster int, distance long, bound double, n long, total array<long>, inertia long, compared long"


def one_pass(state: DataFrame, to: Centroids) -> DataFrame:
    """Every vector assigned to its nearest centroid, and per task one row of sums for each cluster (where n is set)."""
    size = to.points.shape[1]
    schema = _STATE.format(key=state.schema["key"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(to.points)
        n, total = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        most, inertia, compared = np.full(k, -1, np.int64), np.zeros(k, np.int64), np.zeros(k, np.int64)
        names, kind = None, None
        for batch in batches:
            names, kind = names or [*batch.schema.names[:2], "cluster", "distance", "bound", "n", "total", "inertia",
                                    "compared"], batch["key"].type
            v = batch["v"].flatten().to_numpy().reshape(-1, size).astype(np.int64)
            if np.abs(v).max(initial=0) >= EXACT:
                raise ValueError(f"components of {EXACT} or more have no exact distances; choose a smaller scale")
            cluster, distance, bound, full = assign(v, batch["cluster"].to_numpy(), batch["bound"].to_numpy(), to)
            compared[0] += full
            n += np.bincount(cluster, minlength=k)
            np.add.at(inertia, cluster, distance)
            np.maximum.at(most, cluster, distance)
            order = np.argsort(cluster, kind="stable")
            held, starts = np.unique(cluster[order], return_index=True)
            if len(held):
                total[held] += np.add.reduceat(v[order], starts)
            none = pa.nulls(len(v), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["v"], pa.array(cluster.astype(np.int32)), pa.array(distance), pa.array(bound), none,
                 pa.nulls(len(v), pa.list_(pa.int64())), none, none], names=names)
        if n.any():
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(k, kind), pa.nulls(k, pa.list_(pa.int32())), pa.array(np.arange(k, dtype=np.int32)), pa.array(most),
                 pa.nulls(k, pa.float64()), pa.array(n), pa.array(total.tolist(), pa.list_(pa.int64())), pa.array(inertia),
                 pa.array(compared)], names=names)

    return state.select("key", "v", "cluster", "bound").mapInArrow(run, schema)


@dataclass
class Sums:
    """What one pass found per cluster: vectors, their sum, greatest squared distance and sum of squared distances."""

    n: list[int]
    total: list[list[int]]
    most: np.ndarray
    inertia: list[int]
    compared: int

    @classmethod
    def read(cls, written: DataFrame, k: int, size: int) -> Sums:
        """Added up by Spark; k rows of `size` numbers reach the driver."""
        rows = written.where("n IS NOT NULL")
        parts = {r.cluster: r for r in rows.groupBy("cluster").agg(
            F.sum("n").alias("n"), F.max("distance").alias("most"), F.sum("inertia").alias("inertia"),
            F.sum("compared").alias("compared")).collect()}
        total = [[0] * size for _ in range(k)]
        summed = rows.select("cluster", F.posexplode("total").alias("at", "x")).groupBy("cluster", "at").agg(F.sum("x").alias("x"))
        for r in summed.collect():
            total[r.cluster][r["at"]] = r.x
        each = [parts[i] for i in range(k)]
        return cls([r.n for r in each], total, np.array([r.most for r in each]), [r.inertia for r in each],
                   sum(r.compared for r in each))

    def moved(self, centroids: np.ndarray) -> Centroids:
        """Each centroid moved to the exact floor of its vectors' mean; one without vectors stays."""
        new = np.array([[x // n for x in t] if n else old for n, t, old in zip(self.n, self.total, centroids.tolist())],
                       np.int64)
        radius = np.where(self.most < 0, 0, np.sqrt(np.maximum(self.most, 0)) + ROUNDING)
        return Centroids(new, bound_losses(centroids, new, radius))


def cluster(vectors: DataFrame, k: int, rounds: int, size: int, scale: int = 256, seed: int = 0, key: str = "vec_id",
            vector: str = "embedding", watch: list[int] | None = None) -> DataFrame:
    """Per vector: key, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.

    Vectors of another length and those with null or non-finite components are left out; vectors with equal or null
    keys are kept. Each round assigns all vectors and moves the centroids; a last assignment follows. `watch` gets
    the number of vectors compared with all centroids in each pass.
    """
    spark = vectors.sparkSession
    numbers = whole_numbers(vectors, size, scale, key, vector)
    points = first_centroids(numbers, k, seed)
    names = ("cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    if not len(points):
        return numbers.select(F.col("key").alias(key), F.lit(0).alias(names[0]),
                              *(F.lit(0).cast("long").alias(c) for c in names[1:4]), F.lit("").alias(names[4]))
    to = Centroids(points)
    state = numbers.withColumns({"cluster": F.lit(0), "bound": F.lit(0.0)})
    last = None
    for step in range(rounds + 1):
        path = new_run_folder(spark, "centroids")
        one_pass(state, to).write.parquet(path)
        if last:
            remove_run_folder(spark, last)
        written, last = spark.read.parquet(path), path
        sums = Sums.read(written, len(points), size)
        if watch is not None:
            watch.append(sums.compared)
        if step < rounds:
            to = sums.moved(to.points)
            state = written.where("n IS NULL")
    digests = [sha256(",".join(map(str, p)).encode()).hexdigest() for p in to.points.tolist()]
    per_cluster = F.array(*[F.struct(F.lit(i).cast("long").alias("i"), F.lit(d).alias("d"))
                            for i, d in zip(sums.inertia, digests)])
    own = F.element_at(per_cluster, F.col("cluster") + 1)
    return written.where("n IS NULL").select(
        F.col("key").alias(key), "cluster", "distance", own["i"].alias("cluster_inertia"),
        F.lit(sum(sums.inertia)).cast("long").alias("inertia"), own["d"].alias("centroid_sha256"))
