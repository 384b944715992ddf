"""Clustering of embedding vectors around centroids, in exact integer arithmetic.

Each round builds a vantage-point tree over the centroids and broadcasts it.  Every vector searches the tree
best first: it visits the open node with the smallest possible distance until no open node can be as near as
the best centroid found.  The search radius is inclusive, so of equally near centroids the smallest number
wins.  All vectors of a batch search at the same time, each with its own open nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.llm.texts import materialise, read_table

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
# Largest size of a scaled component; the squared distance of 64 such components still fits a long.
MOST = 2 ** 27
# Entries of the working arrays of one search step.
WORK_CELLS = 1_000_000


@dataclass(frozen=True)
class VantageTree:
    """One node for each centroid: the vantage point, the median distance to the centroids below it, and the nodes
    inside and outside that distance (-1: none).  Node 0 is the root."""

    points: np.ndarray
    number: np.ndarray
    radius: np.ndarray
    inside: np.ndarray
    outside: np.ndarray


def build_tree(centroids: np.ndarray) -> VantageTree:
    """The tree over ``centroids`` (one row each)."""
    order, radius, inside, outside = [], [], [], []
    waiting = [(np.arange(len(centroids)), None, -1)]
    while waiting:
        members, side, above = waiting.pop()
        node, vantage, rest = len(order), members[0], members[1:]
        if side is not None:
            side[above] = node
        order.append(vantage)
        inside.append(-1)
        outside.append(-1)
        away = np.sqrt(((centroids[rest] - centroids[vantage]) ** 2).sum(axis=1).astype(float))
        radius.append(float(np.median(away)) if rest.size else 0.0)
        for below, links in ((rest[away <= radius[node]], inside), (rest[away > radius[node]], outside)):
            if below.size:
                waiting.append((below, links, node))
    order = np.array(order)
    return VantageTree(centroids[order], order, np.array(radius), np.array(inside), np.array(outside))


def nearest(vectors: np.ndarray, tree: VantageTree) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the exact squared distance for every row of ``vectors``."""
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    found = np.full(len(vectors), len(tree.number))
    least = np.full((len(vectors), len(tree.number)), np.inf)  # smallest possible distance of the open nodes
    least[:, 0] = 0.0
    active = np.arange(len(vectors))
    while active.size:
        node = least[active].argmin(axis=1)
        bound = least[active, node]
        going = np.isfinite(bound) & (bound <= np.sqrt(best[active].astype(float)))
        active, node, bound = active[going], node[going], bound[going]
        squared = ((vectors[active] - tree.points[node]) ** 2).sum(axis=1)
        number = tree.number[node]
        better = (squared < best[active]) | ((squared == best[active]) & (number < found[active]))
        best[active[better]], found[active[better]] = squared[better], number[better]
        least[active, node] = np.inf
        away, radius = np.sqrt(squared.astype(float)), tree.radius[node]
        slack = 1e-12 * (away + radius)  # more than the rounding of the square roots
        for below, gap in ((tree.inside[node], away - radius), (tree.outside[node], radius - away)):
            has = below >= 0
            least[active[has], below[has]] = np.maximum(bound, gap - slack)[has]
    return found, best


def scaled(embedding: Column, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component as longs; null for a vector of another length or with a component that is
    null, not finite, or beyond ``MOST`` after scaling."""
    numbers = F.transform(embedding, lambda x: F.floor(F.lit(float(scale)) * F.when(
        F.abs(x.cast("double")) * scale < MOST, x.cast("double"))))  # a comparison with NaN is false here
    whole = (F.size(embedding) == dimensions) & ~F.exists(numbers, lambda x: x.isNull())
    return F.when(whole, numbers)


def _matrices(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and component rows of a few vectors at a time."""
    for batch in batches:
        step = max(1, WORK_CELLS // cells)
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part["vec_id"], part["point"].flatten().to_numpy().reshape(part.num_rows, -1)


def _assign(points: DataFrame, tree: VantageTree) -> DataFrame:
    shared = points.sparkSession.sparkContext.broadcast(tree)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _matrices(batches, max(shared.value.points.shape)):
            found, squared = nearest(rows, shared.value)
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.int32()), pa.array(squared)],
                                             ["vec_id", "cluster", "distance"])

    return points.mapInArrow(search, "vec_id long, cluster int, distance long")


def _cluster_sums(points: DataFrame, tree: VantageTree) -> dict[int, tuple[int, list[int]]]:
    """Vectors and component sums of every non-empty cluster.  Each task adds up its own vectors first."""
    shared = points.sparkSession.sparkContext.broadcast(tree)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(shared.value.number), np.int64)
        sums = np.zeros(shared.value.points.shape, np.int64)
        for _, rows in _matrices(batches, max(shared.value.points.shape)):
            found, _ = nearest(rows, shared.value)
            for cluster in np.unique(found):
                mine = rows[found == cluster]
                count[cluster] += len(mine)
                sums[cluster] += mine.sum(axis=0)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    parts = points.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    added = parts.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n"), F.sum("col"))
    clusters: dict[int, tuple[int, list[int]]] = {}
    for cluster, _, n, total in sorted(added.collect()):  # clusters x dimensions rows
        clusters.setdefault(cluster, (n, []))[1].append(total)
    return clusters


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """k-means over ``vectors`` (vec_id, embedding; other columns are ignored).  Returns the assignment (vec_id, cluster,
    distance: squared and exact) and the final centroids, one row each.

    The first centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256; ties, as for repeated rows, go
    by the components, and a null id comes last.  A round replaces each non-empty centroid by the floor of its vectors'
    mean.  Vectors that :func:`scaled` cannot express are left out; with fewer vectors than ``clusters``, each
    is a first centroid.
    """
    points = (vectors.select(F.col("vec_id").cast("long"), scaled(F.col("embedding"), dimensions, scale).alias("point"))
              .where("point is not null"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(rank.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    centroids = np.array([r.point for r in first], np.int64).reshape(len(first), dimensions)
    if not len(first):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = centroids.copy()
        for cluster, (n, sums) in _cluster_sums(points, build_tree(centroids)).items():
            centroids[cluster] = [total // n for total in sums]
    return materialise(_assign(points, build_tree(centroids))), centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, squared distance and a digest of the final centroid for every embedding vector, with the inertia of its
    cluster and of all clusters (null where a sum exceeds a long)."""
    assigned, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    total = sum(r.inertia for r in sums)
    rows = [(r.cluster, r.inertia, total, hashlib.sha256(",".join(map(str, centroids[r.cluster].tolist())).encode()).hexdigest())
            for r in sums]
    about = spark.createDataFrame(rows, "cluster int, own decimal(38,0), whole decimal(38,0), centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", F.col("own").try_cast("long").alias("cluster_inertia"),
        F.col("whole").try_cast("long").alias("inertia"), "centroid_sha256")
