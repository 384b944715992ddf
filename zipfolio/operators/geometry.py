"""Boundary geometry operators: extent, cleaning and simplification.

Geometry stays in plain nested arrays (see :mod:`zipfolio.sources.boundaries`).  The extent is computed with
Spark's higher-order array functions; simplification runs the Douglas-Peucker algorithm (Douglas and
Peucker, 1973) per ring inside ``mapInPandas`` tasks, so shapes are processed where they lie and never
gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8  # mean Earth radius in metres


def clean(df: DataFrame) -> DataFrame:
    """Drop rows without geometry and put geometry first."""
    rest = [c for c in df.columns if c != "geometry"]
    return df.where(F.col("geometry").isNotNull()).select("geometry", *rest)


def extent(df: DataFrame) -> DataFrame:
    """One row: features with geometry, the bounding box over every vertex, and the UTM zone of the box's
    centre longitude, ``floor((centre_lon + 180) / 6) + 1``."""
    pts = F.flatten(F.flatten(F.col("geometry")))
    per = df.where(F.col("geometry").isNotNull()).select(
        F.array_min(F.transform(pts, lambda p: p[0])).alias("x0"),
        F.array_max(F.transform(pts, lambda p: p[0])).alias("x1"),
        F.array_min(F.transform(pts, lambda p: p[1])).alias("y0"),
        F.array_max(F.transform(pts, lambda p: p[1])).alias("y1"))
    box = per.agg(F.count(F.lit(1)).alias("n_features"), F.min("x0").alias("min_lon"), F.min("y0").alias("min_lat"),
                  F.max("x1").alias("max_lon"), F.max("y1").alias("max_lat"))
    zone = F.floor(((F.col("min_lon") + F.col("max_lon")) / 2 + 180) / 6).cast("int") + 1
    return box.withColumn("utm_zone", zone)


def _segment_distances(pts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Metres from each point to segment a-b (longitude, latitude), in a plane centred on that point, so that shapes
    of any height are measured right."""
    scale = np.radians(1.0) * EARTH_RADIUS_M * np.column_stack([np.cos(np.radians(pts[:, 1])), np.ones(len(pts))])
    to_a, ab = (a - pts) * scale, (b - a) * scale
    length = (ab * ab).sum(1)
    t = np.clip(-(to_a * ab).sum(1) / np.where(length > 0, length, 1.0), 0.0, 1.0)
    return np.hypot(*(to_a + t[:, None] * ab).T)


def _douglas_peucker(xy: np.ndarray, tol: float) -> np.ndarray:
    """Indices kept by Douglas-Peucker on an open polyline (first and last always kept)."""
    n = len(xy)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j - i < 2:
            continue
        d = _segment_distances(xy[i + 1:j], xy[i], xy[j])
        k = int(np.argmax(d))
        if d[k] > tol:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))
    return np.flatnonzero(keep)


def simplify_ring(xy: np.ndarray, tol: float) -> np.ndarray:
    """Indices of the vertices a closed ring (longitude, latitude) keeps: a subset in order, closed, at least 4
    points, and every dropped vertex within ``tol`` metres of the kept outline."""
    n = len(xy)
    if n <= 4:
        return np.arange(n)
    d0 = _segment_distances(xy, xy[0], xy[0])
    far = int(np.argmax(d0[:-1]))
    if far == 0:  # every vertex sits on the first one
        return np.array([0, 1, 2, n - 1])
    left = _douglas_peucker(xy[:far + 1], tol)
    right = _douglas_peucker(xy[far:], tol) + far
    kept = np.union1d(left, right)
    if len(kept) < 4:
        rest = np.setdiff1d(np.arange(n), kept)
        d = np.maximum(_segment_distances(xy[rest], xy[0], xy[far]), 0.0)
        kept = np.union1d(kept, [rest[int(np.argmax(d))]])
    return kept


def simplify_geometry(geometry, tol_m: float) -> tuple[list, int, int]:
    """Simplify every ring of a MultiPolygon (nested sequences).  Returns (geometry, points in, points out);
    polygons and rings keep their number and order."""
    out, n_in, n_out = [], 0, 0
    for poly in geometry:
        new_poly = []
        for ring in poly:
            lonlat = np.asarray([np.asarray(p, dtype=float) for p in ring], dtype=float).reshape(-1, 2)
            idx = simplify_ring(lonlat, tol_m)
            n_in += len(lonlat)
            n_out += len(idx)
            new_poly.append(lonlat[idx].tolist())
        out.append(new_poly)
    return out, n_in, n_out


SIMPLIFIED_SCHEMA = ("zip5 string, n_points_in int, n_points_out int, "
                     "geometry array<array<array<array<double>>>>, properties_json string")


def simplify(df: DataFrame, tolerance_m: float = 200.0, partitions: int | None = None) -> DataFrame:
    """Simplify every shape at ``tolerance_m`` metres on the ground.  Input: ``zip5``, ``geometry`` and
    optionally ``properties_json``; rows without geometry are dropped.  Output: zip5, n_points_in,
    n_points_out, geometry, properties_json.  Shapes are spread round-robin over ``partitions`` tasks
    (default: the session's parallelism) so a few very large shapes do not share one task."""
    src = df.where(F.col("geometry").isNotNull())
    if "properties_json" not in src.columns:
        src = src.withColumn("properties_json", F.lit(None).cast("string"))
    src = src.select("zip5", "geometry", "properties_json")
    n = partitions or src.sparkSession.sparkContext.defaultParallelism
    src = src.repartition(n)
    tol = float(tolerance_m)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            geoms, n_in, n_out = [], [], []
            for g in pdf["geometry"]:
                s, a, b = simplify_geometry(g, tol)
                geoms.append(s)
                n_in.append(a)
                n_out.append(b)
            yield pd.DataFrame({"zip5": pdf["zip5"], "n_points_in": np.asarray(n_in, dtype="int32"),
                                "n_points_out": np.asarray(n_out, dtype="int32"), "geometry": geoms,
                                "properties_json": pdf["properties_json"]})

    return src.mapInPandas(run, SIMPLIFIED_SCHEMA)


# ------------------------------------------------------------------------------------------ shared borders

def _ring_vertices(ring: Sequence) -> np.ndarray:
    """The vertices of a closed ring without the closing one and without immediate repeats."""
    points = np.array([np.asarray(p, dtype=float) for p in ring], dtype=float).reshape(-1, 2)
    return points[(points != np.roll(points, 1, axis=0)).any(axis=1)]


def _kept_of_borders(ring: np.ndarray, fixed: np.ndarray, tol: float) -> np.ndarray:
    """Marks the vertices that Douglas-Peucker keeps of each line between two fixed ones.

    A line is always simplified from the end that makes its coordinates smaller, and a ring without fixed vertices from
    its smallest vertex, so every ring that has the line keeps the same vertices of it.
    """
    kept = fixed.copy()
    stops = np.flatnonzero(fixed).tolist() or [min(range(len(ring)), key=lambda i: tuple(ring[i]))]
    for start, end in zip(stops, [*stops[1:], stops[0] + len(ring)], strict=True):
        line = np.arange(start, end + 1) % len(ring)
        if ring[line[::-1]].tolist() < ring[line].tolist():
            line = line[::-1]
        kept[line[_douglas_peucker(ring[line], tol)]] = True
    return kept


def _wanted_vertices(ring: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Vertices that a ring needs on top of the kept ones to have three: each time the one farthest from the outline."""
    before = kept.copy()
    while kept.sum() < min(3, len(ring)):
        corners = ring[kept]
        away = np.min([_segment_distances(ring, a, b) for a, b in zip(corners, np.roll(corners, 1, axis=0), strict=True)], axis=0)
        kept[max(np.flatnonzero(~kept), key=lambda i: (round(away[i], 6), *ring[i]))] = True
    return ring[kept & ~before]


def _marked(ring: np.ndarray, points: Sequence | None) -> np.ndarray:
    chosen = {tuple(p) for p in points} if points is not None else set()
    return np.array([tuple(p) in chosen for p in ring.tolist()], dtype=bool)


def _mark_points(shapes: DataFrame, points: DataFrame, name: str) -> DataFrame:
    """``shapes`` with those of their vertices that are among ``points`` (one column, ``point``)."""
    vertices = shapes.select("shape_key", F.explode(F.array_distinct(F.flatten(F.flatten("geometry")))).alias("point"))
    found = vertices.join(points, "point").groupBy("shape_key").agg(F.collect_set("point").alias(name))
    return shapes.join(found, "shape_key", "left")


def junctions(df: DataFrame) -> DataFrame:
    """The vertices (column ``point``) that edges of any ring join to three or more other vertices."""
    rings = df.select(F.explode(F.flatten("geometry")).alias("ring")).where(F.size("ring") > 1)
    edges = rings.select(F.explode(F.arrays_zip(F.expr("slice(ring, 1, size(ring) - 1)").alias("a"),
                                                F.expr("slice(ring, 2, size(ring) - 1)").alias("b"))).alias("e"))
    both = edges.where("e.a <> e.b").select(F.inline(F.array(
        F.struct(F.col("e.a").alias("point"), F.col("e.b").alias("other")),
        F.struct(F.col("e.b").alias("point"), F.col("e.a").alias("other")))))
    return both.distinct().groupBy("point").count().where("count >= 3").select("point")


def simplify_shared(df: DataFrame, tolerance_m: float = 200.0) -> DataFrame:
    """Simplify shapes that border on each other so that neighbours still meet exactly.

    Input and output are those of :func:`simplify`; vertices are the same when their coordinates are equal.  Junctions stay,
    and each border between two of them is simplified alike in all rings that have it.  A ring that would be left with
    fewer than three corners keeps its farthest vertices, which then stay in its neighbours too.  Edges are matched by a
    shuffle on their ends, so shapes meet wherever they are stored.
    """
    if "properties_json" not in df.columns:
        df = df.withColumn("properties_json", F.lit(None).cast("string"))
    shapes = (df.where(F.col("geometry").isNotNull()).select("zip5", "geometry", "properties_json")
              .withColumn("shape_key", F.xxhash64("zip5", "geometry")))
    shapes = _mark_points(shapes, junctions(shapes), "joined")
    tol = float(tolerance_m)

    def wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            points = []
            for geometry, joined in zip(pdf["geometry"], pdf["joined"], strict=True):
                for ring in map(_ring_vertices, (ring for polygon in geometry for ring in polygon)):
                    fixed = _marked(ring, joined)
                    if len(ring) and fixed.sum() < 3:  # other rings keep three corners anyway
                        points += _wanted_vertices(ring, _kept_of_borders(ring, fixed, tol)).tolist()
            yield pd.DataFrame({"point": pd.Series(points, dtype=object)})

    def simplified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for row in pdf.itertuples(index=False):
                n_in, geometry = 0, []
                for polygon in row.geometry:
                    geometry.append([])
                    for whole in polygon:
                        n_in += len(whole)
                        ring = _ring_vertices(whole)
                        if len(ring):
                            ring = ring[_kept_of_borders(ring, _marked(ring, row.joined), tol) | _marked(ring, row.wanted)]
                            geometry[-1].append([*ring.tolist(), ring[0].tolist()])
                        else:  # all vertices are one
                            geometry[-1].append([list(map(float, p)) for p in whole])
                n_out = sum(len(ring) for polygon in geometry for ring in polygon)
                rows.append((row.zip5, n_in, n_out, geometry, row.properties_json))
            yield pd.DataFrame(rows, columns=["zip5", "n_points_in", "n_points_out", "geometry", "properties_json"])

    more = shapes.select("geometry", "joined").mapInPandas(wanted, "point array<double>").distinct()
    return _mark_points(shapes, more, "wanted").drop("shape_key").mapInPandas(simplified, SIMPLIFIED_SCHEMA)
