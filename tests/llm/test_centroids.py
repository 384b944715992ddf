"""Centroid clustering against a comparison of every vector with every centroid, in whole Python numbers."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from zipfolio.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, point int"


def every_distance(vectors, centres):
    """Nearest centroid and squared distance of each vector; of equally near ones the first."""
    return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres)) for v in vectors]


def k_means(rows, clusters, rounds):
    kept = {i: [math.floor(64 * x) for x in e] for i, e in rows
            if e is not None and len(e) == 64 and all(x is not None and math.isfinite(x) for x in e)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centres = [kept[i] for i in first]
    for _ in range(rounds):
        nearest = [k for _, k in every_distance(kept.values(), centres)]
        for k in range(len(centres)):
            mine = [v for v, own in zip(kept.values(), nearest, strict=True) if own == k]
            centres[k] = [sum(c) // len(mine) for c in zip(*mine, strict=True)] if mine else centres[k]
    return dict(zip(kept, every_distance(kept.values(), centres), strict=True)), centres


@pytest.mark.parametrize("number", [1, 2, 40])
def test_tree_search_matches_every_comparison(number):
    rng = np.random.default_rng(number)
    centres = rng.integers(-3, 3, (number, 3))  # many ties and equal centroids
    vectors = rng.integers(-4, 4, (3000, 3))
    found, squared = centroids.nearest(vectors, centroids.build_tree(centres))
    assert list(zip(squared.tolist(), found.tolist(), strict=True)) == every_distance(vectors.tolist(), centres.tolist())


def test_tree_search_is_exact_for_large_numbers():
    rng = np.random.default_rng(5)
    centres = rng.integers(-centroids.MOST, centroids.MOST, (20, 64))
    vectors = np.concatenate([centres + rng.integers(-1, 2, centres.shape), (centres[:10] + centres[10:]) // 2])
    vectors = vectors.clip(-centroids.MOST, centroids.MOST)
    found, squared = centroids.nearest(vectors, centroids.build_tree(centres))
    assert list(zip(squared.tolist(), found.tolist(), strict=True)) == every_distance(vectors.tolist(), centres.tolist())


def test_clusters_match_plain_k_means(spark):
    rng = random.Random(7)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, np.array([x + rng.gauss(0, 0.3) for x in rng.choice(centres)], np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(200)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [float("nan")] + [0.5] * 63, [float("-inf")] * 64]
    rows += [(600 + i, e) for i, e in enumerate(odd)]
    vectors = spark.createDataFrame([(i, e, "c", 1) for i, e in rows], SCHEMA).repartition(5)
    assigned, final = centroids.cluster_vectors(vectors, clusters=8)
    want, centres = k_means(rows, 8, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in assigned.collect()} == want
    assert final.tolist() == centres


def test_few_repeated_and_no_vectors(spark):
    one = [(1, [0.25] * 64, "c", 1), (1, [0.25] * 64, "c", 1), (None, [1.0] * 64, "c", 1)]
    vectors = spark.createDataFrame(one, SCHEMA)
    assigned, final = centroids.cluster_vectors(vectors)
    assert sorted((r.vec_id or 0, r.distance) for r in assigned.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert len(final) == 3
    assigned, final = centroids.cluster_vectors(vectors.where(F.lit(False)))
    assert assigned.count() == 0 and len(final) == 0
