"""Boundary jobs checked by brute force in plain Python over the raw GeoJSON text."""

import json
import math

import numpy as np
import pytest

from zipfolio.operators import geometry as geo
from zipfolio.plans import boundaries as jobs
from zipfolio.plans import monthly


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def features(spark, tables):
    out = {}
    for (text,) in spark.read.parquet(f"{tables}/zip_shapes.parquet").select("feature_json").collect():
        f = json.loads(text)
        g = f["geometry"]
        multi = None if g is None else ([g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"])
        out[f["properties"]["ZCTA5CE20"]] = (f["properties"], None if g is None else g["type"], multi)
    return out


def test_scan(spark, tables, features):
    got = {r["zip5"]: r for r in jobs.scan_boundaries(spark, tables).collect()}
    assert set(got) == set(features)
    for z, (props, gtype, multi) in features.items():
        r = got[z]
        assert (r["aland"], r["awater"], r["geometry_type"]) == (props["ALAND20"], props["AWATER20"], gtype)
        assert r["geometry"] == multi


def test_clean_extent_and_sink(spark, tables, features, tmp_path):
    clean = jobs.clean_boundaries(spark, tables)
    assert clean.columns[0] == "geometry"
    kept = {z for z, (_, _, m) in features.items() if m is not None}
    assert {r["zip5"] for r in clean.collect()} == kept
    pts = [p for _, _, m in features.values() if m is not None for poly in m for ring in poly for p in ring]
    (e,) = jobs.boundary_extent(spark, tables).collect()
    assert e["n_features"] == len(kept)
    assert (e["min_lon"], e["max_lon"]) == (min(p[0] for p in pts), max(p[0] for p in pts))
    assert (e["min_lat"], e["max_lat"]) == (min(p[1] for p in pts), max(p[1] for p in pts))
    assert e["utm_zone"] == math.floor(((e["min_lon"] + e["max_lon"]) / 2 + 180) / 6) + 1
    back = {r["zip5"]: r for r in jobs.sink_boundaries(spark, tables, str(tmp_path / "out")).collect()}
    assert {z: r["geometry"] for z, r in back.items()} == {z: features[z][2] for z in kept}
    lines = [line for f in (tmp_path / "out").glob("*.txt") for line in f.read_text().splitlines()]
    assert len(lines) == len(kept) and all(json.loads(x)["type"] == "Feature" for x in lines)


def _dist_m(p, a, b):
    """Ground distance (metres) of p from segment a-b, in a plane centred on p."""
    lat0 = math.radians(p[1])
    def xy(q):
        return (6371008.8 * math.cos(lat0) * math.radians(q[0] - p[0]), 6371008.8 * math.radians(q[1] - p[1]))
    (ax, ay), (bx, by) = xy(a), xy(b)
    dx, dy = bx - ax, by - ay
    den = dx * dx + dy * dy
    t = 0.0 if den == 0 else max(0.0, min(1.0, (-ax * dx - ay * dy) / den))
    return math.hypot(ax + t * dx, ay + t * dy)


def test_simplify_keeps_every_vertex_close(spark, tables, features, tmp_path):
    got = {r["zip5"]: r for r in jobs.simplify_boundaries(spark, tables, 200.0, str(tmp_path / "s")).collect()}
    kept = {z for z, (_, _, m) in features.items() if m is not None}
    assert set(got) == kept
    for z in kept:
        src, out = features[z][2], got[z]["geometry"]
        assert len(src) == len(out)
        n_in = sum(len(ring) for poly in src for ring in poly)
        n_out = sum(len(ring) for poly in out for ring in poly)
        assert (got[z]["n_points_in"], got[z]["n_points_out"]) == (n_in, n_out) and n_out <= n_in
        for poly_in, poly_out in zip(src, out):
            assert len(poly_in) == len(poly_out)
            for ring_in, ring_out in zip(poly_in, poly_out):
                assert ring_out[0] == ring_out[-1] and len(ring_out) >= min(4, len(ring_in))
                it = iter(map(tuple, ring_in))
                assert all(any(q == p for p in it) for q in map(tuple, ring_out))  # ordered subset
                segs = list(zip(ring_out, ring_out[1:]))
                for p in ring_in:
                    assert min(_dist_m(p, a, b) for a, b in segs) <= 201.0


def test_simplify_ring_small_shapes():
    import numpy as np

    metre = 1 / (math.radians(1) * 6371008.8)  # in degrees, at the equator
    square = np.array([[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]], dtype=float) * metre
    assert list(geo.simplify_ring(square, 100.0)) == [0, 1, 2, 4]
    assert list(geo.simplify_ring(square, 1.0)) == [0, 1, 2, 3, 4]
    bumpy = np.array([[0, 0], [5, 0.1], [10, 0], [10, 10], [5, 10.1], [0, 10], [0, 0]], dtype=float) * metre
    assert len(geo.simplify_ring(bumpy, 1.0)) == 5
    same = np.zeros((6, 2))
    assert len(geo.simplify_ring(same, 1.0)) == 4


def test_simplify_measures_tall_shapes_at_each_latitude():
    # A made-up strip 3 degrees tall in the far north, with a ragged western side.
    side = [[-150 + 0.0088 * (k % 2) * (k / 600), 64.5 + k * 0.005] for k in range(601)]
    ring = [*side, [-149.5, 67.5], [-149.5, 64.5], side[0]]
    (((kept,),), n_in, n_out) = geo.simplify_geometry([[ring]], 200.0)
    assert n_in == len(ring) and 4 <= n_out < n_in
    assert max(min(_dist_m(p, a, b) for a, b in zip(kept, kept[1:])) for p in ring) <= 200.01


def test_map_layer_and_coverage(spark, tables, features):
    report = monthly.monthly_report(spark, tables)
    region = {r[0] for r in spark.read.parquet(f"{tables}/region_zips.parquet").collect()}
    want = {(r["zip5"], r["state"], float(r["homebuyers_total"])) for r in report.collect()
            if r["zip5"] in region and r["zip5"] in features and features[r["zip5"]][2] is not None}
    got = jobs.map_layer(spark, tables).collect()
    assert {(r["zip5"], r["state"], r["value"]) for r in got} == want
    assert all(r["geometry"] == features[r["zip5"]][2] for r in got)
    with pytest.raises(ValueError):
        jobs.map_layer(spark, tables, metric="state")
    geo_zips = {r[0] for r in spark.read.parquet(f"{tables}/zip_geography.parquet").select("zip5").collect()}
    rows = {r["zip5"]: (r["in_geography"], r["has_feature"], r["null_geometry"])
            for r in jobs.shape_coverage_audit(spark, tables).collect()}
    expect = {}
    for z in geo_zips | set(features):
        has = z in features
        null = has and features[z][2] is None
        if not (z in geo_zips and has and not null):
            expect[z] = (z in geo_zips, has, null)
    assert rows == expect


def check_shared_borders(before, after, tolerance):
    """Rings keep vertices in order, close, and have 4 points; junctions stay; a vertex stays in all its rings or in none."""
    assert before.keys() == after.keys()
    joined, kept_in = {}, {}
    for shape in before.values():
        for ring in (r for polygon in shape for r in polygon):
            for a, b in zip(map(tuple, ring), map(tuple, ring[1:])):
                if a != b:
                    joined.setdefault(a, set()).add(b)
                    joined.setdefault(b, set()).add(a)
    for key, shape in before.items():
        assert [len(p) for p in shape] == [len(p) for p in after[key]]
        for ring, kept in zip((r for p in shape for r in p), (r for p in after[key] for r in p)):
            ring, kept = [tuple(p) for p in ring], [tuple(p) for p in kept]
            start = ring.index(kept[0])
            turned = ring[start:-1] + ring[:start + 1]
            rest = iter(turned)
            assert kept[0] == kept[-1] and len(kept) >= 4 and all(p in rest for p in kept)
            stops = [i for i, p in enumerate(turned) if p in set(kept)]
            for i, j in zip(stops, stops[1:]):
                if j - i > 1:
                    line = np.array(turned[i:j + 1])
                    assert geo._segment_distances(line[1:-1], line[0], line[-1]).max() <= tolerance
            for p in set(ring):
                kept_in.setdefault(p, set()).add(p in set(kept))
    assert all(len(found) == 1 for found in kept_in.values())
    assert all(kept_in[p] == {True} for p, others in joined.items() if len(others) > 2)


def test_neighbours_still_meet_after_simplification(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/zip_outlines.parquet").collect()
    features = [json.loads(r.feature_json) for r in lines]
    before = {f["properties"]["ZCTA5CE20"]: f["geometry"]["coordinates"] if f["geometry"]["type"] == "MultiPolygon"
              else [f["geometry"]["coordinates"]] for f in features if f["geometry"]}
    rows = jobs.simplify_shared_borders(spark, f"{data_root}/sf0.001").collect()
    check_shared_borders(before, {r.zip5: r.geometry for r in rows}, 200)
    assert sum(r.n_points_out for r in rows) < sum(r.n_points_in for r in rows) / 4


def test_small_and_enclosed_areas_keep_three_corners_alike(spark):
    """Made-up areas of a few metres: two that share a border, and one that fills a hole of the second."""
    def at(*points):
        return [[x * 1e-5, y * 1e-5] for x, y in points]

    left = at((0, 0), (5, 0), (6, 4), (5, 9), (0, 9), (0, 0))
    right = at((5, 9), (6, 4), (5, 0), (20, 0), (20, 9), (5, 9))
    island = at((10, 2), (12, 2), (13, 5), (12, 6), (10, 6), (10, 2))
    hole = [island[i] for i in (3, 2, 1, 0, 4, 3)]
    shapes = {"1": [[left]], "2": [[right, hole]], "3": [[island]], "4": [[at((50, 50), (50, 50), (50, 50), (50, 50))]]}
    df = spark.createDataFrame(list(shapes.items()), "zip5 string, geometry array<array<array<array<double>>>>")
    found = {r.zip5: r for r in geo.simplify_shared(df.unionByName(df)).collect()}
    check_shared_borders({k: shapes[k] for k in "123"}, {k: found[k].geometry for k in "123"}, 200)
    assert [found[k].n_points_out for k in "1234"] == [4, 8, 4, 4] and found["4"].geometry == shapes["4"]
    assert geo.simplify_shared(df.where("false")).count() == 0
