"""Boundary jobs: parse, clean, frame, simplify and write ZIP shapes, audit their coverage, and pair a
report metric with its shape for the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.operators import geometry as geo
from zipfolio.plans.explore import choose_metric, restrict_to_region
from zipfolio.plans.monthly import monthly_report
from zipfolio.sources import boundaries as bd
from zipfolio.sources.store import shared_work_dir
from zipfolio.sources.tables import read_region_zips, read_zip_geography, read_zip_shapes


def scan_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feature: ZIP key, land and water area, geometry type and MultiPolygon coordinates."""
    return bd.parse_features(read_zip_shapes(spark, tables_dir)).drop("properties_json")


def clean_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features with geometry, geometry first: geometry, zip5, aland, awater."""
    return geo.clean(scan_boundaries(spark, tables_dir).select("zip5", "aland", "awater", "geometry"))


def boundary_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of all shapes and the UTM zone of its centre."""
    return geo.extent(scan_boundaries(spark, tables_dir))


def sink_boundaries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned shapes as GeoJSON, one Feature per line, and read the lines back."""
    out = out_dir or shared_work_dir(spark, "boundaries")
    bd.write_geojson_lines(clean_boundaries(spark, tables_dir), out)
    return bd.read_geojson_lines(spark, out).select("zip5", "aland", "awater", "geometry")


def simplify_boundaries(spark: SparkSession, tables_dir: str, tolerance_m: float = 200.0,
                        out_dir: str | None = None) -> DataFrame:
    """Simplify every shape at ``tolerance_m`` metres, write the result as GeoJSON lines with each feature's
    own properties, and return zip5, point counts and the simplified geometry as written."""
    parsed = bd.parse_features(read_zip_shapes(spark, tables_dir))
    return _write_simplified(parsed, geo.simplify(parsed, tolerance_m), out_dir or shared_work_dir(spark, "simplified"))


def simplify_shared_borders(spark: SparkSession, tables_dir: str, tolerance_m: float = 200.0,
                            out_dir: str | None = None) -> DataFrame:
    """The same for areas that border on each other: neighbours still meet exactly, without gaps or overlaps."""
    parsed = bd.parse_features(read_zip_shapes(spark, tables_dir, "zip_outlines"))
    return _write_simplified(parsed, geo.simplify_shared(parsed, tolerance_m), out_dir or shared_work_dir(spark, "outlines"))


def _write_simplified(parsed: DataFrame, simplified: DataFrame, out: str) -> DataFrame:
    """Write simplified shapes as GeoJSON lines and read them back with the points before and after."""
    bd.write_geojson_lines(simplified, out)
    n_points = F.size(F.flatten(F.flatten(F.col("geometry")))).cast("int")
    before = parsed.where(F.col("geometry").isNotNull()).select("zip5", n_points.alias("n_points_in"))
    written = bd.read_geojson_lines(parsed.sparkSession, out).select("zip5", n_points.alias("n_points_out"), "geometry")
    return before.join(written, "zip5", "inner").select("zip5", "n_points_in", "n_points_out", "geometry")


def shape_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP codes with geography but no usable shape, and shapes for codes the geography lacks."""
    g = read_zip_geography(spark, tables_dir).select("zip5", F.lit(True).alias("in_geography"))
    s = bd.parse_features(read_zip_shapes(spark, tables_dir)).select(
        "zip5", F.lit(True).alias("has_feature"), F.col("geometry").isNull().alias("null_geometry"))
    j = g.join(s, "zip5", "full_outer")
    out = j.select("zip5", F.coalesce("in_geography", F.lit(False)).alias("in_geography"),
                   F.coalesce("has_feature", F.lit(False)).alias("has_feature"),
                   F.coalesce("null_geometry", F.lit(False)).alias("null_geometry"))
    return out.where(~(F.col("in_geography") & F.col("has_feature") & ~F.col("null_geometry")))


def map_layer(spark: SparkSession, tables_dir: str, metric: str = "homebuyers_total", year: int = 2019,
              month: int = 4) -> DataFrame:
    """The region's chosen report metric for a period paired with each ZIP's shape. """
    region = read_region_zips(spark, tables_dir)
    values = choose_metric(restrict_to_region(monthly_report(spark, tables_dir, year, month), region), metric)
    shapes = (bd.parse_features(read_zip_shapes(spark, tables_dir)).where(F.col("geometry").isNotNull())
              .select("zip5", "geometry"))
    return values.join(shapes, "zip5", "inner").select("zip5", "state", "value", "geometry")
