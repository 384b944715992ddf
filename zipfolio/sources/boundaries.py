"""ZIP boundary features in GeoJSON, one Feature per row or per line.

Geometry is kept as plain nested arrays in MultiPolygon form, ``array<array<array<array<double>>>>``:
polygons, rings (outer ring first, then holes), points, ``[lon, lat]``.  A Polygon is wrapped into a
MultiPolygon of one polygon.  The coordinates are first read as raw JSON text, so Polygon and MultiPolygon
features can share one schema, and then parsed with the target type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio import schemas

FEATURE_SCHEMA = ("type string, properties struct<ZCTA5CE20:string,GEOID20:string,ALAND20:bigint,"
                  "AWATER20:bigint>, geometry struct<type:string,coordinates:string>")
PROPERTIES_TEXT_SCHEMA = "properties string"


def parse_features(features: DataFrame, column: str = "feature_json") -> DataFrame:
    """One row per feature: ``zip5`` (properties.ZCTA5CE20), ``aland``, ``awater``, ``geometry_type`` and
    ``geometry`` (MultiPolygon coordinates, null for a null geometry), plus ``properties_json``, the
    feature's properties as written."""
    f = F.from_json(F.col(column), FEATURE_SCHEMA)
    raw_props = F.from_json(F.col(column), PROPERTIES_TEXT_SCHEMA)["properties"]
    gtype = f["geometry"]["type"]
    coords = f["geometry"]["coordinates"]
    multi_text = (F.when(gtype == "Polygon", F.concat(F.lit("["), coords, F.lit("]")))
                  .when(gtype == "MultiPolygon", coords))
    return features.select(
        f["properties"]["ZCTA5CE20"].alias("zip5"),
        f["properties"]["ALAND20"].alias("aland"),
        f["properties"]["AWATER20"].alias("awater"),
        F.when(gtype.isin("Polygon", "MultiPolygon"), gtype).alias("geometry_type"),
        F.from_json(multi_text, schemas.BOUNDARY_GEOMETRY).alias("geometry"),
        raw_props.alias("properties_json"),
    )


def read_geojson_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON written one Feature per line (as :func:`write_geojson_lines` writes it)."""
    return parse_features(spark.read.text(path).withColumnRenamed("value", "feature_json"))


def feature_json(geometry: Column, properties_json: Column) -> Column:
    """A GeoJSON Feature line with the given properties text and a MultiPolygon geometry."""
    geom = F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), geometry.alias("coordinates")))
    return F.concat(F.lit('{"type":"Feature","properties":'), F.coalesce(properties_json, F.lit("{}")),
                    F.lit(',"geometry":'), F.coalesce(geom, F.lit("null")), F.lit("}"))


def properties_from_columns(zip5: str = "zip5", aland: str = "aland", awater: str = "awater") -> Column:
    """Properties text ``{"ZCTA5CE20":…,"ALAND20":…,"AWATER20":…}`` built from table columns."""
    return F.to_json(F.struct(F.col(zip5).alias("ZCTA5CE20"), F.col(aland).alias("ALAND20"),
                              F.col(awater).alias("AWATER20")))


def write_geojson_lines(df: DataFrame, path: str, properties: Column | None = None,
                        mode: str = "errorifexists") -> None:
    """Write one GeoJSON Feature per line.  ``properties`` defaults to ``properties_json`` when the frame
    has it, else to properties built from zip5, aland and awater."""
    if properties is None:
        properties = F.col("properties_json") if "properties_json" in df.columns else properties_from_columns()
    df.select(feature_json(F.col("geometry"), properties).alias("value")).write.mode(mode).text(path)
