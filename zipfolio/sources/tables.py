"""Readers for the source tables kept as Parquet, one file or folder per table under a common folder.

Every reader binds columns by name, in the layout's order and with the layout's types, so that later
operators never depend on how a file happened to order or type its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipfolio import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the layout's columns by name and in order, casting only those whose stored type differs."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = [f.name if have.get(f.name) == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    if all(isinstance(c, str) for c in cols) and list(have) == cols:
        return df
    return df.select(*cols)


def read_credit_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered credit rows: the 53 monthly columns, then ``source_file`` and ``received_at``."""
    return _bind(spark.read.parquet(table_path(tables_dir, "credit_snapshots")), schemas.DELIVERY_SCHEMA)


def read_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demographic listing, one row per zip9 area (in principle), 7 columns."""
    return _bind(spark.read.parquet(table_path(tables_dir, "demographics")), schemas.DEMOGRAPHIC_SCHEMA)


def read_zip_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and major city of every ZIP code."""
    return _bind(spark.read.parquet(table_path(tables_dir, "zip_geography")), schemas.GEOGRAPHY_SCHEMA)


def read_region_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ZIP codes of one metro region (may repeat)."""
    return spark.read.parquet(table_path(tables_dir, "region_zips")).select(F.col("zip5").cast("string"))


def read_zip_shapes(spark: SparkSession, tables_dir: str, name: str = "zip_shapes") -> DataFrame:
    """ZIP boundary features, one GeoJSON Feature text per row in ``feature_json``.  The table ``zip_outlines`` holds areas
    that border on each other."""
    return spark.read.parquet(table_path(tables_dir, name)).select(F.col("feature_json").cast("string"))


def read_demographic_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demographic listings with the day they were listed: the 7 columns of the listing, then ``listed_on``."""
    schema = T.StructType([*schemas.DEMOGRAPHIC_SCHEMA.fields, T.StructField("listed_on", T.DateType())])
    return _bind(spark.read.parquet(table_path(tables_dir, "demographic_listings")), schema)


def read_zip_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and major city of every ZIP code from ``valid_from`` until the code's next row."""
    schema = T.StructType([*schemas.GEOGRAPHY_SCHEMA.fields, T.StructField("valid_from", T.DateType())])
    return _bind(spark.read.parquet(table_path(tables_dir, "zip_assignments")), schema)
