"""Builders for small invented input tables (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zipfolio import schemas


def snapshots(spark: SparkSession, rows: list[dict], delivery: bool = False) -> DataFrame:
    """Credit rows from dicts; measures not given are null.  With ``delivery`` each dict may also give
    ``source_file`` (default April 2019) and ``received_at``."""
    schema = schemas.DELIVERY_SCHEMA if delivery else schemas.SNAPSHOT_SCHEMA
    out = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if f.name == "source_file" and v is None:
                v = "zip9_coded_201904_pv.csv"
            if f.name == "received_at" and v is None:
                v = datetime(2019, 5, 5, 4, 0, 0)
            if v is not None and f.dataType.typeName() == "double":
                v = float(v)
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schema)


def demographics(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    fixed = [(z, k, None if a is None else float(a), h, p, b, f) for z, k, a, h, p, b, f in rows]
    return spark.createDataFrame(fixed, schemas.DEMOGRAPHIC_SCHEMA)


def geography(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.GEOGRAPHY_SCHEMA)
