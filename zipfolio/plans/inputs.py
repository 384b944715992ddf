"""Inputs shared by the jobs: credit rows of a period as delivered, current versions, processed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio import schemas
from zipfolio.functions.periods import source_file_name
from zipfolio.operators.enrich import transform_credit
from zipfolio.operators.snapshots import dedup_snapshots, for_period
from zipfolio.sources.tables import read_credit_snapshots, read_demographics, read_zip_geography


def delivered_rows(spark: SparkSession, tables_dir: str, year: int, month: int) -> DataFrame:
    """Every delivered row of one period as is (repeats and restatements kept): the 53 columns."""
    credit = for_period(read_credit_snapshots(spark, tables_dir), year, month)
    return credit.select(*schemas.SNAPSHOT_COLUMNS)


def current_rows(spark: SparkSession, tables_dir: str, year: int | None = None,
                 month: int | None = None) -> DataFrame:
    """Current version of every (period, zip9_code): 53 columns, year, month, received_at.  Restricted to a
    year or a month when given; the period filter is applied before the reduction."""
    credit = read_credit_snapshots(spark, tables_dir)
    if year is not None:
        credit = for_period(credit, year, month)
    return dedup_snapshots(credit)


def processed_as_delivered(spark: SparkSession, tables_dir: str, year: int, month: int) -> DataFrame:
    """One period's delivered rows, transformed (63 columns)."""
    return transform_credit(delivered_rows(spark, tables_dir, year, month),
                            read_demographics(spark, tables_dir), read_zip_geography(spark, tables_dir))


def processed_current(spark: SparkSession, tables_dir: str, year: int | None = None,
                      month: int | None = None) -> DataFrame:
    """Current versions transformed: the 63 processed columns, then year and month.  Rows whose file name holds no
    period belong to no month and are left out."""
    rows = current_rows(spark, tables_dir, year, month).where(F.col("month").isNotNull())
    return transform_credit(rows.select(*schemas.SNAPSHOT_COLUMNS, "year", "month"), read_demographics(spark, tables_dir),
                            read_zip_geography(spark, tables_dir))


def processed_in(spark: SparkSession, tables_dir: str, periods: Sequence[tuple[int, int]]) -> DataFrame:
    """:func:`processed_current` for a few (year, month) periods; the scan reads only their deliveries."""
    names = [source_file_name(y, m) for y, m in periods]
    credit = read_credit_snapshots(spark, tables_dir).where(F.col("source_file").isin(names))
    return transform_credit(dedup_snapshots(credit).select(*schemas.SNAPSHOT_COLUMNS, "year", "month"),
                            read_demographics(spark, tables_dir), read_zip_geography(spark, tables_dir))
