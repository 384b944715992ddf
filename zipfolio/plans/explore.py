"""Dashboard data jobs: the report restricted to a region, metric choice, column profiles and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio import schemas
from zipfolio.operators import explore as ex
from zipfolio.plans.monthly import monthly_report
from zipfolio.sources.store import checkpoint_root
from zipfolio.sources.tables import read_region_zips, read_zip_geography
from zipfolio.plans import sql_parts as q


def restrict_to_region(report: DataFrame, region: DataFrame) -> DataFrame:
    """Report rows whose zip5 equals a region code exactly; a code listed twice keeps its row once."""
    codes = region.where(F.col("zip5").isNotNull()).select("zip5").distinct()
    return report.join(codes, "zip5", "left_semi")


def choose_metric(report: DataFrame, metric: str = "homebuyers_total") -> DataFrame:
    """zip5, state and the chosen numeric report column as ``value`` (double).  Unknown or non-metric
    names raise ``ValueError``."""
    if metric not in schemas.REPORT_METRICS:
        raise ValueError(f"{metric!r} is not a report metric; choose one of {schemas.REPORT_METRICS}")
    return report.select("zip5", "state", F.col(metric).cast("double").alias("value"))


def semi_join_region(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """The month's report restricted to the region's ZIP codes."""
    return restrict_to_region(monthly_report(spark, tables_dir, year, month), read_region_zips(spark, tables_dir))


def select_metric(spark: SparkSession, tables_dir: str, metric: str = "homebuyers_total", year: int = 2019,
                  month: int = 4) -> DataFrame:
    """The month's report reduced to one metric per (zip5, state)."""
    return choose_metric(monthly_report(spark, tables_dir, year, month), metric)


def filter_categorical(spark: SparkSession, tables_dir: str, column: str = "state", top: int = 2,
                       year: int = 2019, month: int = 4) -> DataFrame:
    """Report rows whose ``column`` is null or one of the ``top`` values with the most rows (ties by value)."""
    report = monthly_report(spark, tables_dir, year, month)
    counts = (report.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc(), F.col(column).asc()).limit(top).collect())
    chosen = [None] + [r[column] for r in counts]
    return ex.filter_categorical(report, column, chosen)


def filter_numeric_range(spark: SparkSession, tables_dir: str, column: str = "person_count_total",
                         low: float = 10, high: float = 1000, year: int = 2019, month: int = 4) -> DataFrame:
    """Report rows whose ``column`` lies in [low, high]."""
    return ex.filter_numeric_range(monthly_report(spark, tables_dir, year, month), column, low, high)


def filter_text(spark: SparkSession, tables_dir: str, column: str = "major_city", pattern: str = "port|søn") -> DataFrame:
    """Geography rows whose ``column`` matches ``pattern`` anywhere, ignoring case for all letters."""
    return ex.filter_text(read_zip_geography(spark, tables_dir), column, pattern)


def profile_filter_kinds(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """The filter kind the explorer offers for each report column."""
    return ex.filter_kinds(monthly_report(spark, tables_dir, year, month))


def profile_distinct_values(spark: SparkSession, tables_dir: str, column: str = "state", year: int = 2019,
                            month: int = 4) -> DataFrame:
    """The choices of a categorical report column with their row counts."""
    return ex.distinct_values(monthly_report(spark, tables_dir, year, month), column)


def profile_ranges(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """Slider range and step of every numeric report column."""
    return ex.numeric_ranges(monthly_report(spark, tables_dir, year, month))


def explore_report(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4,
                   filters: list[ex.ColumnFilter] | None = None) -> DataFrame:
    """The month's report for the region with explorer filters applied in order.  By default: persons
    between 50 and 100,000, cities matching 'port', and every state present (null included)."""
    report = restrict_to_region(monthly_report(spark, tables_dir, year, month), read_region_zips(spark, tables_dir))
    if filters is None:
        filters = [ex.ColumnFilter("person_count_total", (50, 100000), "numeric"),
                   ex.ColumnFilter("covered_major_cities", "port", "text"),
                   ex.ColumnFilter("state", None, "categorical")]
    # The region's report is small (one row per region ZIP) and is profiled once per filter, so it is
    # materialised once in the shared checkpoint folder instead of being recomputed from the credit rows.
    checkpoint_root(spark)
    return ex.explore(report.checkpoint(eager=True), filters)


# DuckDB SQL over the source tables stating what the jobs above return (used by the tests).
FILTER_TEXT_SQL = "SELECT zip5, state, major_city FROM zip_geography WHERE regexp_matches(major_city, '(?i)port|søn')"

FILTER_NUMERIC_RANGE_SQL = f"SELECT * FROM {q.APRIL_REPORT} WHERE person_count_total BETWEEN 10 AND 1000"

FILTER_CATEGORICAL_SQL = f"""WITH r AS (SELECT * FROM {q.APRIL_REPORT}),
t AS (SELECT state FROM r WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 2)
SELECT * FROM r WHERE state IS NULL OR state IN (SELECT state FROM t)"""

SEMI_JOIN_REGION_SQL = f"SELECT * FROM {q.APRIL_REPORT} WHERE zip5 IN {q.REGION}"

SELECT_METRIC_SQL = f"SELECT zip5, state, CAST(homebuyers_total AS DOUBLE) AS value FROM {q.APRIL_REPORT}"

PROFILE_DISTINCT_VALUES_SQL = f"SELECT state AS value, count(*) AS n_rows FROM {q.APRIL_REPORT} GROUP BY state"

EXPLORE_REPORT_SQL = f"""SELECT * FROM {q.APRIL_REPORT} WHERE zip5 IN {q.REGION}
AND person_count_total BETWEEN 50 AND 100000 AND regexp_matches(covered_major_cities, '(?i)port')"""
