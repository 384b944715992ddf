"""Monthly transformation and report jobs over the source tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.operators import report as rep
from zipfolio.operators.enrich import pack_measures, transform_credit
from zipfolio.operators.snapshots import first_and_current_versions, with_period
from zipfolio.plans.inputs import processed_as_delivered, processed_current
from zipfolio.sources.tables import read_credit_snapshots, read_demographics, read_zip_geography
from zipfolio.plans import sql_parts as q


def transform_month(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """One period's delivered rows (repeats kept) in the processed layout, measures packed into one array."""
    return pack_measures(processed_as_delivered(spark, tables_dir, year, month))


def monthly_report(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """Per (zip5, state): weighted bankcard averages, row count, cities and population totals of one
    period's transformed rows."""
    return rep.zip_report(processed_as_delivered(spark, tables_dir, year, month))


def multi_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report of every period in one plan, over current versions of the rows; equal to the
    report of each month built on its own.  One scan, one demographic join, one aggregate."""
    return rep.zip_report(processed_current(spark, tables_dir), ["year", "month"])


def state_report(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """Per state: the report measures and the number of distinct ZIP codes, over current versions."""
    processed = processed_current(spark, tables_dir, year, month)
    return rep.state_report(processed)


def sort_report(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """The month's report ordered by zip5, then state (nulls first)."""
    return rep.sort_report(monthly_report(spark, tables_dir, year, month))


def preview_report(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """The first five report rows by zip5."""
    return rep.preview_report(monthly_report(spark, tables_dir, year, month), 5)


def unpivot_report(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """The first report row as (variable, value) pairs."""
    return rep.unpivot_first_row(monthly_report(spark, tables_dir, year, month))




def reconcile_tables(spark: SparkSession, tables_dir: str, year: int = 2019, left_month: int = 4,
                     right_month: int = 5) -> DataFrame:
    """Rows that differ, by multiplicity, between the reports of two months."""
    from zipfolio.operators.reconcile import reconcile

    return reconcile(monthly_report(spark, tables_dir, year, left_month),
                     monthly_report(spark, tables_dir, year, right_month))



def restated_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and (zip5, state): the report figures built from each area's first delivery against
    those of the current versions, for the groups where restatements moved a figure.  Columns: year,
    month, zip5, state, then the first and current weighted bankcard limit and its change, and the first
    and current person total, homebuyer total and area count.  A group without rows on one side has nulls
    there.  Whether a group moved is decided on exact figures (counts, integer totals, and the
    limit-times-persons sum in decimal), so floating-point summation order never marks a group as moved.
    Both versions go through the transformation together and are summed apart by their marks."""
    credit = with_period(read_credit_snapshots(spark, tables_dir)).where(F.col("month").isNotNull())
    versions = first_and_current_versions(credit).drop("received_at")
    rows = transform_credit(versions, read_demographics(spark, tables_dir), read_zip_geography(spark, tables_dir))

    def figures(mark: str, tag: str) -> list[Column]:
        def total(value: Column) -> Column:
            return F.sum(F.when(F.col(mark), value))

        limit, persons = F.col("bankcard_limit"), F.col("person_count")
        return [F.round(F.try_divide(total(limit * persons), total(persons)), 3).alias(f"bankcard_limit_avg_{tag}"),
                total(limit.cast("decimal(38,6)") * persons).alias(f"limit_weighted_{tag}"),
                total(persons).cast("bigint").alias(f"person_count_total_{tag}"),
                total(F.col("homebuyers")).cast("bigint").alias(f"homebuyers_total_{tag}"),
                total(F.lit(1)).cast("bigint").alias(f"zip9_code_count_{tag}")]

    keys = ["year", "month", "zip5", "state"]
    sums = rows.groupBy(*keys).agg(*figures("is_first", "first"), *figures("is_current", "current"))
    exact = ("limit_weighted", "person_count_total", "homebuyers_total", "zip9_code_count")
    moved = reduce(or_, [~F.col(f"{c}_first").eqNullSafe(F.col(f"{c}_current")) for c in exact])
    return sums.where(moved).select(
        *keys, "bankcard_limit_avg_first", "bankcard_limit_avg_current",
        (F.col("bankcard_limit_avg_current") - F.col("bankcard_limit_avg_first")).alias("bankcard_limit_avg_change"),
        "person_count_total_first", "person_count_total_current",
        "homebuyers_total_first", "homebuyers_total_current",
        "zip9_code_count_first", "zip9_code_count_current")


# DuckDB SQL over the source tables stating what the jobs above return (used by the tests).
TRANSFORM_MONTH_SQL = q.packed(q.APRIL)

MONTHLY_REPORT_SQL = f"SELECT * FROM {q.APRIL_REPORT}"

SORT_REPORT_SQL = f"SELECT * FROM {q.APRIL_REPORT} ORDER BY zip5 NULLS FIRST, state NULLS FIRST"

PREVIEW_REPORT_SQL = f"SELECT * FROM {q.APRIL_REPORT} ORDER BY zip5 NULLS FIRST, state NULLS FIRST LIMIT 5"

MULTI_MONTH_REPORT_SQL = f"SELECT * FROM {q.MULTI_REPORT}"

STATE_REPORT_SQL = (f"SELECT state, {q.report_measures('CAST(count(DISTINCT zip5) AS BIGINT) AS zip5_count')} "
    f"FROM {q.APRIL_CURRENT} GROUP BY state")

RECONCILE_TABLES_SQL = f"""WITH a AS (SELECT {q.REPORT_COLS}, count(*) AS n FROM {q.APRIL_REPORT} GROUP BY ALL),
b AS (SELECT {q.REPORT_COLS}, count(*) AS n FROM {q.report(q.processed(q.delivered(2019, 5)))} GROUP BY ALL),
u AS (SELECT *, n AS d FROM a UNION ALL SELECT *, -n AS d FROM b),
s AS (SELECT {q.REPORT_COLS}, sum(d) AS d FROM u GROUP BY ALL HAVING sum(d) <> 0)
SELECT CASE WHEN d > 0 THEN 'left_only' ELSE 'right_only' END AS side, CAST(abs(d) AS BIGINT) AS n, {q.REPORT_COLS} FROM s"""

RESTATED_REPORT_CHANGES_SQL = f"""WITH f AS (SELECT year, month, zip5, state, {q.wavg('bankcard_limit')} AS bankcard_limit_avg,
  sum(CAST(bankcard_limit AS DECIMAL(38,6)) * person_count) AS lw, CAST(sum(person_count) AS BIGINT) AS person_count_total,
  CAST(sum(homebuyers) AS BIGINT) AS homebuyers_total, count(*) AS zip9_code_count
  FROM {q.processed(q.current("month IS NOT NULL", "min"), "year, month")} GROUP BY year, month, zip5, state),
c AS (SELECT year, month, zip5, state, {q.wavg('bankcard_limit')} AS bankcard_limit_avg,
  sum(CAST(bankcard_limit AS DECIMAL(38,6)) * person_count) AS lw, CAST(sum(person_count) AS BIGINT) AS person_count_total,
  CAST(sum(homebuyers) AS BIGINT) AS homebuyers_total, count(*) AS zip9_code_count
  FROM {q.ALL_CURRENT} GROUP BY year, month, zip5, state)
SELECT coalesce(f.year, c.year) AS year, coalesce(f.month, c.month) AS month,
CASE WHEN f.zip9_code_count IS NOT NULL THEN f.zip5 ELSE c.zip5 END AS zip5,
CASE WHEN f.zip9_code_count IS NOT NULL THEN f.state ELSE c.state END AS state,
f.bankcard_limit_avg AS bankcard_limit_avg_first, c.bankcard_limit_avg AS bankcard_limit_avg_current,
c.bankcard_limit_avg - f.bankcard_limit_avg AS bankcard_limit_avg_change,
f.person_count_total AS person_count_total_first, c.person_count_total AS person_count_total_current,
f.homebuyers_total AS homebuyers_total_first, c.homebuyers_total AS homebuyers_total_current,
f.zip9_code_count AS zip9_code_count_first, c.zip9_code_count AS zip9_code_count_current
FROM f FULL OUTER JOIN c ON f.year = c.year AND f.month = c.month AND f.zip5 IS NOT DISTINCT FROM c.zip5
AND f.state IS NOT DISTINCT FROM c.state
WHERE f.lw IS DISTINCT FROM c.lw OR f.person_count_total IS DISTINCT FROM c.person_count_total
OR f.homebuyers_total IS DISTINCT FROM c.homebuyers_total OR f.zip9_code_count IS DISTINCT FROM c.zip9_code_count"""
