"""Audits and summaries over every period processed as the monthly load does (current versions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipfolio.operators import audits
from zipfolio.operators import explore as ex
from zipfolio.operators.enrich import transform_credit
from zipfolio.operators.report import weighted_totals
from zipfolio.plans.inputs import delivered_rows, processed_current
from zipfolio.plans.monthly import multi_month_report
from zipfolio.sources.tables import read_demographics, read_region_zips, read_zip_geography
from zipfolio import schemas
from zipfolio.plans import sql_parts as q


def unknown_zip_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (period, zip5): processed rows whose ZIP code the geography does not know."""
    return audits.unknown_zips(processed_current(spark, tables_dir), read_zip_geography(spark, tables_dir))


def loan_consistency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (period, state): inconsistent-slot rows, their share, mean loans in use."""
    return audits.loan_consistency(processed_current(spark, tables_dir))


def loan_slot_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: rows by number of mortgage and home-equity slots in use."""
    return audits.loan_slot_histogram(processed_current(spark, tables_dir))


def homebuyer_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (period, state): home-buying rate and first-time share."""
    return audits.homebuyer_rates(processed_current(spark, tables_dir))


def zero_weight_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report groups with zero population weight."""
    return audits.zero_weight_groups(multi_month_report(spark, tables_dir))


def top_zips_by_metric(spark: SparkSession, tables_dir: str, metric: str = "homebuyers_total", k: int = 10) -> DataFrame:
    """Per period, the ``k`` ZIP codes with the largest metric."""
    return audits.top_by_metric(multi_month_report(spark, tables_dir), metric, k)


def month_over_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ZIP's weighted limit and homebuyers against the previous calendar month."""
    return audits.month_over_month(multi_month_report(spark, tables_dir))


def region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: the region's rows, population sums and weighted bankcard limit."""
    region = read_region_zips(spark, tables_dir).where(F.col("zip5").isNotNull()).distinct()
    processed = processed_current(spark, tables_dir).join(region, "zip5", "left_semi")
    return weighted_totals(processed, ["year", "month"])


def approx_distinct_zip9_by_state(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Per (period, state): rows and a theta-sketch estimate of distinct zip9 areas (about 0.8% relative
    error; exact for small groups).  Sketches merge across tasks, so a state holding a
    third of the rows costs one sketch, not a set of its codes."""
    est = ex.approx_distinct(F.col("zip9_code"), T.LongType(), lg_k)
    return (processed_current(spark, tables_dir).groupBy("year", "month", "state")
            .agg(F.count(F.lit(1)).alias("n_rows"), est.alias("approx_distinct_zip9")))


def approx_metric_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per (period, state): estimated median and 90th percentile of the processed bankcard limit.  The
    estimate's rank error is at most about 1/``accuracy`` of the group's rows."""
    q = F.percentile_approx("bankcard_limit", [0.5, 0.9], accuracy)
    g = (processed_current(spark, tables_dir).groupBy("year", "month", "state")
         .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")))
    return g.select("year", "month", "state", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_profile_filter_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter kind of every processed column over all periods, with estimated distinct counts."""
    processed = processed_current(spark, tables_dir).select(*schemas.PROCESSED_COLUMNS)
    return ex.approx_filter_kinds(processed)


def processed_column_profile(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """Per processed column of one period as delivered: rows, nulls, zeros, distinct values, range."""
    processed = transform_credit(delivered_rows(spark, tables_dir, year, month),
                                 read_demographics(spark, tables_dir), read_zip_geography(spark, tables_dir))
    return audits.column_profile(processed)


# DuckDB SQL over the source tables stating what the jobs above return (used by the tests).
REGION_TOTALS_SQL = f"""SELECT year, month, count(*) AS n_rows, CAST(sum(person_count) AS BIGINT) AS person_count_total,
CAST(sum(homebuyers) AS BIGINT) AS homebuyers_total, CAST(sum(first_homebuyers) AS BIGINT) AS first_homebuyers_total,
{q.wavg('bankcard_limit')} AS bankcard_limit_avg FROM {q.ALL_CURRENT} WHERE zip5 IN {q.REGION} GROUP BY year, month"""

UNKNOWN_ZIP_AUDIT_SQL = f"""SELECT year, month, zip5, count(*) AS n_rows FROM {q.ALL_CURRENT}
WHERE zip5 IS NULL OR zip5 NOT IN (SELECT zip5 FROM zip_geography) GROUP BY year, month, zip5"""

LOAN_CONSISTENCY_SUMMARY_SQL = f"""SELECT year, month, state, count(*) AS n_rows,
count(*) FILTER (WHERE NOT mtg_heq_valid_flag) AS n_invalid,
count(*) FILTER (WHERE NOT mtg_heq_valid_flag) / count(*) AS invalid_share,
avg(count_mtg_event) AS avg_mtg_events, avg(count_heq_event) AS avg_heq_events
FROM {q.ALL_CURRENT} GROUP BY year, month, state"""

LOAN_SLOT_HISTOGRAM_SQL = f"""SELECT year, month, count_mtg_event, count_heq_event, count(*) AS n_rows,
count(*) FILTER (WHERE NOT mtg_heq_valid_flag) AS n_invalid FROM {q.ALL_CURRENT} GROUP BY ALL"""

HOMEBUYER_RATE_BY_STATE_SQL = f"""SELECT year, month, state, CAST(sum(person_count) AS BIGINT) AS person_count_total,
CAST(sum(homebuyers) AS BIGINT) AS homebuyers_total, CAST(sum(first_homebuyers) AS BIGINT) AS first_homebuyers_total,
sum(homebuyers) / NULLIF(sum(person_count), 0) AS homebuyer_rate,
sum(first_homebuyers) / NULLIF(sum(homebuyers), 0) AS first_time_share FROM {q.ALL_CURRENT} GROUP BY year, month, state"""

ZERO_WEIGHT_ZIPS_SQL = f"SELECT year, month, zip5, state, zip9_code_count FROM {q.MULTI_REPORT} WHERE person_count_total = 0"

TOP_ZIPS_BY_METRIC_SQL = f"""SELECT year, month, rank, zip5, state, homebuyers_total FROM (
SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY homebuyers_total DESC NULLS LAST,
zip5 ASC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank FROM {q.MULTI_REPORT}) WHERE rank <= 10"""

MONTH_OVER_MONTH_REPORT_SQL = f"""WITH r AS (SELECT * FROM {q.MULTI_REPORT})
SELECT c.year, c.month, c.zip5, c.state, p.bankcard_limit_avg AS limit_avg_prev, c.bankcard_limit_avg AS limit_avg,
c.bankcard_limit_avg - p.bankcard_limit_avg AS limit_avg_change, p.homebuyers_total AS homebuyers_prev,
c.homebuyers_total AS homebuyers, c.homebuyers_total - p.homebuyers_total AS homebuyers_change
FROM r c JOIN r p ON c.year * 12 + c.month - 1 = p.year * 12 + p.month AND c.zip5 IS NOT DISTINCT FROM p.zip5
AND c.state IS NOT DISTINCT FROM p.state"""
