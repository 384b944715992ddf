"""Population-weighted reports over processed rows.

A report groups processed rows and computes, per group: three bankcard averages weighted by
``person_count`` (rounded half up to 3 decimals, null when the weights sum to zero), the number of rows,
the sorted distinct cities joined with ', ', and four population sums.  Rows flagged as inconsistent still
count.  Rows are first summed per group and city with plain hash aggregates, which combine before the shuffle, so
a ZIP code holding a large share of the rows costs no more than any other.  City names are collected from
that small result only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipfolio.functions.numeric import sorted_distinct_join, weighted_average

WEIGHT = "person_count"
AVERAGED = ("bankcard_limit", "bankcard_balance", "bankcard_trades")
TOTALLED = ("household_count", "person_count", "homebuyers", "first_homebuyers")


def _city_sums(processed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Plain sums for each group and city."""
    return processed.groupBy(*keys, "major_city").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(F.col(c) * F.col(WEIGHT)).alias(c) for c in AVERAGED],
        *[F.sum(c).alias(c) for c in TOTALLED])


def _report_measures(extra: Sequence[Column] = ()) -> list[Column]:
    """The measures of a report, from the sums for each city."""
    avgs = [F.round(F.try_divide(F.sum(c), F.sum(WEIGHT)), 3).alias(f"{c}_avg") for c in AVERAGED]
    totals = [F.sum(c).cast("bigint").alias(f"{c}_total") for c in TOTALLED]
    return [*avgs, *extra, F.sum("n_rows").alias("zip9_code_count"),
            sorted_distinct_join("major_city").alias("covered_major_cities"), *totals]


def zip_report(processed: DataFrame, period_keys: Sequence[str] = ()) -> DataFrame:
    """One row per (zip5, state), or per (period keys..., zip5, state); nulls form their own group.
    Columns: the period keys, then zip5, state and the 9 report measures."""
    keys = [*period_keys, "zip5", "state"]
    return _city_sums(processed, keys).groupBy(*keys).agg(*_report_measures())


def state_report(processed: DataFrame, period_keys: Sequence[str] = ()) -> DataFrame:
    """One row per state (null is a group): the report measures plus ``zip5_count``, the number of
    distinct non-null ZIP codes.  Cities keep their exact spelling, so variants of a name all appear."""
    keys = [*period_keys, "state"]
    cols = _report_measures([F.count_distinct("zip5").alias("zip5_count")])
    return _city_sums(processed, [*keys, "zip5"]).groupBy(*keys).agg(*cols)


def weighted_totals(processed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count, population sums and the weighted bankcard limit per group."""
    return processed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("person_count").cast("bigint").alias("person_count_total"),
        F.sum("homebuyers").cast("bigint").alias("homebuyers_total"),
        F.sum("first_homebuyers").cast("bigint").alias("first_homebuyers_total"),
        weighted_average("bankcard_limit", WEIGHT).alias("bankcard_limit_avg"),
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Order by zip5 then state, code point order, nulls first."""
    return report.orderBy(F.col("zip5").asc_nulls_first(), F.col("state").asc_nulls_first())


def preview_report(report: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by zip5 and state (a top-n, not a full sort)."""
    return sort_report(report).limit(n)


def unpivot_first_row(report: DataFrame) -> DataFrame:
    """Turn the first report row (by zip5, state) into (variable, value) text pairs in column order.
    Doubles print in Java's shortest round-trip form (``3000.0``); null stays null."""
    first = preview_report(report, 1)
    cols = report.columns
    as_text = first.select(*[F.col(c).cast("string").alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("variable"), F.col(c).alias("value"))
                      for i, c in enumerate(cols)])
    return as_text.select(F.inline(pairs)).orderBy("pos").select("variable", "value")
