"""Tables whose rows hold from some day until the next row of the same key: what was in force in each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipfolio import schemas
from zipfolio.functions.periods import month_index
from zipfolio.operators.enrich import impute_numeric


def months_in_force(df: DataFrame, key: str, day: str) -> DataFrame:
    """The rows of ``df`` that are in force at the end of some month, with the first and last such month in ``from_month`` and
    ``until_month`` (months since year 0).

    These are, for each month, a key's rows of the latest ``day`` up to the month's last day.  Rows without a key are
    left out.  The window runs over a key's different days, not over its rows.
    """
    dated = df.where(F.col(key).isNotNull())
    days = dated.select(key, day).distinct()
    start = month_index(F.year(day), F.month(day))
    after = F.lead(start).over(Window.partitionBy(key).orderBy(day))
    spans = days.select(key, day, start.alias("from_month"), F.coalesce(after - 1, F.lit(10_000 * 12)).alias("until_month"))
    return dated.join(spans.where("from_month <= until_month"), [key, day])


def assignments_in_force(assignments: DataFrame) -> DataFrame:
    """One row per ZIP code and span of months: zip5, state, major_city, from_month, until_month.  Of several assignments from the
    same day, the greatest by state, then city, counts (code point order, null lowest)."""
    best = assignments.groupBy("zip5", "valid_from").agg(F.max(F.struct("state", "major_city")).alias("a"))
    return months_in_force(best.select("zip5", "valid_from", "a.*"), "zip5", "valid_from").drop("valid_from")


def transform_as_of_month(credit: DataFrame, listings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Credit rows (53 columns, ``year``, ``month``) with the demographics and ZIP assignment in force in their month, gaps filled.

    An area not listed by then drops out, and different listings of one day multiply rows.  A ZIP code not assigned by
    then has neither state nor city.
    """
    demo = months_in_force(listings.distinct(), "zip9_code", "listed_on").select(
        "zip9_code", *schemas.DEMOGRAPHIC_VALUES, "from_month", "until_month")
    rows = credit.select(*schemas.SNAPSHOT_COLUMNS, "year", "month", month_index().alias("_at"))
    merged = _join_in_force(rows, demo, "zip9_code", "inner")
    return _join_in_force(impute_numeric(merged), assignments_in_force(assignments), "zip5", "left").drop("_at")


def _join_in_force(rows: DataFrame, versions: DataFrame, key: str, how: str) -> DataFrame:
    r, v = rows.alias("r"), versions.alias("v")
    within = F.col("r._at").between(F.col("v.from_month"), F.col("v.until_month"))
    added = [c for c in versions.columns if c not in (key, "from_month", "until_month")]
    return r.join(v, (F.col(f"r.{key}") == F.col(f"v.{key}")) & within, how).select("r.*", *[f"v.{c}" for c in added])


def reassignments(assignments: DataFrame) -> DataFrame:
    """One row per month in which a ZIP code's state or city differs from the month before: year, month, zip5, state_from, city_from,
    state_to, city_to.  A first assignment is no change."""
    by_zip = Window.partitionBy("zip5").orderBy("from_month")
    steps = assignments_in_force(assignments).select(
        "zip5", "from_month", F.struct("state", "major_city").alias("to"),
        F.lag(F.struct("state", "major_city")).over(by_zip).alias("was"))
    changed = steps.where(F.col("was").isNotNull() & ~F.col("to").eqNullSafe(F.col("was")))
    return changed.select(F.expr("int(from_month div 12)").alias("year"), (F.col("from_month") % 12 + 1).cast("int").alias("month"),
                          "zip5", F.col("was.state").alias("state_from"), F.col("was.major_city").alias("city_from"),
                          F.col("to.state").alias("state_to"), F.col("to.major_city").alias("city_to"))
