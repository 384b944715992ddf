"""Reports and changes that follow demographics and ZIP assignments through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.operators import history
from zipfolio.operators.report import zip_report
from zipfolio.operators.snapshots import with_period
from zipfolio.plans import sql_parts as q
from zipfolio.plans.inputs import current_rows
from zipfolio.sources.tables import read_credit_snapshots, read_demographic_listings, read_zip_assignments


def report_as_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month's report with the demographics and ZIP assignments in force that month, so that later listings and
    re-assignments leave earlier months alone."""
    credit = current_rows(spark, tables_dir).where("month is not null")
    rows = history.transform_as_of_month(credit, read_demographic_listings(spark, tables_dir), read_zip_assignments(spark, tables_dir))
    return zip_report(rows, ["year", "month"])


def zip_reassignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP codes that passed to another state or city, in the months with credit rows, and the persons and homebuyers that
    moved with them."""
    assignments = read_zip_assignments(spark, tables_dir)
    periods = with_period(read_credit_snapshots(spark, tables_dir)).select("year", "month").distinct()
    keys = ["year", "month", "zip5"]
    changes = history.reassignments(assignments).join(periods, ["year", "month"], "left_semi")
    moved = current_rows(spark, tables_dir).join(changes.select(*keys), keys, "left_semi")
    rows = history.transform_as_of_month(moved, read_demographic_listings(spark, tables_dir), assignments)
    totals = rows.groupBy(*keys).agg(F.sum("person_count").alias("persons"), F.sum("homebuyers").alias("buyers"))
    return changes.join(totals, keys, "left").select(
        *keys, "state_from", "city_from", "state_to", "city_to", F.coalesce("persons", F.lit(0)).alias("person_count_total"),
        F.coalesce("buyers", F.lit(0)).alias("homebuyers_total"))


# Months as numbers, and what was in force at the end of each.
_IN_FORCE = f"""p AS (SELECT i AS idx, last_day(make_date(i // 12, i % 12 + 1, 1)) AS ends FROM
  (SELECT unnest(range(min(year * 12 + month) - 2, max(year * 12 + month))) AS i FROM {q.CREDIT} WHERE month IS NOT NULL)),
d AS (SELECT DISTINCT p.idx, l.* FROM p JOIN demographic_listings l ON l.listed_on = (SELECT max(listed_on)
  FROM demographic_listings m WHERE m.zip9_code = l.zip9_code AND m.listed_on <= p.ends)),
a AS (SELECT p.idx, z.* FROM p JOIN zip_assignments z ON z.valid_from <= p.ends
  QUALIFY row_number() OVER (PARTITION BY p.idx, zip5 ORDER BY valid_from DESC, state DESC NULLS LAST, major_city DESC NULLS LAST) = 1),
c AS (SELECT c.year, c.month, c.zip5, a.state, a.major_city,
  {", ".join(f"{q.number('c.' + x)} AS {x}" for x in ("bankcard_limit", "bankcard_balance", "bankcard_trades"))},
  {", ".join(f"coalesce(d.{x}, 0) AS {x}" for x in q.INT_FILLED)}
  FROM {q.current("month IS NOT NULL")} c JOIN d ON d.zip9_code = c.zip9_code AND d.idx = c.year * 12 + c.month - 1
  LEFT JOIN a ON a.zip5 = c.zip5 AND a.idx = c.year * 12 + c.month - 1)"""

REPORT_AS_OF_MONTH_SQL = f"WITH {_IN_FORCE} SELECT * FROM {q.report('c', 'year, month, zip5, state')}"

ZIP_REASSIGNMENTS_SQL = f"""WITH {_IN_FORCE}, n AS (SELECT year, month, zip5, sum(person_count) AS persons, sum(homebuyers) AS buyers
  FROM c GROUP BY ALL)
SELECT t.idx // 12 AS year, t.idx % 12 + 1 AS month, t.zip5, f.state, f.major_city, t.state, t.major_city,
coalesce(persons, 0), coalesce(buyers, 0) FROM a t JOIN a f ON f.zip5 = t.zip5 AND f.idx = t.idx - 1
LEFT JOIN n ON n.zip5 = t.zip5 AND n.year = t.idx // 12 AND n.month = t.idx % 12 + 1
WHERE (f.state IS DISTINCT FROM t.state OR f.major_city IS DISTINCT FROM t.major_city)
AND t.idx IN (SELECT year * 12 + month - 1 FROM {q.CREDIT} WHERE month IS NOT NULL)"""
