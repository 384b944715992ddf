"""Jobs over delivered credit rows: scans with validation, current versions, filters, samples, key and
format audits, and the single steps of the monthly transformation applied to one period as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio import schemas
from zipfolio.functions import loans
from zipfolio.operators import audits, enrich, explore, keys
from zipfolio.operators.snapshots import dedup_snapshots as dedup
from zipfolio.operators.drift import month_drift
from zipfolio.operators.snapshots import (for_period, presence_history, repair_rejected, scan_periods as periods_of,
                                          validate_snapshots, with_period)
from zipfolio.plans.inputs import current_rows, delivered_rows
from zipfolio.sources.store import shared_work_dir
from zipfolio.sources.tables import (read_credit_snapshots, read_demographics, read_zip_geography)
from zipfolio.plans import sql_parts as q


def scan_credit_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with its period and ``reject_reason`` (null when valid)."""
    return validate_snapshots(read_credit_snapshots(spark, tables_dir))


def quarantine_snapshots(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store the rejected rows with their period and reason, one folder for each reason, and return what is stored.
    ``folder`` must not exist yet; by default it is a new one in the session's checkpoint folder."""
    folder = folder or shared_work_dir(spark, "quarantine")
    rejected = scan_credit_snapshots(spark, tables_dir).where(F.col("reject_reason").isNotNull())
    rejected.write.partitionBy("reject_reason").parquet(folder)
    return spark.read.schema(rejected.schema).parquet(folder)


def repair_quarantine(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store the rejected rows whole, repair their ZIP codes, and release the rows that are then valid.

    ``folder`` (by default a new one in the session's checkpoint folder) gets two tables: ``quarantine`` holds every rejected row
    with its reasons before and after the repair, and ``released`` the 53 monthly columns of the valid ones, with the repaired
    code, in a folder for each source_file and received_at.  Returns one row per rejected row.
    """
    folder = folder or shared_work_dir(spark, "repair")
    repair_rejected(read_credit_snapshots(spark, tables_dir)).write.parquet(f"{folder}/quarantine")
    stored = spark.read.parquet(f"{folder}/quarantine")
    released = stored.where(F.col("remaining_reason").isNull()).withColumn("zip5", F.col("repaired_zip5"))
    (released.select(*schemas.SNAPSHOT_COLUMNS, "source_file", "received_at")
     .write.partitionBy("source_file", "received_at").parquet(f"{folder}/released"))
    return stored.select("source_file", "received_at", "zip9_code", "zip5", "reject_reason", "repaired_zip5", "remaining_reason")


def measure_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the distribution of every credit measure moved from the month before, over current versions."""
    credit = with_period(read_credit_snapshots(spark, tables_dir)).where(F.col("month").isNotNull())
    return month_drift(dedup(credit), schemas.MEASURES)


def zip9_presence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month of every zip9 area, and the months missing in between."""
    return presence_history(read_credit_snapshots(spark, tables_dir))


def dedup_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every (period, zip9_code): latest delivery, identical rows once."""
    return dedup(read_credit_snapshots(spark, tables_dir))


def scan_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demographic listing with ``key_status`` marking null and repeated zip9 codes."""
    return keys.mark_key_status(read_demographics(spark, tables_dir), "zip9_code")


def scan_zip_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ZIP lookup, after checking that zip5 is never null or repeated (raises otherwise)."""
    return keys.require_unique_key(read_zip_geography(spark, tables_dir), "zip5", "zip_geography")


def scan_periods(spark: SparkSession, tables_dir: str, year: int = 2019, month: int | None = None) -> DataFrame:
    """Per period of ``year`` (or only ``month``) with rows: file name, row count, first and last delivery."""
    if month is not None and not 1 <= int(month) <= 12:
        raise ValueError(f"month must be between 1 and 12, got {month}")
    return periods_of(for_period(read_credit_snapshots(spark, tables_dir), year, month))


def filter_keys(spark: SparkSession, tables_dir: str, n_keys: int = 20) -> DataFrame:
    """Rows of all periods whose zip9_code is one of the ``n_keys`` smallest codes of the table.  The key
    list is a short literal list, so the filter is pushed into the Parquet scan."""
    credit = read_credit_snapshots(spark, tables_dir)
    smallest = (credit.where(F.col("zip9_code").isNotNull()).select("zip9_code").distinct()
                .orderBy("zip9_code").limit(n_keys).collect())
    wanted = [r["zip9_code"] for r in smallest]
    return credit.where(F.col("zip9_code").isin(wanted)).select("zip9_code", "source_file", "received_at",
                                                                  "bankcard_limit")


def filter_date_range(spark: SparkSession, tables_dir: str, start: str = "2019-06-01",
                      end: str = "2019-09-30") -> DataFrame:
    """Rows delivered between midnight of ``start`` and midnight of ``end`` (inclusive)."""
    credit = read_credit_snapshots(spark, tables_dir).select("zip9_code", "source_file", "received_at")
    return explore.filter_date_range(credit, "received_at", start, end)


def sample_snapshots(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20190401) -> DataFrame:
    """Each delivered row kept independently with probability ``fraction``.  A hash of the row's place in its file and
    the seed decides, so the sample does not depend on how Spark splits the files."""
    draw = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(1_000_000_000))
    return read_credit_snapshots(spark, tables_dir).where(draw < F.lit(int(fraction * 1_000_000_000)))


def zip5_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period, how many rows arrived with each form of ZIP code."""
    return audits.zip5_forms(with_period(read_credit_snapshots(spark, tables_dir)).where(F.col("month").isNotNull()))


def duplicate_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """zip9 codes that occur more than once where they should identify a row: in the demographic listing,
    and per period in the credit deliveries."""
    demo = keys.repeated_keys(read_demographics(spark, tables_dir), [], "zip9_code")
    credit = keys.repeated_keys(with_period(read_credit_snapshots(spark, tables_dir)), ["year", "month"], "zip9_code")
    a = demo.select(F.lit("demographics").alias("table_name"), F.lit(None).cast("int").alias("year"),
                    F.lit(None).cast("int").alias("month"), "zip9_code", "n_rows", "n_versions")
    b = credit.select(F.lit("credit_snapshots").alias("table_name"), "year", "month", "zip9_code", "n_rows",
                      "n_versions")
    return a.unionByName(b)


def zip9_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """zip9 areas new, gone and kept between consecutive months."""
    return audits.zip9_churn(with_period(read_credit_snapshots(spark, tables_dir)))


def unmatched_demographics_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: current rows the demographic join drops, and listings no row of the period uses."""
    rows = current_rows(spark, tables_dir).where(F.col("month").isNotNull())
    return audits.unmatched_demographics(rows, read_demographics(spark, tables_dir))


# ------------------------------------------------------------- single steps on one period as delivered

def join_demographics(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """One period's delivered rows with the five demographic values attached (inner join, no filling)."""
    return enrich.join_demographics(delivered_rows(spark, tables_dir, year, month), read_demographics(spark, tables_dir))


def impute_numeric(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """The demographic join's output with gaps in numeric columns filled with zero."""
    return enrich.impute_numeric(join_demographics(spark, tables_dir, year, month))


def count_mortgages(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """Per delivered row: the five mortgage limits and how many are in use."""
    rows = delivered_rows(spark, tables_dir, year, month)
    return rows.select("zip9_code", *schemas.slot_limits("mortgage"), loans.count_mortgages())


def count_home_equity(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """Per delivered row: the five home-equity limits and how many are in use."""
    rows = delivered_rows(spark, tables_dir, year, month)
    return rows.select("zip9_code", *schemas.slot_limits("homeequity"), loans.count_home_equity())


def flag_loan_consistency(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """Per delivered row: whether all ten loan slots are internally consistent."""
    credit = for_period(read_credit_snapshots(spark, tables_dir), year, month)
    return credit.select("zip9_code", "received_at", loans.loans_consistent())


def join_geography(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4) -> DataFrame:
    """Per delivered row: zip5, zip9_code, received_at with state and major city by exact ZIP lookup."""
    credit = for_period(read_credit_snapshots(spark, tables_dir), year, month)
    rows = credit.select("zip5", "zip9_code", "received_at")
    return enrich.join_geography(rows, read_zip_geography(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (year, month, reject_reason): the delivered rows that validation sets aside.  Rows whose file
    name names no period have null year and month."""
    rejected = scan_credit_snapshots(spark, tables_dir).where(F.col("reject_reason").isNotNull())
    return rejected.groupBy("year", "month", "reject_reason").agg(F.count(F.lit(1)).alias("n_rows"))


def restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: deliveries, rows, areas, areas restated by a later delivery, rows delivered after the
    period's first delivery, and the days between its first and last delivery.

    Rows are counted per delivery first; everything but the areas follows from these few counts.  Per-area versions
    come from a grouped distinct over (period, zip9_code, received_at).
    """
    rows = with_period(read_credit_snapshots(spark, tables_dir)).where(F.col("month").isNotNull())
    deliveries = rows.groupBy("year", "month", "received_at").agg(F.count(F.lit(1)).alias("n"))
    dated = F.sum(F.when(F.col("received_at").isNotNull(), F.col("n")))
    periods = deliveries.groupBy("year", "month").agg(
        F.sum("n").alias("n_rows"), F.count("received_at").alias("n_deliveries"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
        F.coalesce(dated - F.min_by("n", "received_at"), F.lit(0)).alias("n_late_rows"))
    versions = (rows.where(F.col("zip9_code").isNotNull()).select("year", "month", "zip9_code", "received_at")
                .distinct().groupBy("year", "month", "zip9_code").agg(F.count(F.lit(1)).alias("n_versions"))
                .groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_areas"),
                                              F.count_if(F.col("n_versions") > 1).alias("n_restated_areas")))
    # Wall-clock difference of the two timestamp_ntz values, independent of the session time zone.
    lag = F.timestamp_diff("MICROSECOND", F.col("first_at"), F.col("last_at")) / 86_400e6
    return (periods.join(versions, ["year", "month"], "left")
            .select("year", "month", "n_deliveries", "n_rows", F.coalesce("n_areas", F.lit(0)).alias("n_areas"),
                    F.coalesce("n_restated_areas", F.lit(0)).alias("n_restated_areas"),
                    "n_late_rows", lag.alias("max_lag_days")))


# DuckDB SQL over the source tables stating what the jobs above return (used by the tests).
DEDUP_SNAPSHOTS_SQL = f"SELECT * FROM {q.current()}"

JOIN_DEMOGRAPHICS_SQL = (f"SELECT {q.SNAP}, age, household_count, person_count, homebuyers, first_homebuyers "
    f"FROM {q.joined(q.delivered(2019, 4))}")

IMPUTE_NUMERIC_SQL = f"SELECT {', '.join(q.schemas.PROCESSED_COLUMNS[:58])} FROM {q.APRIL}"

COUNT_MORTGAGES_SQL = (f"SELECT zip9_code, {', '.join(q.schemas.slot_limits('mortgage'))}, "
    f"CAST({q.count_slots('mortgage')} AS INTEGER) AS count_mtg_event FROM {q.delivered(2019, 4)}")

COUNT_HOME_EQUITY_SQL = (f"SELECT zip9_code, {', '.join(q.schemas.slot_limits('homeequity'))}, "
    f"CAST({q.count_slots('homeequity')} AS INTEGER) AS count_heq_event FROM {q.delivered(2019, 4)}")

FLAG_LOAN_CONSISTENCY_SQL = (f"SELECT zip9_code, received_at, ({q.flag()}) AS mtg_heq_valid_flag "
    f"FROM {q.delivered(2019, 4)}")

JOIN_GEOGRAPHY_SQL = (f"SELECT c.zip5, c.zip9_code, c.received_at, g.state, g.major_city "
    f"FROM {q.delivered(2019, 4)} c LEFT JOIN zip_geography g ON c.zip5 = g.zip5")

FILTER_KEYS_SQL = ("SELECT zip9_code, source_file, received_at, bankcard_limit FROM credit_snapshots WHERE "
    "zip9_code IN (SELECT DISTINCT zip9_code FROM credit_snapshots WHERE zip9_code IS NOT NULL "
    "ORDER BY zip9_code LIMIT 20)")

FILTER_DATE_RANGE_SQL = ("SELECT zip9_code, source_file, received_at FROM credit_snapshots WHERE received_at "
    "BETWEEN TIMESTAMP '2019-06-01 00:00:00' AND TIMESTAMP '2019-09-30 00:00:00'")

SCAN_PERIODS_SQL = f"""SELECT year, month, min(source_file) AS source_file, count(*) AS n_rows,
min(received_at) AS first_received_at, max(received_at) AS last_received_at FROM {q.CREDIT}
WHERE year = 2019 AND month IS NOT NULL GROUP BY year, month"""

SCAN_DEMOGRAPHICS_SQL = """SELECT d.*, CASE WHEN d.zip9_code IS NULL THEN 'null_key'
WHEN k.n > 1 THEN 'repeated_key' ELSE 'ok' END AS key_status FROM demographics d
LEFT JOIN (SELECT zip9_code, count(*) AS n FROM demographics GROUP BY zip9_code) k ON d.zip9_code = k.zip9_code"""

SCAN_ZIP_GEOGRAPHY_SQL = "SELECT zip5, state, major_city FROM zip_geography"

SCAN_CREDIT_SNAPSHOTS_SQL = f"""SELECT {q.SNAP}, year, month, received_at,
CASE WHEN month IS NULL THEN 'bad_period' WHEN zip9_code IS NULL THEN 'null_zip9_code'
WHEN zip5 IS NULL OR NOT regexp_full_match(zip5, '[0-9]{{5}}') THEN 'bad_zip5'
WHEN {' AND '.join(f'{c} IS NULL' for c in q.schemas.MEASURES)} THEN 'no_measures' END AS reject_reason FROM {q.CREDIT}"""

ZIP5_FORMAT_AUDIT_SQL = f"""SELECT year, month, CASE WHEN zip5 IS NULL THEN 'null'
WHEN regexp_full_match(zip5, '[0-9]{{5}}') THEN 'ok' WHEN regexp_full_match(zip5, '[0-9]{{1,4}}') THEN 'short'
WHEN regexp_full_match(zip5, '[ \\t\\n\\x0B\\f\\r]*[0-9]{{5}}[ \\t\\n\\x0B\\f\\r]*') THEN 'padded'
WHEN regexp_full_match(zip5, '[0-9]{{5}}-[0-9]{{4}}') THEN 'zip_plus4' ELSE 'other' END AS form, count(*) AS n_rows
FROM {q.CREDIT} WHERE month IS NOT NULL GROUP BY ALL"""

DUPLICATE_KEY_AUDIT_SQL = f"""SELECT 'demographics' AS table_name, CAST(NULL AS INTEGER) AS year,
CAST(NULL AS INTEGER) AS month, zip9_code, count(*) AS n_rows,
count(DISTINCT (zip5, zip9_code, age, household_count, person_count, homebuyers, first_homebuyers)) AS n_versions
FROM demographics WHERE zip9_code IS NOT NULL GROUP BY zip9_code HAVING count(*) > 1
UNION ALL
SELECT 'credit_snapshots', year, month, zip9_code, count(*), count(DISTINCT ({q.SNAP}, source_file, received_at))
FROM {q.CREDIT} WHERE zip9_code IS NOT NULL GROUP BY year, month, zip9_code HAVING count(*) > 1"""

ZIP9_CHURN_SQL = f"""WITH c AS (SELECT DISTINCT year * 12 + month - 1 AS idx, zip9_code FROM {q.CREDIT}
WHERE zip9_code IS NOT NULL AND month IS NOT NULL), p AS (SELECT DISTINCT idx FROM c)
SELECT CAST(p.idx // 12 AS INTEGER) AS year, CAST(p.idx % 12 + 1 AS INTEGER) AS month,
(SELECT count(*) FROM c a WHERE a.idx = p.idx AND a.zip9_code NOT IN (SELECT zip9_code FROM c b WHERE b.idx = p.idx - 1)) AS n_new,
(SELECT count(*) FROM c a WHERE a.idx = p.idx - 1 AND a.zip9_code NOT IN (SELECT zip9_code FROM c b WHERE b.idx = p.idx)) AS n_gone,
(SELECT count(*) FROM c a WHERE a.idx = p.idx AND a.zip9_code IN (SELECT zip9_code FROM c b WHERE b.idx = p.idx - 1)) AS n_kept
FROM p WHERE p.idx - 1 IN (SELECT idx FROM p)"""

UNMATCHED_DEMOGRAPHICS_AUDIT_SQL = f"""WITH r AS (SELECT * FROM {q.current()} WHERE month IS NOT NULL),
dm AS (SELECT * FROM demographics WHERE zip9_code IS NOT NULL)
SELECT year, month, count(*) AS n_rows,
count(*) FILTER (WHERE zip9_code IS NULL OR zip9_code NOT IN (SELECT zip9_code FROM dm)) AS n_unmatched,
(SELECT count(*) FROM dm WHERE dm.zip9_code NOT IN
   (SELECT zip9_code FROM r r2 WHERE r2.year = r.year AND r2.month = r.month AND r2.zip9_code IS NOT NULL)) AS n_unused_listings
FROM r GROUP BY year, month"""

QUARANTINE_SNAPSHOTS_SQL = f"SELECT * FROM ({SCAN_CREDIT_SNAPSHOTS_SQL}) WHERE reject_reason IS NOT NULL"

QUARANTINE_SUMMARY_SQL = f"""SELECT year, month, reject_reason, count(*) AS n_rows FROM ({SCAN_CREDIT_SNAPSHOTS_SQL})
WHERE reject_reason IS NOT NULL GROUP BY ALL"""

RESTATEMENT_AUDIT_SQL = f"""WITH r AS (SELECT * FROM {q.CREDIT} WHERE month IS NOT NULL),
p AS (SELECT year, month, count(DISTINCT received_at) AS n_deliveries, count(*) AS n_rows,
      min(received_at) AS first_at, max(received_at) AS last_at FROM r GROUP BY year, month),
v AS (SELECT year, month, count(*) AS n_areas, count(*) FILTER (WHERE nv > 1) AS n_restated_areas
      FROM (SELECT year, month, zip9_code, count(DISTINCT received_at) AS nv FROM r WHERE zip9_code IS NOT NULL
            GROUP BY ALL) GROUP BY year, month),
l AS (SELECT r.year, r.month, count(*) AS n_late_rows FROM r JOIN p USING (year, month)
      WHERE r.received_at > p.first_at GROUP BY ALL)
SELECT p.year, p.month, n_deliveries, n_rows, coalesce(n_areas, 0) AS n_areas,
coalesce(n_restated_areas, 0) AS n_restated_areas, coalesce(n_late_rows, 0) AS n_late_rows,
epoch_us(last_at - first_at) / 86400e6 AS max_lag_days
FROM p LEFT JOIN v USING (year, month) LEFT JOIN l USING (year, month)"""

ZIP9_PRESENCE_HISTORY_SQL = f"""WITH p AS (SELECT DISTINCT zip9_code, year * 12 + month - 1 AS idx FROM {q.CREDIT}
  WHERE month IS NOT NULL AND zip9_code IS NOT NULL)
SELECT zip9_code, printf('%04d/%02d', min(idx) // 12, min(idx) % 12 + 1) AS first_period,
printf('%04d/%02d', max(idx) // 12, max(idx) % 12 + 1) AS last_period,
CAST(max(idx) - min(idx) + 1 - count(*) AS INTEGER) AS n_missing FROM p GROUP BY zip9_code"""

_REPAIRED = """CASE WHEN regexp_full_match(t, '[0-9]{1,5}') THEN lpad(t, 5, '0')
WHEN regexp_full_match(t, '[0-9]{5}-[0-9]{4}') THEN left(t, 5) END"""
REPAIR_QUARANTINE_SQL = f"""WITH r AS (SELECT *, trim(zip5, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS t,
  coalesce({", ".join(q.schemas.MEASURES)}) IS NULL AS empty FROM {q.CREDIT}),
f AS (SELECT *, {_REPAIRED} AS repaired FROM r)
SELECT source_file, received_at, zip9_code, zip5, CASE WHEN month IS NULL THEN 'bad_period' WHEN zip9_code IS NULL
THEN 'null_zip9_code' WHEN zip5 IS NULL OR NOT regexp_full_match(zip5, '[0-9]{{5}}') THEN 'bad_zip5'
WHEN empty THEN 'no_measures' END AS reject_reason, repaired, CASE WHEN month IS NULL THEN 'bad_period'
WHEN zip9_code IS NULL THEN 'null_zip9_code' WHEN repaired IS NULL THEN 'bad_zip5' WHEN empty THEN 'no_measures' END AS remaining_reason
FROM f WHERE reject_reason IS NOT NULL"""

# Distances are exact here: cumulative shares at every value of either month.
MEASURE_DRIFT_SQL = f"""WITH u AS (UNPIVOT (SELECT year * 12 + month AS idx, {", ".join(f"coalesce({c}, 'nan') AS {c}" for c in q.schemas.MEASURES)}
  FROM {q.current("month IS NOT NULL")}) ON {", ".join(q.schemas.MEASURES)} INTO NAME measure VALUE v),
m AS (SELECT idx, measure, count(*) AS n, count(*) FILTER (NOT isnan(v)) AS k FROM u GROUP BY ALL),
p AS (SELECT b.idx, b.measure, a.n AS n1, a.k AS k1, b.n AS n2, b.k AS k2 FROM m a JOIN m b ON b.idx = a.idx + 1 AND a.measure = b.measure),
e AS (SELECT p.idx, p.measure, u.v, CASE WHEN u.idx = p.idx THEN 1.0 / k2 ELSE -1.0 / k1 END AS step
  FROM p JOIN u ON u.measure = p.measure AND u.idx IN (p.idx, p.idx - 1) WHERE NOT isnan(u.v) AND k1 > 0 AND k2 > 0),
s AS (SELECT idx, measure, v, sum(sum(step)) OVER (PARTITION BY idx, measure ORDER BY v) AS gap FROM e GROUP BY idx, measure, v)
SELECT CAST((p.idx - 1) // 12 AS INTEGER) AS year, CAST((p.idx - 1) % 12 + 1 AS INTEGER) AS month, p.measure,
1 - k1 / n1 AS missing_prev, 1 - k2 / n2 AS missing, max(abs(gap)) AS distance
FROM p LEFT JOIN s ON s.idx = p.idx AND s.measure = p.measure GROUP BY ALL"""
