"""Loading months into the processed store: one month, a whole year in one run, a resumed run, a sample.

A month is loaded in four steps: its current rows (latest delivery per zip9 area, repeats once) are
transformed; the processed rows are written as that month's partition under a save mode scoped to the
month; the report is built from what was stored, not from the incoming batch; and the report is written as
the month's CSV, replacing an earlier one.  A year is loaded through one plan (one scan, one demographic
join, one partitioned write); if that plan fails, the months are retried one by one so that one bad month
does not stop the rest, and no month is ever written twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zipfolio import schemas
from zipfolio.operators.enrich import pack_measures, transform_credit
from zipfolio.operators.report import zip_report
from zipfolio.operators.snapshots import dedup_snapshots, distinct_rows, for_period
from zipfolio.plans.inputs import current_rows
from zipfolio.sources import store as st
from zipfolio.sources.tables import read_credit_snapshots, read_demographics, read_zip_geography
from zipfolio.plans import sql_parts as q

STATUS_SCHEMA = "year int, month int, status string, rows_written bigint"


@dataclass
class MonthLoad:
    year: int
    month: int
    outcome: str


def _months_with_rows(rows: DataFrame, year: int) -> set[int]:
    got = rows.where(F.col("year") == int(year)).select("month").distinct().collect()
    return {r["month"] for r in got if r["month"] is not None}


def delivered_months(spark: SparkSession, tables_dir: str, year: int) -> set[int]:
    """Months of ``year`` with delivered rows, from the file names alone (one column, pushed-down filter).
    Reducing rows to current versions never empties a period, so these are also the months with current
    rows."""
    names = for_period(read_credit_snapshots(spark, tables_dir), year).select("month").distinct().collect()
    return {r["month"] for r in names if r["month"] is not None}


def _stored_counts(spark: SparkSession, store: st.Store, year: int, months: Iterable[int]) -> dict[int, int]:
    months = sorted(set(months))
    if not months:
        return {}
    stored = st.read_processed(spark, store).where((F.col("year") == int(year)) & F.col("month").isin(months))
    return {r["month"]: r["n"] for r in stored.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}


def write_reports(spark: SparkSession, store: st.Store, periods: Sequence[tuple[int, int]],
                  stored_rows: dict[tuple[int, int], int] | None = None) -> None:
    """Rebuild the report CSVs of the given (year, month) periods from what is stored, one CSV per month,
    in one job.  Each month's earlier report is replaced; other months' reports stay.  ``stored_rows``
    (rows stored per period, when the caller already counted them) saves a count job."""
    periods = sorted({(int(y), int(m)) for y, m in periods})
    if not periods:
        return
    cond = None
    for y, m in periods:
        c = (F.col("year") == y) & (F.col("month") == m)
        cond = c if cond is None else cond | c
    stored = st.read_processed(spark, store).where(cond)
    if stored_rows is None:
        stored_rows = {(r["year"], r["month"]): r["n"] for r in
                       stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()}
    report = zip_report(stored, ["year", "month"])
    order = [F.col("year"), F.col("month"), F.col("zip5").asc_nulls_first(), F.col("state").asc_nulls_first()]
    (report.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**st.CSV_OPTIONS)
     .partitionBy("year", "month").csv(store.reports))
    # A month whose rows all failed the demographic join stores no rows; still give it an empty report.
    for y, m in periods:
        if not stored_rows.get((y, m)):
            st.write_report_csv(spark.createDataFrame([], schemas.REPORT_SCHEMA), store, y, m)


def ingest_month_rows(rows: DataFrame, demographics: DataFrame, geography: DataFrame, store: st.Store,
                      year: int, month: int, mode: str = "errorifexists",
                      num_files: int | None = None) -> MonthLoad:
    """Load one month from its current rows (53 columns, other columns ignored).  Raises
    ``FileExistsError`` when ``errorifexists`` meets an existing month; ``ignore`` leaves it alone."""
    processed = transform_credit(rows.select(*schemas.SNAPSHOT_COLUMNS), demographics, geography)
    outcome = st.write_month(processed, store, year, month, mode, num_files)
    if outcome == "error":
        raise FileExistsError(f"{year:04d}-{month:02d} already exists in {store.processed}")
    if outcome != "ignored":
        stored = st.read_processed_month(processed.sparkSession, store, year, month)
        st.write_report_csv(zip_report(stored), store, year, month)
        n = stored.count()
        st.log_completed(processed.sparkSession, store, [(year, month, n)], uuid.uuid4().hex)
    return MonthLoad(year, month, outcome)


def _rows_for(rows, year: int) -> Callable[[list[int]], DataFrame]:
    if callable(rows):
        return rows
    return lambda ms: rows.where((F.col("year") == int(year)) & F.col("month").isin(ms))


def backfill_rows(rows, demographics: DataFrame, geography: DataFrame, store: st.Store, year: int,
                  months: Sequence[int] = tuple(range(1, 13)), mode: str = "overwrite",
                  months_present: set[int] | None = None) -> DataFrame:
    """Load the requested months of ``year`` from current rows (53 columns plus ``year``, ``month``).

    ``rows`` is a DataFrame of current rows, or a function giving the current rows of a list of months
    (so that a month-by-month retry reads only that month's input).  ``months_present`` lists the months
    that have input rows; when not given it is computed from the rows.  Returns one row per requested
    month: status ``written``, ``missing`` (no input rows), ``skipped`` (``ignore`` or ``errorifexists``
    met an existing month) or ``failed``, and the processed rows stored.
    """
    rows_for = _rows_for(rows, year)
    spark = demographics.sparkSession
    mode = st.normalise_mode(mode)
    months = [int(m) for m in months]
    have_rows = months_present if months_present is not None else _months_with_rows(rows_for(months), year)
    status: dict[int, str] = {}
    to_write: list[int] = []
    for m in months:
        if m not in have_rows:
            status[m] = "missing"
        elif mode in ("ignore", "errorifexists") and st.month_exists(spark, store, year, m):
            status[m] = "skipped"
        else:
            to_write.append(m)
    written = _write_months_with_retry(rows_for, demographics, geography, store, year, to_write, mode, status)
    counts = _stored_counts(spark, store, year, written)
    write_reports(spark, store, [(year, m) for m in written], {(int(year), m): counts.get(m, 0) for m in written})
    st.log_completed(spark, store, [(year, m, counts.get(m, 0)) for m in written], uuid.uuid4().hex)
    out = [(int(year), m, status[m], int(counts.get(m, 0)) if status[m] == "written" else 0) for m in months]
    return spark.createDataFrame(out, STATUS_SCHEMA)


def _write_months_with_retry(rows_for: Callable[[list[int]], DataFrame], demographics: DataFrame,
                             geography: DataFrame, store: st.Store, year: int, to_write: list[int], mode: str,
                             status: dict[int, str]) -> list[int]:
    """Write all months in one job; if it fails, write them one by one, mark the ones that fail and store the reason.
    Overwrites (and first writes) use dynamic partition overwrite, so a retried month replaces whatever a
    failed attempt left instead of adding to it."""
    if not to_write:
        return []
    write_mode = "append" if mode == "append" else "overwrite"

    spark = demographics.sparkSession
    stored_before = [m for m in to_write if st.month_exists(spark, store, year, m)]

    def processed_for(ms: list[int]) -> DataFrame:
        sel = rows_for(ms)
        return transform_credit(sel.select(*schemas.SNAPSHOT_COLUMNS, "year", "month"), demographics, geography)

    def write(ms: list[int]) -> None:
        rows = Observation()
        processed = processed_for(ms).observe(rows, *[F.count_if(F.col("month") == m).alias(str(m)) for m in ms])
        st.write_months(processed, store, write_mode)
        # Dynamic overwrite leaves a month alone for which no row survives, so clear it.
        for m in set(ms) & set(stored_before) if write_mode == "overwrite" else ():
            if not rows.get[str(m)]:
                st.write_month(spark.createDataFrame([], schemas.PROCESSED_SCHEMA), store, year, m, "overwrite")

    try:
        write(to_write)
        for m in to_write:
            status[m] = "written"
        return list(to_write)
    except Exception as e:
        if len(to_write) == 1:
            status[to_write[0]] = "failed"
            st.log_failed(spark, store, year, to_write[0], str(e))
            return []
    done = []
    for m in to_write:
        try:
            write([m])
            status[m] = "written"
            done.append(m)
        except Exception as e:
            status[m] = "failed"
            st.log_failed(spark, store, year, m, str(e))
    return done


def resume_rows(rows, demographics: DataFrame, geography: DataFrame, store: st.Store, year: int,
                months: Sequence[int] = tuple(range(1, 13)), months_present: set[int] | None = None) -> DataFrame:
    """Finish an interrupted backfill.  Months recorded as complete in the store's log (and still holding the
    logged row count) are left alone; a month whose directory exists without a completion record was
    half written and is replaced whole; the other months are written once.  Returns one row per month:
    status ``already_done``, ``written``, ``missing`` or ``failed`` and the rows stored afterwards.
    ``rows`` is as for :func:`backfill_rows`."""
    rows_for = _rows_for(rows, year)
    spark = demographics.sparkSession
    months = [int(m) for m in months]
    logged = {r["month"]: r["rows_written"]
              for r in st.read_log(spark, store).where(F.col("year") == int(year)).collect()}
    stored_before = _stored_counts(spark, store, year, months)
    have_rows = months_present if months_present is not None else _months_with_rows(rows_for(months), year)
    status: dict[int, str] = {}
    to_write = []
    for m in months:
        if m in logged and stored_before.get(m, 0) == logged[m] and st.month_exists(spark, store, year, m):
            status[m] = "already_done"
        elif m not in have_rows:
            status[m] = "missing"
        else:
            to_write.append(m)
    written = _write_months_with_retry(rows_for, demographics, geography, store, year, to_write, "overwrite", status)
    counts = _stored_counts(spark, store, year, written)
    write_reports(spark, store, [(year, m) for m in written], {(int(year), m): counts.get(m, 0) for m in written})
    st.log_completed(spark, store, [(year, m, counts.get(m, 0)) for m in written], uuid.uuid4().hex)
    after = _stored_counts(spark, store, year, months)
    out = [(int(year), m, status[m], int(after.get(m, 0))) for m in months]
    return spark.createDataFrame(out, "year int, month int, status string, rows_stored bigint")


def sample_smallest_keys(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the smallest zip9_code (nulls last; ties broken by the remaining columns so the
    sample is reproducible).  Runs as a per-partition top-n followed by a merge, never a full sort."""
    order = [F.col("zip9_code").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rows.columns
                                                     if c != "zip9_code"]
    return rows.orderBy(*order).limit(int(n))


# ------------------------------------------------------------------------------------ jobs over tables

def _store(spark: SparkSession, store_root: str | None, name: str) -> st.Store:
    return st.Store(store_root or st.shared_work_dir(spark, name))


def ingest_month(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4,
                 mode: str = "errorifexists", store_root: str | None = None,
                 num_files: int | None = None) -> DataFrame:
    """Load one month end to end and return its report as stored (read back from the month's CSV)."""
    store = _store(spark, store_root, "store")
    rows = current_rows(spark, tables_dir, year, month)
    load = ingest_month_rows(rows, read_demographics(spark, tables_dir), read_zip_geography(spark, tables_dir),
                             store, year, month, mode, num_files)
    if load.outcome == "ignored":
        return zip_report(st.read_processed_month(spark, store, year, month))
    return st.read_report_csv(spark, store, year, month).drop("year", "month")


def backfill_year(spark: SparkSession, tables_dir: str, year: int = 2019,
                  months: Sequence[int] = tuple(range(1, 13)), mode: str = "overwrite",
                  store_root: str | None = None) -> DataFrame:
    """Load every requested month of a year in one run; one status row per month."""
    store = _store(spark, store_root, "store")
    rows = current_rows(spark, tables_dir, year)
    return backfill_rows(rows, read_demographics(spark, tables_dir), read_zip_geography(spark, tables_dir),
                         store, year, months, mode, delivered_months(spark, tables_dir, year))


def test_run_month(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4, n: int = 2000,
                   test_root: str | None = None) -> DataFrame:
    """Smoke-run one month on its ``n`` current rows with the smallest zip9 codes, taken before the
    demographic join, and store the sample and its report under a separate test root.  Returns the
    processed sample with measures packed."""
    store = _store(spark, test_root, "test-run")
    sample = sample_smallest_keys(current_rows(spark, tables_dir, year, month).select(*schemas.SNAPSHOT_COLUMNS), n)
    processed = transform_credit(sample, read_demographics(spark, tables_dir), read_zip_geography(spark, tables_dir))
    st.write_month(processed, store, year, month, "overwrite", 1)
    stored = st.read_processed_month(spark, store, year, month)
    st.write_report_csv(zip_report(stored), store, year, month)
    return pack_measures(stored.drop("year", "month"))


def read_processed_month(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4,
                         store_root: str | None = None) -> DataFrame:
    """Load two consecutive months (the given one and the next) and read the given one back from the
    store: 63 columns (measures packed) plus year and month."""
    store = _store(spark, store_root, "store")
    nxt_y, nxt_m = (year, month + 1) if month < 12 else (year + 1, 1)
    demo, geo = read_demographics(spark, tables_dir), read_zip_geography(spark, tables_dir)
    for y, m in ((year, month), (nxt_y, nxt_m)):
        ingest_month_rows(current_rows(spark, tables_dir, y, m), demo, geo, store, y, m, "overwrite")
    return pack_measures(st.read_processed_month(spark, store, year, month))


def write_processed_month(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4,
                          num_files: int | None = 6, store_root: str | None = None) -> DataFrame:
    """Store one processed month in ``num_files`` Parquet files (None lets Spark choose) into a fresh store
    and read it back."""
    store = _store(spark, store_root, "store")
    rows = current_rows(spark, tables_dir, year, month).select(*schemas.SNAPSHOT_COLUMNS)
    processed = transform_credit(rows, read_demographics(spark, tables_dir), read_zip_geography(spark, tables_dir))
    st.write_month(processed, store, year, month, "errorifexists", num_files)
    return pack_measures(st.read_processed_month(spark, store, year, month))


def save_month_with_mode(spark: SparkSession, tables_dir: str, year: int = 2019, first_month: int = 4,
                         work_root: str | None = None) -> DataFrame:
    """Show what each save mode does to one month of a store holding two months: for every mode, a fresh
    store gets months ``first_month`` and ``first_month + 1``; the second is written again with the mode and
    the third month is written for the first time.  One row per (mode, month) with the outcome and the rows
    stored afterwards; the first month must stay untouched."""
    root = work_root or st.shared_work_dir(spark, "save-modes")
    demo, geo = read_demographics(spark, tables_dir), read_zip_geography(spark, tables_dir)
    m1, m2, m3 = first_month, first_month + 1, first_month + 2
    rows = current_rows(spark, tables_dir, year).select(*schemas.SNAPSHOT_COLUMNS, "month")
    processed = transform_credit(rows, demo, geo).where(F.col("month").isin(m1, m2, m3)).cache()
    out = []
    try:
        for mode in st.SAVE_MODES:
            store = st.Store(f"{root}/{mode}")
            for m in (m1, m2):
                st.write_month(processed.where(F.col("month") == m), store, year, m, "errorifexists")
            before = _stored_counts(spark, store, year, [m1])
            again = st.write_month(processed.where(F.col("month") == m2), store, year, m2, mode)
            first = st.write_month(processed.where(F.col("month") == m3), store, year, m3, mode)
            after = _stored_counts(spark, store, year, [m1, m2, m3])
            untouched = "untouched" if after.get(m1) == before.get(m1) else "changed"
            for m, outcome in ((m1, untouched), (m2, again), (m3, first)):
                out.append((mode, int(year), m, outcome, int(after.get(m, 0))))
    finally:
        processed.unpersist()
    return spark.createDataFrame(out, "mode string, year int, month int, outcome string, rows_stored bigint")


def list_periods(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every period of the credit data into a fresh store, then list the stored periods as
    ``YYYY/MM`` labels."""
    from zipfolio.functions.periods import period_label

    store = _store(spark, store_root, "store")
    rows = current_rows(spark, tables_dir)
    processed = transform_credit(rows.select(*schemas.SNAPSHOT_COLUMNS, "year", "month"),
                                 read_demographics(spark, tables_dir), read_zip_geography(spark, tables_dir))
    st.write_months(processed.where(F.col("month").isNotNull()), store, "overwrite")
    periods = st.stored_periods(spark, store)
    return periods.select("year", "month", period_label().alias("label"))


def write_report_csv(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4,
                     store_root: str | None = None) -> DataFrame:
    """Write the report of two consecutive months as CSV, write the second one again, and read all
    reports back: each month appears once."""
    from zipfolio.plans.monthly import monthly_report

    store = _store(spark, store_root, "store")
    m2 = month + 1
    for m in (month, m2, m2):
        st.write_report_csv(monthly_report(spark, tables_dir, year, m), store, year, m)
    return st.read_report_csv(spark, store, year)


def scan_report(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 4,
                first_load: bool = False, store_root: str | None = None) -> DataFrame:
    """Ingest one month, then read its stored report CSV back with the report schema."""
    store = _store(spark, store_root, "store")
    ingest_month(spark, tables_dir, year, month, "overwrite", store.root)
    return st.read_report_csv(spark, store, year, month, first_load=first_load).drop("year", "month")


def merge_restatements(store: st.Store, year: int, month: int, deliveries: DataFrame, demographics: DataFrame,
                       geography: DataFrame) -> str:
    """Merge later deliveries of a stored month: every stored row of a zip9_code present in ``deliveries``
    is replaced by the transformed rows of that code's latest delivery; other rows stay.  The month's
    report is rebuilt afterwards.  Merging the same deliveries again changes nothing.

    Parquet files cannot be updated in place, so the merged month is materialised with ``checkpoint()``
    (cutting its lineage to the files about to be replaced) and then written over the month.
    """
    spark = deliveries.sparkSession
    latest = dedup_snapshots(deliveries).where(F.col("zip9_code").isNotNull())
    restated_codes = latest.select("zip9_code").distinct()
    stored = st.read_processed_month(spark, store, year, month).select(*schemas.PROCESSED_COLUMNS)
    kept = stored.join(restated_codes, "zip9_code", "left_anti").select(*schemas.PROCESSED_COLUMNS)
    fresh = transform_credit(latest.select(*schemas.SNAPSHOT_COLUMNS), demographics, geography)
    st.checkpoint_root(spark)
    merged = kept.unionByName(fresh.select(*schemas.PROCESSED_COLUMNS)).checkpoint(eager=True)
    outcome = st.write_month(merged, store, year, month, "overwrite")
    rows = merged.count()
    write_reports(spark, store, [(year, month)], {(int(year), int(month)): rows})
    st.log_completed(spark, store, [(year, month, rows)], uuid.uuid4().hex)
    return outcome


# DuckDB SQL over the source tables stating what the jobs above return (used by the tests).
INGEST_MONTH_SQL = f"SELECT * FROM {q.report(q.APRIL_CURRENT)}"

SCAN_REPORT_SQL = f"SELECT * FROM {q.report(q.APRIL_CURRENT)}"

READ_PROCESSED_MONTH_SQL = q.packed(q.APRIL_CURRENT, "2019 AS year, 4 AS month")

WRITE_PROCESSED_MONTH_SQL = q.packed(q.APRIL_CURRENT, "2019 AS year, 4 AS month")

TEST_RUN_MONTH_SQL = (q.packed(q.processed(
    f"(SELECT * FROM {q.current('year = 2019 AND month = 4')} ORDER BY zip9_code NULLS LAST, "
    f"{', '.join(c for c in q.schemas.SNAPSHOT_COLUMNS if c != 'zip9_code')}, received_at LIMIT 2000)")))

LIST_PERIODS_SQL = f"""SELECT DISTINCT year, month, printf('%04d/%02d', year, month) AS label FROM {q.ALL_CURRENT}
WHERE month IS NOT NULL"""


def backfill_csv(spark: SparkSession, input_dir: str, demographics: DataFrame, geography: DataFrame, store_root: str,
                 year: int, months: Sequence[int] = tuple(range(1, 13)), mode: str = "errorifexists",
                 csv_mode: str = "FAILFAST", test_rows: int | None = None) -> DataFrame:
    """Load monthly credit CSV deliveries (``zip9_coded_YYYYMM_pv.csv`` under ``input_dir``) into a store, with each
    month's report.  Returns one status row per month, as :func:`backfill_rows` does; the store keeps
    these rows in ``load_status``, and why a month failed among its failures.

    The files of all requested months are read through one scan and loaded in one plan; a month without
    a file is ``missing``.  With ``csv_mode="FAILFAST"`` a malformed file fails the combined plan, the
    months are then retried one by one, and only the month with the bad file ends ``failed``.  A file's
    rows are one delivery, so all of them are current and only identical rows are merged.

    ``test_rows`` makes it a test run: only that many rows of each month, with the smallest zip9 codes, are
    loaded, into ``store_root``/test-run, so the real store stays as it is.
    """
    from zipfolio.sources.csv_files import existing_paths, period_files, read_credit_csv

    wanted = [int(m) for m in months]
    store = st.Store(store_root if test_rows is None else f"{store_root.rstrip('/')}/test-run")
    by_month = {int(p[-9:-7]): p for p in existing_paths(spark, period_files(input_dir, year))}
    by_month = {m: p for m, p in by_month.items() if m in wanted}

    def rows_for(ms: list[int]) -> DataFrame:
        chosen = [by_month[m] for m in ms if m in by_month]
        # A delivery in several part files has several landing times; they say nothing about versions.
        one_delivery = read_credit_csv(spark, chosen, csv_mode).withColumn("received_at", F.expr("timestamp_ntz'1970-01-01'"))
        current = distinct_rows(one_delivery)
        if test_rows is None:
            return current
        return reduce(DataFrame.unionByName, [sample_smallest_keys(current.where(F.col("month") == m), test_rows)
                                              for m in ms if m in by_month])

    status = backfill_rows(rows_for, demographics, geography, store, year, wanted, mode, set(by_month))
    status.withColumn("finished_at", F.localtimestamp()).write.mode("append").parquet(f"{store.root}/load_status")
    return status
