"""The processed store: processed months as Parquet under ``year=/month=`` partitions, monthly report CSVs
beside them, and a completion log that lets an interrupted backfill resume.

Layout under one root::

    processed/year=2019/month=4/part-*.parquet   63 processed columns, in order
    reports/year=2019/month=4/part-*.csv         the month's report, header line, sorted by zip5
    ingest_log/part-*.parquet                    one row per completed month write
    ingest_failures/part-*.parquet               one row per month that failed to load, with the reason

Save modes act on one month: the writer targets the month's own directory, so ``overwrite`` replaces that
month only and ``errorifexists`` / ``ignore`` look at that month only.  Multi-month writes use dynamic
partition overwrite, which replaces exactly the months present in the data.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipfolio import schemas

# Report CSV options: a header line, and values kept exactly (the writer would otherwise trim spaces, which
# would turn a padded ZIP code or a city spelled with a trailing space into another value).
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
# The reader takes a quoted empty value for null unless it gets another value to put there.
EMPTY_VALUE = "\x01"
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": True, "emptyValue": EMPTY_VALUE}

SAVE_MODES = ("errorifexists", "overwrite", "append", "ignore")
_MODE_ALIASES = {"error": "errorifexists", "default": "errorifexists"}

LOG_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])
FAILURE_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("failed_at", T.TimestampNTZType()),
])


def normalise_mode(mode: str) -> str:
    m = _MODE_ALIASES.get(mode.lower(), mode.lower())
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    return m


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).

    When none is set and Spark runs in local mode, where the driver's machine is the whole cluster, a
    fresh folder under the machine's temporary directory is set as the checkpoint folder.  On a real
    cluster an unset checkpoint folder is an error: job data must go to shared storage.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="zipfolio-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("no checkpoint folder is set: configure spark.checkpoint.dir with a shared folder")


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job, inside the session's shared checkpoint folder, so that
    executors and the driver see the same files.  Nothing is created here; writers create the folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/zipfolio-{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Store:
    """Paths of one processed store."""

    root: str

    @property
    def processed(self) -> str:
        return f"{self.root.rstrip('/')}/processed"

    @property
    def reports(self) -> str:
        return f"{self.root.rstrip('/')}/reports"

    @property
    def log(self) -> str:
        return f"{self.root.rstrip('/')}/ingest_log"

    @property
    def failures(self) -> str:
        return f"{self.root.rstrip('/')}/ingest_failures"

    def month_dir(self, year: int, month: int) -> str:
        return f"{self.processed}/year={int(year)}/month={int(month)}"

    def report_dir(self, year: int, month: int) -> str:
        return f"{self.reports}/year={int(year)}/month={int(month)}"


def path_exists(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> bool:
    """True when Spark can resolve the path; nothing is read."""
    try:
        spark.read.schema(schema).format(fmt).load(path)
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return False
        raise


def month_exists(spark: SparkSession, store: Store, year: int, month: int) -> bool:
    """True when the month's directory exists (even if it holds no rows)."""
    return path_exists(spark, store.month_dir(year, month), schemas.PROCESSED_SCHEMA)


def read_processed(spark: SparkSession, store: Store) -> DataFrame:
    """The whole store: 63 processed columns, then ``year`` and ``month``.  Filter on year and month to
    prune partitions."""
    if not path_exists(spark, store.processed, schemas.STORED_SCHEMA):
        return spark.createDataFrame([], schemas.STORED_SCHEMA)
    return spark.read.schema(schemas.STORED_SCHEMA).parquet(store.processed).select(*schemas.STORED_SCHEMA.names)


def read_processed_month(spark: SparkSession, store: Store, year: int, month: int) -> DataFrame:
    """One stored month with its 63 columns in order plus ``year`` and ``month``; only that month's
    directory is listed and read."""
    df = (spark.read.schema(schemas.STORED_SCHEMA)
          .option("basePath", store.processed)
          .parquet(store.month_dir(year, month)))
    return df.where((F.col("year") == int(year)) & (F.col("month") == int(month))).select(*schemas.STORED_SCHEMA.names)


def stored_periods(spark: SparkSession, store: Store) -> DataFrame:
    """(year, month) of every period holding at least one stored row."""
    return read_processed(spark, store).select("year", "month").distinct()


def write_month(df: DataFrame, store: Store, year: int, month: int, mode: str = "errorifexists",
                num_files: int | None = None) -> str:
    """Write one processed month (63 columns; period columns, if present, are dropped) with a save mode
    scoped to that month.  Returns the outcome: ``written`` for a new month, else ``replaced``,
    ``appended``, ``ignored`` or ``error`` (errorifexists met an existing month; nothing is written).
    """
    mode = normalise_mode(mode)
    spark = df.sparkSession
    existed = month_exists(spark, store, year, month)
    if existed and mode == "errorifexists":
        return "error"
    if existed and mode == "ignore":
        return "ignored"
    out = df.select(*schemas.PROCESSED_COLUMNS)
    if num_files is not None:
        out = out.repartition(int(num_files))
    out.write.mode(mode).parquet(store.month_dir(year, month))
    if not existed:
        return "written"
    return {"overwrite": "replaced", "append": "appended"}[mode]


def write_months(df: DataFrame, store: Store, mode: str = "overwrite", parts: Sequence[str] = ("year", "month")) -> None:
    """Write several months in one job.  ``overwrite`` replaces exactly the months present in ``df``
    (dynamic partition overwrite), ``append`` adds files to them; other months are never touched.  With more columns
    in ``parts``, exactly the parts of months present in ``df`` are replaced."""
    mode = normalise_mode(mode)
    if mode not in ("overwrite", "append"):
        raise ValueError("multi-month writes take overwrite or append; settle other modes per month first")
    (df.select(*schemas.PROCESSED_COLUMNS, *parts)
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(store.processed))


def log_completed(spark: SparkSession, store: Store, rows: list[tuple[int, int, int]], run_id: str) -> None:
    """Record months whose write finished: (year, month, rows_written).  Appends a few rows."""
    if not rows:
        return
    df = spark.createDataFrame([(int(y), int(m), int(n), run_id) for y, m, n in rows],
                               "year int, month int, rows_written bigint, run_id string")
    df.withColumn("finished_at", F.localtimestamp()).write.mode("append").parquet(store.log)


def log_failed(spark: SparkSession, store: Store, year: int, month: int, reason: str) -> None:
    """Record why a month could not be loaded."""
    df = spark.createDataFrame([(int(year), int(month), reason)], "year int, month int, reason string")
    df.withColumn("failed_at", F.localtimestamp()).write.mode("append").parquet(store.failures)


def read_failures(spark: SparkSession, store: Store) -> DataFrame:
    """Every failed load: year, month, reason and when it failed."""
    if not path_exists(spark, store.failures, FAILURE_SCHEMA):
        return spark.createDataFrame([], FAILURE_SCHEMA)
    return spark.read.schema(FAILURE_SCHEMA).parquet(store.failures)


def read_log(spark: SparkSession, store: Store) -> DataFrame:
    """Latest completion record per month."""
    if not path_exists(spark, store.log, LOG_SCHEMA):
        return spark.createDataFrame([], LOG_SCHEMA)
    log = spark.read.schema(LOG_SCHEMA).parquet(store.log)
    latest = log.groupBy("year", "month").agg(F.max_by(F.struct("rows_written", "run_id", "finished_at"),
                                                       "finished_at").alias("r"))
    return latest.select("year", "month", "r.rows_written", "r.run_id", "r.finished_at")


# ----------------------------------------------------------------------------------------------- reports

def write_report_csv(report: DataFrame, store: Store, year: int, month: int) -> None:
    """Write a month's report as CSV with a header, sorted by zip5 (then state), replacing any earlier report of that
    month.  A report of usual size is one file; adaptive execution keeps a very large one in several, each with
    the ZIP codes that follow those of the file before."""
    order = [F.col("zip5").asc_nulls_first(), F.col("state").asc_nulls_first()]
    (report.select(*schemas.REPORT_COLUMNS)
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").options(**CSV_OPTIONS)
     .csv(store.report_dir(year, month)))


def restore_empty(rows: DataFrame) -> DataFrame:
    """Text columns read with ``CSV_READ_OPTIONS``, with quoted empty values as ''."""
    return rows.select(*[F.when(F.col(f.name) == EMPTY_VALUE, "").otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else f.name for f in rows.schema.fields])


def restore_report(report: DataFrame) -> DataFrame:
    """Report rows as they were written; a missing city list is ''."""
    return restore_empty(report).withColumn("covered_major_cities", F.coalesce("covered_major_cities", F.lit("")))


def read_report_csv(spark: SparkSession, store: Store, year: int, month: int | None = None,
                    first_load: bool = False) -> DataFrame:
    """Read stored report CSVs back with the report schema.  ``zip5`` stays text, so leading zeros survive;
    an empty city list comes back as ''.  With ``month`` given only that month is read; ``first_load``
    returns at most one row, for learning the columns."""
    reader = spark.read.schema(T.StructType(schemas.REPORT_SCHEMA.fields + schemas.PERIOD_FIELDS))
    reader = reader.options(**CSV_READ_OPTIONS).option("basePath", store.reports)
    path = store.report_dir(year, month) if month is not None else f"{store.reports}/year={int(year)}"
    df = restore_report(reader.csv(path))
    if first_load:
        df = df.limit(1)
    return df


def read_report_csv_all(spark: SparkSession, store: Store) -> DataFrame:
    """Every stored report, with ``year`` and ``month``."""
    sch = T.StructType(schemas.REPORT_SCHEMA.fields + schemas.PERIOD_FIELDS)
    if not path_exists(spark, store.reports, sch, "csv"):
        return spark.createDataFrame([], sch)
    return restore_report(spark.read.schema(sch).options(**CSV_READ_OPTIONS).csv(store.reports))
