"""A processed store whose months are replaced in one step, for stores that are read while they are loaded.

Layout under a store's root::

    versions/<version>/processed/year=2019/month=4/part-*.parquet   the rows of one load; never changed later
    versions/<version>/reports/year=2019/month=4/part-*.csv         the reports built from these rows
    commits/part-*.parquet                                          which version holds each month, load by load

A load writes rows and reports under a version of its own.  Then it appends a single file to ``commits``, which names
that version for all months of the load.  The file appears whole or not at all, so a reader sees either the old
months or the new ones, and a load that broke off leaves nothing visible.  Earlier versions stay on disk, so
that a reader who opened a month before it was replaced can read on.  One load writes to a store at a time.

A commit also records which deliveries a month was built from, so the record can never disagree with the rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipfolio import schemas
from zipfolio.operators.report import zip_report
from zipfolio.sources import store as st

COMMIT_SCHEMA = ("year int, month int, number long, version string, rows_stored long, rows_delivered long, "
                 "received_until timestamp_ntz, committed_at timestamp_ntz")


@dataclass(frozen=True)
class MonthSource:
    """A month to load, and the deliveries it is built from: their rows, and when the last of them arrived."""

    year: int
    month: int
    rows_delivered: int | None = None
    received_until: datetime | None = None


def _commits_dir(store: st.Store) -> str:
    return f"{store.root.rstrip('/')}/commits"


def _version_dir(store: st.Store, version: str) -> str:
    return f"{store.root.rstrip('/')}/versions/{version}"


def current_commits(spark: SparkSession, store: st.Store) -> dict[tuple[int, int], Row]:
    """The latest commit of every stored month."""
    schema = T._parse_datatype_string(COMMIT_SCHEMA)
    if not st.path_exists(spark, _commits_dir(store), schema):
        return {}
    commits = spark.read.schema(schema).parquet(_commits_dir(store))
    latest = commits.groupBy("year", "month").agg(F.max_by(F.struct(*commits.columns), "number").alias("c")).select("c.*")
    return {(r.year, r.month): r for r in latest.collect()}  # a row for each month


def _read(spark: SparkSession, store: st.Store, kind: str, schema: T.StructType,
          load: Callable[[str, list[str]], DataFrame]) -> DataFrame:
    """The current months' folders of one kind; the frame keeps reading them after a later commit."""
    by_version: dict[str, list[str]] = {}
    for (year, month), commit in sorted(current_commits(spark, store).items()):
        if commit.rows_stored:
            base = f"{_version_dir(store, commit.version)}/{kind}"
            by_version.setdefault(base, []).append(f"{base}/year={year}/month={month}")
    parts = [load(base, folders) for base, folders in by_version.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_months(spark: SparkSession, store: st.Store) -> DataFrame:
    """Every stored month as it is now: the 63 processed columns, then ``year`` and ``month``."""
    reader = spark.read.schema(schemas.STORED_SCHEMA)
    return _read(spark, store, "processed", schemas.STORED_SCHEMA,
                 lambda base, folders: reader.option("basePath", base).parquet(*folders))


def read_reports(spark: SparkSession, store: st.Store) -> DataFrame:
    """The report of every stored month, with ``year`` and ``month``."""
    schema = T.StructType(schemas.REPORT_SCHEMA.fields + schemas.PERIOD_FIELDS)
    reader = spark.read.schema(schema).options(**st.CSV_READ_OPTIONS)
    return _read(spark, store, "reports", schema,
                 lambda base, folders: st.restore_report(reader.option("basePath", base).csv(folders)))


def replace_months(processed: DataFrame, store: st.Store, months: Iterable[MonthSource],
                   check: Callable[[DataFrame], None] | None = None) -> dict[tuple[int, int], int]:
    """Store ``processed`` (63 columns, ``year``, ``month``) as the new rows of ``months``, with their reports, and
    return the rows stored for each.  A month without rows becomes empty.

    ``check`` gets the written rows before anybody can see them; when it raises an error, or anything else fails,
    the store stays as it was.
    """
    spark, version = processed.sparkSession, uuid.uuid4().hex
    folder = _version_dir(store, version)
    (processed.select(*schemas.PROCESSED_COLUMNS, "year", "month")
     .write.partitionBy("year", "month").parquet(f"{folder}/processed"))
    written = spark.read.schema(schemas.STORED_SCHEMA).parquet(f"{folder}/processed")
    if check:
        check(written)
    counts = {(r.year, r.month): r["count"] for r in written.groupBy("year", "month").count().collect()}
    order = [F.col("year"), F.col("month"), F.col("zip5").asc_nulls_first(), F.col("state").asc_nulls_first()]
    (zip_report(written, ["year", "month"]).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.options(**st.CSV_OPTIONS).partitionBy("year", "month").csv(f"{folder}/reports"))
    number = 1 + max((c.number for c in current_commits(spark, store).values()), default=0)
    rows = [(m.year, m.month, number, version, counts.get((m.year, m.month), 0), m.rows_delivered, m.received_until, None)
            for m in months]
    (spark.createDataFrame(rows, COMMIT_SCHEMA).withColumn("committed_at", F.localtimestamp())
     .coalesce(1).write.mode("append").parquet(_commits_dir(store)))
    return {(m.year, m.month): counts.get((m.year, m.month), 0) for m in months}
