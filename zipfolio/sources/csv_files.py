"""Monthly CSV deliveries and the demographic CSV, read with fixed schemas.

Headers are checked against the schema (``enforceSchema=False``), so a file whose columns were reordered
is rejected instead of being silently bound by position.  Bad cells become null by default; pass
``mode="FAILFAST"`` to fail on them instead.

Values survive the files: a quoted empty value is '' and an unquoted one null, and quotes, backslashes, line breaks and
outer spaces stay.  As a value may hold line breaks, one task reads a whole file; deliver a large month as a folder of
part files under the month's file name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipfolio import schemas
from zipfolio.functions.periods import period_month, period_year, source_file_name
from zipfolio.sources.store import CSV_OPTIONS, CSV_READ_OPTIONS, restore_empty


def _read(spark: SparkSession, schema: T.StructType, mode: str) -> DataFrameReader:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS, enforceSchema=False, mode=mode)


def read_credit_csv(spark: SparkSession, paths: str | Sequence[str], mode: str = "PERMISSIVE") -> DataFrame:
    """Read monthly credit CSV files with the 53-column schema; adds ``source_file`` (the file name),
    ``received_at`` (when the file landed) and ``year`` and ``month`` from the name.  All files go through
    one scan."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = _read(spark, schemas.SNAPSHOT_SCHEMA, mode).csv(paths)
    # The period is named by the delivery's file name; a delivery may also be a folder of part files
    # named that way, so the name is taken from the path.
    path = F.col("_metadata.file_path")
    named = F.regexp_extract(path, r"(zip9_coded_[0-9]{6}_pv\.csv)(/[^/]*)?$", 1)
    name = F.when(named != "", named).otherwise(F.regexp_extract(path, r"([^/]*)$", 1))
    # A file is one delivery; it was received when it landed, so its modification time is received_at.
    landed = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    rows = df.select(*schemas.SNAPSHOT_COLUMNS, name.alias("source_file"), landed.alias("received_at"))
    return (restore_empty(rows)
            .withColumn("year", period_year("source_file"))
            .withColumn("month", period_month("source_file")))


def existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """The paths that exist (each checked by asking Spark to resolve it; nothing is read)."""
    from pyspark.errors import AnalysisException

    found = []
    for p in paths:
        try:
            spark.read.schema(schemas.SNAPSHOT_SCHEMA).csv(p)
            found.append(p)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
                raise
    return found


def period_files(input_dir: str, year: int, month: int | None = None) -> list[str]:
    """File paths of one year's monthly deliveries, or of one month; a month outside 1-12 is an error."""
    if month is not None and not 1 <= month <= 12:
        raise ValueError(f"month must be between 1 and 12, got {month}")
    months = range(1, 13) if month is None else [month]
    return [f"{input_dir.rstrip('/')}/{source_file_name(year, m)}" for m in months]


def read_demographics_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read the demographic CSV with its 7-column schema."""
    return restore_empty(_read(spark, schemas.DEMOGRAPHIC_SCHEMA, mode).csv(path))


def read_processed_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read processed rows kept as CSV (63 columns, booleans as true/false, empty field for null)."""
    return restore_empty(_read(spark, schemas.PROCESSED_SCHEMA, mode).csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write rows as CSV with a header, so that the readers above give back the same values.  They also read part files
    written with a ``compression`` such as ``gzip``."""
    df.write.mode(mode).options(**CSV_OPTIONS, compression=compression).csv(path)
