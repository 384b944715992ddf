"""Continuous ingestion of credit deliveries.

Deliveries arrive as files of delivered rows (the 53 monthly columns, ``source_file``, ``received_at``).
Each micro-batch is handled by ``foreachBatch`` in three idempotent steps:

1. the batch's rows are appended to a raw log under ``batch=<id>/year=/month=/bucket=`` with overwrite of that
   batch's own folder, so a batch replayed after a restart replaces its earlier attempt instead of
   duplicating it.  The bucket is a hash of the zip9 code;
2. the buckets the batch touches are recomputed from the raw log: current version per (period, zip9_code)
   (latest delivery, repeats once), then the monthly transformation, written with dynamic partition
   overwrite, so restatements replace earlier versions and late rows of old periods are applied however
   late they arrive;
3. the reports of the periods touched are rebuilt from what was stored.

The streaming query's checkpoint records which files were consumed, so a stopped stream resumes where it
stopped.  A batch that restates one area reads and rewrites one bucket of one month, however large the month is.
A stream's store is its own: its months are cut into buckets, those of the batch jobs are not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zipfolio import schemas
from zipfolio.operators.enrich import transform_credit
from zipfolio.operators.snapshots import current_areas, with_period
from zipfolio.plans.ingest import write_reports
from zipfolio.sources import store as st

# Parts of a month that are rewritten on their own.  A stream keeps the number it started with; give large months more.
BUCKETS = 8
RAW_COLUMNS = schemas.SNAPSHOT_COLUMNS + ["source_file", "received_at"]


def read_delivery_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None,
                         bytes_per_batch: int | None = None) -> DataFrame:
    """Delivered rows as a stream of Parquet files arriving in ``landing_dir``.

    A micro-batch takes the files that have arrived, up to ``files_per_batch`` files or ``bytes_per_batch`` of
    them.  Every batch rewrites the buckets it touches, so a backlog is best cut by bytes: the number of
    rewrites then does not depend on how many files the deliveries came in.
    """
    reader = spark.readStream.schema(schemas.DELIVERY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", int(bytes_per_batch))
    return reader.parquet(landing_dir)


def raw_log_dir(store: st.Store) -> str:
    return f"{store.root.rstrip('/')}/raw_log"


def read_raw_log(spark: SparkSession, store: st.Store) -> DataFrame:
    """Every delivered row the stream has logged, with ``year``, ``month`` and ``bucket``."""
    sch = T.StructType(schemas.DELIVERY_SCHEMA.fields + [T.StructField("batch", T.LongType())]
                       + schemas.PERIOD_FIELDS + [T.StructField("bucket", T.IntegerType())])
    return spark.read.schema(sch).parquet(raw_log_dir(store))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("zip9_code"), F.lit(buckets)).cast("int").alias("bucket")


def refresh_buckets(spark: SparkSession, store: st.Store, touched: list[tuple[int, int, int]], demographics: DataFrame,
                    geography: DataFrame, buckets: int = BUCKETS) -> None:
    """Recompute the processed rows of the ``touched`` (year, month, bucket) from the raw log, and the reports of their months.
    Only the folders of these buckets are read."""
    if not touched:
        return
    folder = (F.col("year") * 100 + F.col("month")).cast("long") * 1_000_000 + F.col("bucket")
    raw = read_raw_log(spark, store).where(folder.isin([(y * 100 + m) * 1_000_000 + b for y, m, b in touched])).drop("batch", "bucket")
    parts = ("year", "month", "bucket")
    current = current_areas(raw).select(*schemas.SNAPSHOT_COLUMNS, "year", "month", _bucket(buckets))
    # Rows of a bucket come together before the write, else every task adds a small file to every bucket.
    processed = transform_credit(current, demographics, geography).hint("rebalance", *parts)
    st.write_months(processed, store, "overwrite", parts)
    write_reports(spark, store, sorted({(y, m) for y, m, _ in touched}))


def upsert_batch(store: st.Store, demographics: DataFrame, geography: DataFrame,
                 buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: log the batch, then refresh the buckets it touches."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = with_period(batch.select(*RAW_COLUMNS)).where(F.col("month").isNotNull()).select("*", _bucket(buckets))
        parts = ["year", "month", "bucket"]
        (rows.write.mode("overwrite").partitionBy(*parts)
         .parquet(f"{raw_log_dir(store)}/batch={int(batch_id)}"))
        logged = read_raw_log(spark, store).where(F.col("batch") == int(batch_id))
        touched = [tuple(r) for r in logged.select(*parts).distinct().collect()]  # at most ``buckets`` for each month
        refresh_buckets(spark, store, touched, demographics, geography, buckets)

    return run


def start_ingest_stream(deliveries: DataFrame, store: st.Store, checkpoint_dir: str, demographics: DataFrame,
                        geography: DataFrame, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start loading a stream of deliveries into ``store``.  ``available_now`` processes what has arrived
    and stops; otherwise the query runs on a ``processing_time`` trigger."""
    writer = (deliveries.writeStream.foreachBatch(upsert_batch(store, demographics, geography))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


# ------------------------------------------------------------------------------------- arrival counts

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _event_time(ntz_column: str) -> F.Column:
    """An instant whose UTC reading equals the wall-clock ``timestamp_ntz`` value, so event-time windows
    start at wall-clock midnight whatever the session time zone."""
    return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, {_NTZ_EPOCH}, `{ntz_column}`))")


def _wall_clock(instant: F.Column) -> F.Column:
    """Inverse of :func:`_event_time`: the wall-clock ``timestamp_ntz`` of an instant read in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_NTZ_EPOCH))


def arrival_counts(deliveries: DataFrame, lateness: str | None = None) -> DataFrame:
    """Rows per one-day window of ``received_at`` (wall clock) and source file, and rows with a null
    zip9_code.

    By default no row is ever dropped: the state keeps one small row per (day, file), which grows by a few
    rows per delivery, not with the data.  Giving ``lateness`` sets a watermark so finished days leave the
    state store, at the price of dropping rows that arrive later than that behind the newest row seen.
    """
    events = deliveries.withColumn("_event", _event_time("received_at"))
    if lateness:
        events = events.withWatermark("_event", lateness)
    g = events.groupBy(F.window("_event", "1 day").alias("w"), "source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("zip9_code").isNull()).alias("n_null_zip9"))
    return g.select(_wall_clock(F.col("w.start")).alias("window_start"),
                    _wall_clock(F.col("w.end")).alias("window_end"), "source_file", "n_rows", "n_null_zip9")


def start_arrival_counts(deliveries: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True, lateness: str | None = None) -> StreamingQuery:
    """Maintain arrival counts: each micro-batch writes the windows it updated under ``batch=<id>``
    (replacing a replayed batch's earlier attempt); :func:`read_arrival_counts` keeps the latest row per
    window and file."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={int(batch_id)}")

    writer = (arrival_counts(deliveries, lateness).writeStream.outputMode("update").foreachBatch(run)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_arrival_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current arrival counts: per (window_start, source_file) the row of the latest batch."""
    sch = ("window_start timestamp_ntz, window_end timestamp_ntz, source_file string, n_rows bigint, "
           "n_null_zip9 bigint, batch bigint")
    updates = spark.read.schema(sch).parquet(out_dir)
    latest = updates.groupBy("window_start", "source_file").agg(
        F.max_by(F.struct("window_end", "n_rows", "n_null_zip9"), "batch").alias("r"))
    return latest.select("window_start", "r.window_end", "source_file", "r.n_rows", "r.n_null_zip9")
