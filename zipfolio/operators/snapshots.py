"""Operators on delivered credit rows: period labelling, validation, and reduction to current versions."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipfolio import schemas
from zipfolio.functions.periods import is_period, month_index, period_label, period_month, period_year
from zipfolio.functions.zipcodes import is_clean_zip5, repair_zip5


def with_period(df: DataFrame) -> DataFrame:
    """Add integer ``year`` and ``month`` parsed from ``source_file`` (null when the name does not parse)."""
    return df.withColumn("year", period_year("source_file")).withColumn("month", period_month("source_file"))


def for_period(df: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """Rows of one year, or of one month, by the period in their file name.  Adds ``year`` and ``month``
    when absent."""
    if "year" in df.columns and "month" in df.columns:
        cond = F.col("year") == int(year)
        if month is not None:
            cond = cond & (F.col("month") == int(month))
        return df.where(cond)
    rows = df.where(is_period(year, month))
    if month is not None:
        return rows.withColumns({"year": F.lit(int(year)), "month": F.lit(int(month))})
    return rows.withColumns({"year": F.lit(int(year)), "month": period_month("source_file")})


def reject_reason() -> F.Column:
    """First failing check of a delivered row, or null for a valid row: bad_period, null_zip9_code,
    bad_zip5 (not exactly five ASCII digits), no_measures (all 51 measures null).  NaN is a value."""
    all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in schemas.MEASURES])
    return (F.when(period_month("source_file").isNull(), F.lit("bad_period"))
            .when(F.col("zip9_code").isNull(), F.lit("null_zip9_code"))
            .when(F.coalesce(~is_clean_zip5("zip5"), F.lit(True)), F.lit("bad_zip5"))
            .when(all_null, F.lit("no_measures")))


def repair_rejected(df: DataFrame) -> DataFrame:
    """The delivered rows that fail a check, whole, with ``reject_reason``, ``repaired_zip5`` and ``remaining_reason``: the first
    check a row still fails with the repaired ZIP code, or null when it passes all of them."""
    rejected = df.withColumn("reject_reason", reject_reason()).where(F.col("reject_reason").isNotNull())
    repaired = rejected.withColumns({"repaired_zip5": repair_zip5(), "_delivered": F.col("zip5")})
    checked = repaired.withColumn("zip5", F.col("repaired_zip5")).withColumn("remaining_reason", reject_reason())
    return checked.withColumn("zip5", F.col("_delivered")).drop("_delivered")


def presence_history(df: DataFrame) -> DataFrame:
    """One row per non-null zip9_code: first_period and last_period (``YYYY/MM``) in which it was delivered, and n_missing, the
    calendar months between them without it.

    The months of an area are bits of a few numbers, merged by OR, so repeats and a code with very many rows combine
    before the only shuffle.
    """
    months = with_period(df.select("zip9_code", "source_file")).where(F.col("month").isNotNull())
    months = months.select("zip9_code", month_index().alias("_at"))
    words = [r[0] for r in months.select(F.expr("_at div 62")).distinct().collect()]  # at most one for each file name
    bit = F.expr("shiftleft(1L, _at % 62)")
    present = [F.bit_count(F.coalesce(F.bit_or(F.when(F.expr("_at div 62") == w, bit)), F.lit(0).cast("long"))) for w in words]
    seen = (months.where(F.col("zip9_code").isNotNull()).groupBy("zip9_code")
            .agg(F.min("_at").alias("first"), F.max("_at").alias("last"), reduce(add, present, F.lit(0)).alias("n")))

    def label(at: str) -> Column:
        return period_label(F.expr(f"{at} div 12"), F.col(at) % 12 + 1)

    return seen.select("zip9_code", label("first").alias("first_period"), label("last").alias("last_period"),
                       (F.col("last") - F.col("first") + 1 - F.col("n")).cast("int").alias("n_missing"))


def validate_snapshots(df: DataFrame) -> DataFrame:
    """Every delivered row with its 53 columns, ``year``, ``month``, ``received_at`` and ``reject_reason``.
    Valid rows have a null reason; filter on it to split valid rows from the quarantine."""
    return (with_period(df)
            .select(*schemas.SNAPSHOT_COLUMNS, "year", "month", "received_at", reject_reason().alias("reject_reason")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows once: the 53 columns, ``year``, ``month``, ``received_at``."""
    if "year" not in df.columns or "month" not in df.columns:
        df = with_period(df)
    # Whole-row equality over 56 columns, with the 51 measures packed into one array key: a 56-column
    # grouping key makes generated code too large for the JIT, an array key keeps it compact.
    packed = df.select("zip5", "zip9_code", "year", "month", "received_at",
                       F.array(*[F.col(c) for c in schemas.MEASURES]).alias("_m")).dropDuplicates()
    return packed.select("zip5", "zip9_code", *[F.col("_m")[i].alias(c) for i, c in enumerate(schemas.MEASURES)],
                         "year", "month", "received_at")


def first_and_current_versions(df: DataFrame) -> DataFrame:
    """The rows of the first and of the latest delivery of each (period, zip9_code), identical rows once, with
    booleans ``is_first`` and ``is_current``; an area delivered once has both.  Rows without a code are left out."""
    rows = distinct_rows(df).where(F.col("zip9_code").isNotNull())
    span = rows.groupBy("year", "month", "zip9_code").agg(F.min("received_at").alias("first_at"),
                                                          F.max("received_at").alias("latest_at"))
    same_key = (F.col("r.year").eqNullSafe(F.col("s.year")) & F.col("r.month").eqNullSafe(F.col("s.month"))
                & (F.col("r.zip9_code") == F.col("s.zip9_code")))
    return (rows.alias("r").join(span.alias("s"), same_key)
            .select("r.*", (F.col("r.received_at") == F.col("s.first_at")).alias("is_first"),
                    (F.col("r.received_at") == F.col("s.latest_at")).alias("is_current"))
            .where(F.col("is_first") | F.col("is_current")))


def current_areas(df: DataFrame) -> DataFrame:
    """:func:`dedup_snapshots` without the rows that have no zip9_code.

    The latest deliveries of an area, one for each period, are found from three columns of the delivered rows.  They meet
    the whole rows in a join on ``zip9_code`` alone, so a later join on that column needs no further shuffle.
    """
    if "year" not in df.columns or "month" not in df.columns:
        df = with_period(df)
    keyed = df.where(F.col("zip9_code").isNotNull())
    period = F.coalesce(month_index(), F.lit(-1))
    latest = (keyed.groupBy("zip9_code", period.alias("_period")).agg(F.max("received_at").alias("_at"))
              .groupBy("zip9_code").agg(F.map_from_entries(F.collect_list(F.struct("_period", "_at"))).alias("_latest")))
    return (distinct_rows(keyed).join(latest, "zip9_code").where(F.col("received_at") == F.col("_latest")[period])
            .select(*schemas.SNAPSHOT_COLUMNS, "year", "month", "received_at"))


def dedup_snapshots(df: DataFrame) -> DataFrame:
    """Reduce delivered rows to the current version of each (period, zip9_code).

    Keeps, per key, only the rows of the latest ``received_at`` and keeps identical rows once; rows with a null
    zip9_code are only de-duplicated.  Output: the 53 columns, ``year``, ``month``, ``received_at``.
    Idempotent and independent of input order.

    Plan: the de-duplication is a hash aggregate whose partial step collapses repeated copies before the
    shuffle, so a key delivered many times never lands whole on one task.  The latest delivery per key is a
    second partial/final aggregate over a few columns, and the join back to it is an equi-join whose skewed keys AQE
    splits.  No window over the key is used, since a window would put a hot key on a single task.
    """
    return current_areas(df).unionByName(distinct_rows(df.where(F.col("zip9_code").isNull())))


def scan_periods(df: DataFrame) -> DataFrame:
    """One row per (year, month) with rows: its file name, all rows counted (repeats and restatements
    included), and the first and last delivery time."""
    if "year" not in df.columns or "month" not in df.columns:
        df = with_period(df)
    return (df.where(F.col("month").isNotNull())
            .groupBy("year", "month")
            .agg(F.min("source_file").alias("source_file"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))
