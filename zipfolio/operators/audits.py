"""Data-quality audits and period-over-period comparisons over processed rows and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipfolio.functions.periods import month_index
from zipfolio.functions.zipcodes import zip5_form


def zip5_forms(rows: DataFrame) -> DataFrame:
    """Per (year, month, form): rows whose zip5 arrived in that form."""
    return rows.groupBy("year", "month", zip5_form("zip5").alias("form")).agg(F.count(F.lit(1)).alias("n_rows"))


def unknown_zips(processed: DataFrame, geography: DataFrame) -> DataFrame:
    """Per (year, month, zip5): processed rows whose zip5 has no exact match in the geography (null
    zip5 included as one value).  Known codes whose geography lacks a state are not listed."""
    known = geography.select("zip5").distinct()
    unknown = processed.join(known, "zip5", "left_anti")
    return unknown.groupBy("year", "month", "zip5").agg(F.count(F.lit(1)).alias("n_rows"))


def loan_consistency(processed: DataFrame) -> DataFrame:
    """Per (year, month, state): rows, rows with inconsistent slots, their share, mean loan counts."""
    n_invalid = F.count_if(~F.col("mtg_heq_valid_flag"))
    return (processed.groupBy("year", "month", "state")
            .agg(F.count(F.lit(1)).alias("n_rows"), n_invalid.alias("n_invalid"),
                 F.avg(F.col("count_mtg_event").cast("double")).alias("avg_mtg_events"),
                 F.avg(F.col("count_heq_event").cast("double")).alias("avg_heq_events"))
            .withColumn("invalid_share", F.col("n_invalid") / F.col("n_rows"))
            .select("year", "month", "state", "n_rows", "n_invalid", "invalid_share",
                    "avg_mtg_events", "avg_heq_events"))


def loan_slot_histogram(processed: DataFrame) -> DataFrame:
    """Rows per (year, month, mortgage slots in use, home-equity slots in use), with the inconsistent ones."""
    return (processed.groupBy("year", "month", "count_mtg_event", "count_heq_event")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("mtg_heq_valid_flag")).alias("n_invalid")))


def homebuyer_rates(processed: DataFrame) -> DataFrame:
    """Per (year, month, state): population sums, the share of persons who bought a home and the
    first-time share among buyers (null when a denominator is 0)."""
    g = processed.groupBy("year", "month", "state").agg(
        F.sum("person_count").cast("bigint").alias("person_count_total"),
        F.sum("homebuyers").cast("bigint").alias("homebuyers_total"),
        F.sum("first_homebuyers").cast("bigint").alias("first_homebuyers_total"))
    return g.select(
        "*",
        F.try_divide(F.col("homebuyers_total").cast("double"), F.col("person_count_total")).alias("homebuyer_rate"),
        F.try_divide(F.col("first_homebuyers_total").cast("double"), F.col("homebuyers_total")).alias("first_time_share"))


def zero_weight_groups(report: DataFrame) -> DataFrame:
    """Report rows whose population weight is zero, so their weighted averages are null."""
    return report.where(F.col("person_count_total") == 0).select("year", "month", "zip5", "state", "zip9_code_count")


def top_by_metric(report: DataFrame, metric: str = "homebuyers_total", k: int = 10) -> DataFrame:
    """Per (year, month), the ``k`` report rows with the largest ``metric``, ties by zip5 ascending (nulls
    last) then state; ranked 1..k.  A ranked window with a rank filter runs as a per-partition top-k
    before the shuffle, so only k rows per month and partition move."""
    w = Window.partitionBy("year", "month").orderBy(F.col(metric).desc_nulls_last(),
                                                    F.col("zip5").asc_nulls_last(), F.col("state").asc_nulls_last())
    return (report.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", "month", "rank", "zip5", "state", metric))


def month_over_month(report: DataFrame) -> DataFrame:
    """Each report row whose (zip5, state) also has a row in the previous calendar month, with the
    previous and current weighted limit and homebuyers and their changes.  Null keys match null.

    A report holds one row per (month, zip5, state), so a window over (zip5, state) ordered by month holds
    one row per month: ``lag`` reads the previous row in a single pass, and a gap in the months means no
    comparison row.
    """
    w = Window.partitionBy("zip5", "state").orderBy("_idx")
    prev = lambda c: F.lag(c).over(w)
    j = (report.select("year", "month", "zip5", "state", month_index().alias("_idx"),
                       F.col("bankcard_limit_avg").alias("limit_avg"), F.col("homebuyers_total").alias("homebuyers"))
         .select("*", prev("_idx").alias("_prev_idx"), prev("limit_avg").alias("limit_avg_prev"),
                 prev("homebuyers").alias("homebuyers_prev"))
         .where(F.col("_prev_idx") == F.col("_idx") - 1))
    return j.select("year", "month", "zip5", "state", "limit_avg_prev", "limit_avg",
                    (F.col("limit_avg") - F.col("limit_avg_prev")).alias("limit_avg_change"),
                    "homebuyers_prev", "homebuyers",
                    (F.col("homebuyers") - F.col("homebuyers_prev")).alias("homebuyers_change"))


def zip9_churn(rows: DataFrame) -> DataFrame:
    """Per period whose previous calendar month has rows: zip9 codes new, gone and kept.

    The distinct (period, code) pairs are ordered per code by a window; a code holds at most one row per
    period, so each window group is bounded by the number of periods.  ``lag`` tells whether the code was
    present the month before (kept) or not (new); ``lead`` tells whether it is missing the month after
    (gone then).  Only the list of periods, one number per month, reaches the driver.
    """
    codes = (rows.where(F.col("zip9_code").isNotNull() & F.col("month").isNotNull())
             .select(month_index().alias("idx"), "zip9_code").distinct())
    w = Window.partitionBy("zip9_code").orderBy("idx")
    marked = codes.select("idx", F.coalesce(F.lag("idx").over(w) == F.col("idx") - 1, F.lit(False)).alias("had_prev"),
                          F.coalesce(F.lead("idx").over(w) == F.col("idx") + 1, F.lit(False)).alias("has_next"))
    events = marked.select(F.inline(F.array(
        F.struct(F.col("idx").alias("idx"),
                 F.when(F.col("had_prev"), F.lit("kept")).otherwise(F.lit("new")).alias("kind")),
        F.struct((F.col("idx") + 1).alias("idx"),
                 F.when(F.col("has_next"), F.lit(None)).otherwise(F.lit("gone")).alias("kind")))))
    counts = events.where(F.col("kind").isNotNull()).groupBy("idx").agg(
        F.count_if(F.col("kind") == "new").alias("n_new"), F.count_if(F.col("kind") == "gone").alias("n_gone"),
        F.count_if(F.col("kind") == "kept").alias("n_kept"))
    present = {r["idx"] for r in codes.select("idx").distinct().collect()}
    compared = sorted(i for i in present if i - 1 in present)
    return (counts.where(F.col("idx").isin(compared))
            .select(F.floor(F.col("idx") / 12).cast("int").alias("year"),
                    (F.col("idx") % 12 + 1).cast("int").alias("month"), "n_new", "n_gone", "n_kept"))


def unmatched_demographics(rows: DataFrame, demographics: DataFrame) -> DataFrame:
    """Per (year, month): current rows, rows the demographic join drops (null or unlisted zip9_code), and
    demographic listings (non-null code) that no row of the period uses.

    One pass: rows are counted per (period, code) with a partial aggregate, joined to the listing count
    per code, and summed per period; a period's used listings are the listing counts of its distinct codes.
    """
    listing_counts = (demographics.where(F.col("zip9_code").isNotNull())
                      .groupBy("zip9_code").agg(F.count(F.lit(1)).alias("n_listings")))
    total_listings = listing_counts.agg(F.sum("n_listings")).first()[0] or 0
    per_code = rows.groupBy("year", "month", "zip9_code").agg(F.count(F.lit(1)).alias("n"))
    joined = per_code.join(listing_counts, "zip9_code", "left")
    per_period = joined.groupBy("year", "month").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("n_listings").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_unmatched"),
        F.sum(F.coalesce("n_listings", F.lit(0))).cast("bigint").alias("n_used"))
    return per_period.select("year", "month", "n_rows", "n_unmatched",
                             (F.lit(int(total_listings)) - F.col("n_used")).cast("bigint").alias("n_unused_listings"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: ``n_rows``, ``n_null``, ``n_zero`` (numeric columns only), ``n_distinct`` (distinct non-null
    values) and ``min_value`` / ``max_value`` as doubles (numeric columns only; NaN counts as the largest).

    The table is turned into (column position, value) pairs and grouped twice: first by both, with a
    partial aggregate that collapses repeated values before the shuffle, then by position.  All columns are
    profiled in one pass instead of one distinct count per column; names are attached to the finished rows.
    """
    fields = df.schema.fields
    entries = []
    for i, f in enumerate(fields):
        numeric = isinstance(f.dataType, T.NumericType)
        c = F.col(f"`{f.name}`")
        entries.append(F.struct(
            F.lit(i).alias("pos"), (c.cast("double") if numeric else F.lit(None).cast("double")).alias("dval"),
            (F.lit(None).cast("string") if numeric else c.cast("string")).alias("sval")))
    long = df.select(F.inline(F.array(*entries)))
    values = long.groupBy("pos", "dval", "sval").agg(F.count(F.lit(1)).alias("cnt"))
    present = F.col("dval").isNotNull() | F.col("sval").isNotNull()
    names = F.array(*[F.lit(f.name) for f in fields])
    numeric_at = F.array(*[F.lit(isinstance(f.dataType, T.NumericType)) for f in fields])
    prof = values.groupBy("pos").agg(
        F.sum("cnt").cast("bigint").alias("n_rows"),
        F.sum(F.when(~present, F.col("cnt")).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(F.col("dval") == 0, F.col("cnt")).otherwise(0)).cast("bigint").alias("n_zero"),
        F.count_if(present).alias("n_distinct"),
        F.min("dval").alias("min_value"), F.max("dval").alias("max_value"))
    return prof.orderBy("pos").select(
        names[F.col("pos")].alias("column_name"), "n_rows", "n_null",
        F.when(numeric_at[F.col("pos")], F.col("n_zero")).alias("n_zero"), "n_distinct", "min_value", "max_value")
