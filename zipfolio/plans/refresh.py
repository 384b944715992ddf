"""The scheduled run: find the months with new or restated deliveries and bring the store up to date."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipfolio import schemas
from zipfolio.functions.periods import is_period
from zipfolio.operators.enrich import transform_credit
from zipfolio.operators.snapshots import dedup_snapshots, with_period
from zipfolio.sources import store as st
from zipfolio.sources import versions
from zipfolio.sources.versions import MonthSource

STATUS_SCHEMA = "year int, month int, status string, areas_delivered long, rows_before long, rows_after long"


def delivered_months(credit: DataFrame, store: st.Store) -> DataFrame:
    """One row per delivered month: year, month, rows_delivered, received_until (its last delivery), rows_seen (those
    delivered up to the moment the store knows), and areas_delivered, the distinct zip9 codes delivered after it.

    Rows whose file name holds no period are left out.
    """
    spark = credit.sparkSession
    known = spark.createDataFrame([(y, m, c.received_until) for (y, m), c in versions.current_commits(spark, store).items()],
                                  "year int, month int, known_until timestamp_ntz")
    rows = with_period(credit.select("source_file", "received_at", "zip9_code")).where("month is not null")
    seen = F.coalesce(F.col("received_at") <= F.col("known_until"), F.lit(False))
    return (rows.join(F.broadcast(known), ["year", "month"], "left").groupBy("year", "month")
            .agg(F.count("*").alias("rows_delivered"), F.max("received_at").alias("received_until"),
                 F.count_if(seen).alias("rows_seen"), F.count_distinct(F.when(~seen, F.col("zip9_code"))).alias("areas_delivered")))


def _load(credit: DataFrame, demographics: DataFrame, geography: DataFrame, store: st.Store,
          months: list[MonthSource]) -> dict[tuple[int, int], int]:
    chosen = credit.where(reduce(or_, [is_period(m.year, m.month) for m in months]))
    current = dedup_snapshots(chosen).select(*schemas.SNAPSHOT_COLUMNS, "year", "month")
    return versions.replace_months(transform_credit(current, demographics, geography), store, months)


def refresh_changed_months(credit: DataFrame, demographics: DataFrame, geography: DataFrame, store: st.Store) -> DataFrame:
    """Load every month that is new to the store or got deliveries since it was last loaded, with its report.

    One row per delivered month: status ``new``, ``restated``, ``unchanged`` or ``failed``, the distinct areas delivered
    since the last run, and the rows stored before and after this run.  All changed months are loaded by one
    plan.  When it fails they are loaded one by one, so a failing month keeps its old rows, its reason is kept
    with the store's failures, and the next run tries it again.  Files of unchanged months are not touched.

    A month also counts as restated when more or fewer rows than before carry the old delivery times, as after
    a delivery that was still arriving during the last run.
    """
    spark = credit.sparkSession
    before = versions.current_commits(spark, store)
    found = {(r.year, r.month): r for r in delivered_months(credit, store).collect()}  # a row for each month
    changed = {p: MonthSource(*p, r.rows_delivered, r.received_until) for p, r in sorted(found.items())
               if p not in before or r.rows_delivered != r.rows_seen or r.rows_seen != before[p].rows_delivered}
    after = {p: c.rows_stored for p, c in before.items()}
    failed = set()
    try:
        if changed:
            after |= _load(credit, demographics, geography, store, list(changed.values()))
    except Exception:
        for period, month in changed.items():
            try:
                after |= _load(credit, demographics, geography, store, [month])
            except Exception as error:
                failed.add(period)
                st.log_failed(spark, store, *period, str(error))
    rows = []
    for period, r in sorted(found.items()):
        status = ("failed" if period in failed else "unchanged" if period not in changed
                  else "restated" if period in before else "new")
        rows.append((*period, status, r.areas_delivered, before[period].rows_stored if period in before else 0,
                     after.get(period, 0)))
    return spark.createDataFrame(rows, STATUS_SCHEMA)
