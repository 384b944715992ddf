"""The store that replaces months in one step, and the scheduled run that loads changed months."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.compare import assert_same_rows, duck, rows_of_spark
from zipfolio import schemas
from zipfolio.operators.enrich import pack_measures
from zipfolio.plans.refresh import refresh_changed_months
from zipfolio.plans.sql_parts import ALL_CURRENT, MULTI_REPORT, packed
from zipfolio.sources import store as st
from zipfolio.sources import versions
from zipfolio.sources.tables import read_credit_snapshots, read_demographics, read_zip_geography


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*") if p.is_file()}


def test_refresh_brings_every_month_up_to_date(spark, data_root, tmp_path):
    tables, store = f"{data_root}/odd", st.Store(str(tmp_path))
    credit, others = read_credit_snapshots(spark, tables), (read_demographics(spark, tables), read_zip_geography(spark, tables))
    refresh_changed_months(credit.where("received_at < timestamp_ntz'2019-11-20'"), *others, store)
    status = {(r.year, r.month): r for r in refresh_changed_months(credit, *others, store).collect()}
    assert {r.status for r in status.values()} == {"new", "restated", "unchanged"}
    assert all((r.areas_delivered == 0) == (r.status == "unchanged") for r in status.values())
    stored = pack_measures(versions.read_months(spark, store))
    assert_same_rows(rows_of_spark(stored), duck(tables).sql(packed(ALL_CURRENT, "year, month")).fetchall())
    reports = versions.read_reports(spark, store).select("year", "month", *schemas.REPORT_COLUMNS)
    assert_same_rows(rows_of_spark(reports), duck(tables).sql(f"SELECT * FROM {MULTI_REPORT}").fetchall(), tol=1.01e-3)
    before = files(tmp_path)
    again = refresh_changed_months(credit, *others, store).collect()
    assert {r.status for r in again} == {"unchanged"} and files(tmp_path) == before


def small_tables(spark):
    """Two months of made-up rows, with a listing for each area."""
    may, late = "zip9_coded_201905_pv.csv", datetime(2019, 8, 1)
    credit = rows.snapshots(spark, [
        dict(zip5="00001", zip9_code=1, bankcard_limit=10), dict(zip5="00001", zip9_code=2, bankcard_limit=20),
        dict(zip5="00001", zip9_code=1, bankcard_limit=30, source_file=may),
        dict(zip5="00001", zip9_code=1, bankcard_limit=99, received_at=late),
        dict(zip5="00001", zip9_code=2, bankcard_limit=88, source_file=may, received_at=late),
        dict(zip5="00001", zip9_code=2, bankcard_limit=77, source_file="notes.csv")], delivery=True)
    demo = rows.demographics(spark, [("00001", 1, 40, 1, 2, 1, 0), ("00001", 2, 40, 1, 2, 1, 0)])
    return credit, demo, rows.geography(spark, [("00001", "AA", "Alpha")])


def limits(spark, store):
    return sorted((r.month, r.bankcard_limit) for r in versions.read_months(spark, store).collect())


def test_a_failing_month_keeps_its_rows_and_is_tried_again(spark, tmp_path):
    credit, demo, geo = small_tables(spark)
    store = st.Store(str(tmp_path))
    early = credit.where("received_at < timestamp_ntz'2019-08-01'")
    assert {r.status for r in refresh_changed_months(early, demo, geo, store).collect()} == {"new"}
    # Made-up fault: reading a late row of May raises an error.
    fault = (F.col("source_file") == "zip9_coded_201905_pv.csv") & (F.col("bankcard_limit") == 88)
    broken = credit.withColumn("bankcard_limit", F.when(fault, F.raise_error(F.lit("unreadable")).cast("double"))
                               .otherwise(F.col("bankcard_limit")))
    status = {r.month: (r.status, r.rows_before, r.rows_after) for r in refresh_changed_months(broken, demo, geo, store).collect()}
    assert status == {4: ("restated", 2, 2), 5: ("failed", 1, 1)}
    assert limits(spark, store) == [(4, 20.0), (4, 99.0), (5, 30.0)]
    assert "unreadable" in st.read_failures(spark, store).first().reason
    status = {r.month: (r.status, r.rows_after) for r in refresh_changed_months(credit, demo, geo, store).collect()}
    assert status == {4: ("unchanged", 2), 5: ("restated", 2)}
    assert limits(spark, store) == [(4, 20.0), (4, 99.0), (5, 30.0), (5, 88.0)]


def test_rows_that_arrive_with_an_old_time_are_loaded_too(spark, tmp_path):
    credit, demo, geo = small_tables(spark)
    store = st.Store(str(tmp_path))
    refresh_changed_months(credit.where("bankcard_limit <> 20"), demo, geo, store)
    status = {r.month: r.status for r in refresh_changed_months(credit, demo, geo, store).collect()}
    assert status == {4: "restated", 5: "unchanged"}


def test_readers_never_see_part_of_a_month(spark, tmp_path):
    store = st.Store(str(tmp_path))
    month = [versions.MonthSource(2019, 4)]
    layout = spark.createDataFrame([], schemas.STORED_SCHEMA)

    def processed(limit):
        one = spark.range(50).select(F.lit("00001").alias("zip5"), F.col("id").alias("zip9_code"), F.lit(limit).alias("bankcard_limit"),
                                     F.lit(2019).alias("year"), F.lit(4).alias("month"))
        return layout.unionByName(one, allowMissingColumns=True)

    def total(stored):
        return stored.agg(F.count("*"), F.sum("bankcard_limit")).first()[:]

    def refuse(written):
        assert total(written) == (50, 100.0) and total(versions.read_months(spark, store)) == (50, 50.0)
        raise ValueError("refused")

    versions.replace_months(processed(1.0), store, month)
    opened = versions.read_months(spark, store)
    with pytest.raises(ValueError, match="refused"):
        versions.replace_months(processed(2.0), store, month, check=refuse)
    assert total(versions.read_months(spark, store)) == (50, 50.0)
    versions.replace_months(processed(3.0), store, month)
    assert total(opened) == (50, 50.0) and total(versions.read_months(spark, store)) == (50, 150.0)
    versions.replace_months(processed(3.0).where("false"), store, month)
    assert total(versions.read_months(spark, store)) == (0, None)
    assert versions.read_reports(spark, store).count() == 0
