"""CSV readers on invented files, physical-plan checks, and loan features against plain Python."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_

from tests import rows
from zipfolio import schemas
from zipfolio.functions import loans
from zipfolio.plans import ingest, monthly
from zipfolio.sources import csv_files
from zipfolio.sources import store as st


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_credit_csv_binds_by_name_and_nulls_bad_cells(spark, tmp_path):
    header = ",".join(schemas.SNAPSHOT_COLUMNS)
    good = ["00501", "7", "abc"] + ["1.5"] * 50  # made-up row; "abc" is a malformed number
    folder = tmp_path / "zip9_coded_201904_pv.csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text(header + "\n" + ",".join(good) + "\n")
    (r,) = csv_files.read_credit_csv(spark, str(folder)).collect()
    assert (r["zip5"], r["zip9_code"], r["bankcard_limit"], r["bankcard_balance"]) == ("00501", 7, None, 1.5)
    assert (r["source_file"], r["year"], r["month"]) == ("zip9_coded_201904_pv.csv", 2019, 4)
    swapped = schemas.SNAPSHOT_COLUMNS[:]
    swapped[2], swapped[3] = swapped[3], swapped[2]
    bad = tmp_path / "zip9_coded_201905_pv.csv"
    bad.write_text(",".join(swapped) + "\n" + ",".join(good) + "\n")
    with pytest.raises(Exception):
        csv_files.read_credit_csv(spark, str(bad)).collect()
    assert csv_files.period_files("/in", 2019, 4) == ["/in/zip9_coded_201904_pv.csv"]
    with pytest.raises(ValueError):
        csv_files.period_files("/in", 2019, 13)


def test_geography_is_broadcast_and_period_filter_pushed(spark, data_root):
    df = monthly.monthly_report(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,zip9_coded_201904_pv.csv)" in plan \
        or "EqualTo(source_file,zip9_coded_201904_pv.csv)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_store_reads_prune_partitions(spark, data_root, tmp_path):
    store = st.Store(str(tmp_path))
    ingest.backfill_year(spark, f"{data_root}/sf0.001", months=(4, 5), store_root=store.root)
    from pyspark.sql import functions as F

    df = st.read_processed(spark, store).where((F.col("year") == 2019) & (F.col("month") == 5))
    plan = _plan(df)
    assert "PartitionFilters" in plan and "month#" in plan.split("PartitionFilters")[1][:200]


_value = st_.one_of(st_.none(), st_.just(float("nan")), st_.just(0.0), st_.just(-0.0),
                    st_.floats(min_value=-1e6, max_value=1e6, allow_nan=False))


def _nonzero(v):
    return v is not None and not math.isnan(v) and v != 0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st_.lists(st_.lists(_value, min_size=30, max_size=30), min_size=1, max_size=20))
def test_loan_features_match_python(spark, slot_values):
    slot_cols = [c for f in schemas.LOAN_FAMILIES for i in schemas.SLOTS for c in schemas.slot_columns(f, i)]
    data = [dict(zip5="1", zip9_code=n, **dict(zip(slot_cols, vals))) for n, vals in enumerate(slot_values)]
    df = rows.snapshots(spark, data)
    got = {r["zip9_code"]: r for r in df.select("zip9_code", loans.count_mortgages(), loans.count_home_equity(),
                                                  loans.loans_consistent()).collect()}
    for n, vals in enumerate(slot_values):
        row = dict(zip(slot_cols, vals))
        mtg = sum(_nonzero(row[c]) for c in schemas.slot_limits("mortgage"))
        heq = sum(_nonzero(row[c]) for c in schemas.slot_limits("homeequity"))
        ok = all(len({_nonzero(row[c]) for c in schemas.slot_columns(f, i)}) == 1
                 for f in schemas.LOAN_FAMILIES for i in schemas.SLOTS)
        assert (got[n]["count_mtg_event"], got[n]["count_heq_event"], got[n]["mtg_heq_valid_flag"]) == (mtg, heq, ok)


def test_dedup_aggregates_before_every_shuffle(spark, data_root):
    from zipfolio.plans import snapshots

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plan as for tables too big to broadcast
    try:
        df = snapshots.dedup_snapshots(spark, f"{data_root}/sf0.001")
        df.write.format("noop").mode("overwrite").save()
        lines = _plan(df).split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges and any("SortMergeJoin" in line for line in lines)
    for i in exchanges:
        below = [line for line in lines[i + 1:] if "HashAggregate" in line or "Scan parquet" in line]
        assert below and "HashAggregate" in below[0], lines[i]
