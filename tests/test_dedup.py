"""Reduction of delivered rows to current versions (invented deliveries)."""

from datetime import datetime

from tests import rows
from tests.compare import shuffles
from zipfolio.operators.enrich import join_demographics
from zipfolio.operators.snapshots import current_areas, dedup_snapshots, validate_snapshots

T0, T1, T2 = datetime(2019, 5, 5), datetime(2019, 6, 5), datetime(2019, 7, 5)


def _rows(spark):
    return rows.snapshots(spark, [
        dict(zip5="00001", zip9_code=1, bankcard_limit=1, received_at=T0),
        dict(zip5="00001", zip9_code=1, bankcard_limit=2, received_at=T1),    # restatement wins
        dict(zip5="00001", zip9_code=1, bankcard_limit=2, received_at=T1),    # repeat, kept once
        dict(zip5="00002", zip9_code=2, bankcard_limit=5, received_at=T0),
        dict(zip5="00002", zip9_code=2, bankcard_limit=6, received_at=T0),    # two versions in one delivery
        dict(zip5="00003", zip9_code=None, bankcard_limit=7, received_at=T0),
        dict(zip5="00003", zip9_code=None, bankcard_limit=7, received_at=T0),  # null key: de-duplicated only
        dict(zip5="00003", zip9_code=None, bankcard_limit=8, received_at=T2),
        dict(zip5="00004", zip9_code=1, bankcard_limit=9, received_at=T2,
             source_file="zip9_coded_201905_pv.csv"),                         # same code, other period
    ], delivery=True)


def test_latest_delivery_and_repeats(spark):
    got = sorted((r["zip9_code"] or 0, r["month"], r["bankcard_limit"]) for r in dedup_snapshots(_rows(spark)).collect())
    assert got == [(0, 4, 7.0), (0, 4, 8.0), (1, 4, 2.0), (1, 5, 9.0), (2, 4, 5.0), (2, 4, 6.0)]


def test_idempotent_and_order_free(spark):
    once = dedup_snapshots(_rows(spark))
    twice = dedup_snapshots(once)
    shuffled = dedup_snapshots(_rows(spark).orderBy("bankcard_limit", ascending=False))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)


def test_validation_reasons(spark):
    df = rows.snapshots(spark, [
        dict(zip5="12345", zip9_code=1, bankcard_limit=1),
        dict(zip5="12345", zip9_code=1, bankcard_limit=1, source_file="zip9_coded_201913_pv.csv"),
        dict(zip5="12345", zip9_code=None, bankcard_limit=1),
        dict(zip5=" 12345 ", zip9_code=1, bankcard_limit=1),
        dict(zip5="501", zip9_code=1, bankcard_limit=1),
        dict(zip5="12345-0001", zip9_code=1, bankcard_limit=1),
        dict(zip5="12345\n", zip9_code=1, bankcard_limit=1),
        dict(zip5=None, zip9_code=1, bankcard_limit=1),
        dict(zip5="12345", zip9_code=1),
        dict(zip5="12345", zip9_code=1, bankcard_util=float("nan")),
    ], delivery=True)
    got = [r["reject_reason"] for r in validate_snapshots(df).collect()]
    assert got == [None, "bad_period", "null_zip9_code", "bad_zip5", "bad_zip5", "bad_zip5", "bad_zip5",
                   "bad_zip5", "no_measures", None]


def test_smallest_key_sample_puts_null_codes_last(spark):
    from zipfolio.plans.ingest import sample_smallest_keys

    df = rows.snapshots(spark, [dict(zip5="1", zip9_code=k, bankcard_limit=v)
                                for k, v in [(None, 1), (7, 1), (3, 2), (3, 1), (9, 1)]])
    got = [(r["zip9_code"], r["bankcard_limit"]) for r in sample_smallest_keys(df, 3).collect()]
    assert got == [(3, 1.0), (3, 2.0), (7, 1.0)]
    assert sample_smallest_keys(df, 10).collect()[-1]["zip9_code"] is None


def test_lookup_key_must_be_unique_and_present(spark):
    import pytest

    from zipfolio.operators.keys import mark_key_status, require_unique_key

    geo = rows.geography(spark, [("00001", "AA", "A"), ("00002", "BB", "B")])
    assert require_unique_key(geo, "zip5").count() == 2
    with pytest.raises(ValueError):
        require_unique_key(geo.union(rows.geography(spark, [("00001", "CC", "C")])), "zip5")
    with pytest.raises(ValueError):
        require_unique_key(geo.union(rows.geography(spark, [(None, "CC", "C")])), "zip5")
    demo = rows.demographics(spark, [("1", 1, 1, 1, 1, 1, 1), ("2", 1, 2, 2, 2, 2, 2), ("3", None, 3, 3, 3, 3, 3),
                                     ("4", 4, 4, 4, 4, 4, 4)])
    got = sorted((r["zip5"], r["key_status"]) for r in mark_key_status(demo).collect())
    assert got == [("1", "repeated_key"), ("2", "repeated_key"), ("3", "null_key"), ("4", "ok")]


def test_reconcile_counts_by_multiplicity(spark):
    import pytest

    from zipfolio.operators.reconcile import reconcile

    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "k int, v string")
    got = sorted((r["side"], r["n"], r["k"]) for r in reconcile(a, b).collect())
    assert got == [("left_only", 1, 1), ("right_only", 1, 3)]
    assert reconcile(a, a).count() == 0
    with pytest.raises(ValueError):
        reconcile(a, b.withColumnRenamed("v", "w"))


def test_current_areas_meet_the_demographics_without_another_shuffle(spark):
    current = current_areas(_rows(spark))
    assert sorted((r.zip9_code, r.month, r.bankcard_limit) for r in current.collect()) == [(1, 4, 2.0), (1, 5, 9.0), (2, 4, 5.0), (2, 4, 6.0)]
    demographics = rows.demographics(spark, [("00001", 1, 40, 2, 3, 1, 0)])
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert shuffles(join_demographics(current_areas(_rows(spark)), demographics)) == shuffles(current_areas(_rows(spark))) + 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
