"""The monthly transformation and report on hand-worked edge rows (invented values)."""

import math
from datetime import datetime

import pytest

from tests import rows
from zipfolio import schemas
from zipfolio.operators.enrich import impute_numeric, join_demographics, transform_credit
from zipfolio.operators.report import state_report, zip_report


@pytest.fixture(scope="module")
def inputs(spark):
    credit = rows.snapshots(spark, [
        # leading zeros, no loans
        dict(zip5="00501", zip9_code=1, bankcard_limit=1000, bankcard_balance=100, bankcard_trades=1),
        # a null measure keeps its weight; demographics list another zip5
        dict(zip5="00501", zip9_code=2, bankcard_limit=4000, bankcard_trades=2,
             mortgage1_limit=200000, mortgage1_balance=150000, mortgage1_open=0.5),
        # undrawn home-equity line; null weight
        dict(zip5="00501", zip9_code=3, bankcard_limit=9000, bankcard_balance=900, bankcard_trades=3,
             homeequity1_limit=30000, homeequity1_balance=0, homeequity1_open=0.25),
        # negative limit in the last slot; zero total weight
        dict(zip5="20002", zip9_code=4, bankcard_limit=500, bankcard_balance=50, bankcard_trades=1,
             mortgage5_limit=-10, mortgage5_balance=5, mortgage5_open=1),
        # balance without a limit; unknown ZIP
        dict(zip5="30003", zip9_code=5, bankcard_balance=10, bankcard_trades=1,
             mortgage2_balance=700, mortgage2_open=0.1),
        # no demographics: dropped by the inner join
        dict(zip5="00501", zip9_code=6, bankcard_limit=7000, bankcard_balance=70, bankcard_trades=7),
    ])
    demo = rows.demographics(spark, [
        ("00501", 1, 40, 1, 1, 1, 0), ("99999", 2, None, 2, 2, 1, 1), ("00501", 3, 55, 1, None, None, None),
        ("20002", 4, 30, 1, 0, 0, 0), ("30003", 5, 61, 3, 4, 2, 1), ("00501", 7, 25, 1, 1, 0, 0),
    ])
    geo = rows.geography(spark, [("00501", "AA", "Alpha"), ("20002", "BB", "Beta")])
    return credit, demo, geo


def test_processed_rows(inputs):
    got = transform_credit(*inputs)
    assert got.columns == schemas.PROCESSED_COLUMNS
    by_key = {r["zip9_code"]: r for r in got.collect()}
    assert sorted(by_key) == [1, 2, 3, 4, 5]
    want = {1: ("00501", 40.0, 0, 0, True, "AA", "Alpha"), 2: ("00501", 0.0, 1, 0, True, "AA", "Alpha"),
            3: ("00501", 55.0, 0, 1, False, "AA", "Alpha"), 4: ("20002", 30.0, 1, 0, True, "BB", "Beta"),
            5: ("30003", 61.0, 0, 0, False, None, None)}
    for k, (z, age, mtg, heq, flag, state, city) in want.items():
        r = by_key[k]
        assert (r["zip5"], r["age"], r["count_mtg_event"], r["count_heq_event"], r["mtg_heq_valid_flag"],
                r["state"], r["major_city"]) == (z, age, mtg, heq, flag, state, city)
        for c in schemas.IMPUTE_EXCEPTIONS:
            assert r[c] is None
        assert r["homeequity1_loan_to_value"] == 0.0
    assert by_key[2]["bankcard_balance"] == 0.0 and by_key[3]["person_count"] == 0


def test_report(inputs):
    got = {(r["zip5"], r["state"]): tuple(r) for r in zip_report(transform_credit(*inputs)).collect()}
    assert got == {
        ("00501", "AA"): ("00501", "AA", 3000.0, 33.333, 1.667, 3, "Alpha", 4, 3, 2, 1),
        ("20002", "BB"): ("20002", "BB", None, None, None, 1, "Beta", 1, 0, 0, 0),
        ("30003", None): ("30003", None, 0.0, 10.0, 1.0, 1, "", 3, 4, 2, 1),
    }


def test_state_report_joins_spellings(spark):
    processed = transform_credit(
        rows.snapshots(spark, [dict(zip5=z, zip9_code=i, bankcard_limit=1) for i, z in enumerate(["1", "2", "3", "4"])]),
        rows.demographics(spark, [(None, i, 1, 1, 1, 1, 1) for i in range(4)]),
        rows.geography(spark, [("1", "S", "ALDER"), ("2", "S", "Alder"), ("3", "S", "Birch"), ("4", "S", None)]))
    (r,) = state_report(processed).collect()
    assert r["covered_major_cities"] == "ALDER, Alder, Birch" and r["zip5_count"] == 4


def test_duplicate_and_null_keys(spark):
    credit = rows.snapshots(spark, [dict(zip5="1", zip9_code=1), dict(zip5="1", zip9_code=None)])
    demo = rows.demographics(spark, [("x", 1, 1, 1, 1, 1, 1), ("y", 1, 2, 2, 2, 2, 2), ("z", None, 3, 3, 3, 3, 3)])
    got = join_demographics(credit, demo).collect()
    assert sorted(r["age"] for r in got) == [1.0, 2.0]
    assert {r["zip5"] for r in got} == {"1"}


def test_impute_fills_nan_but_keeps_exceptions(spark):
    credit = rows.snapshots(spark, [dict(zip5="1", zip9_code=1, bankcard_limit=float("nan"),
                                         bankcard_util=float("nan"), mortgage1_loan_to_value=None)])
    demo = rows.demographics(spark, [("1", 1, None, None, None, None, None)])
    once = impute_numeric(join_demographics(credit, demo))
    (r,) = once.collect()
    assert r["bankcard_limit"] == 0.0 and math.isnan(r["bankcard_util"]) and r["mortgage1_loan_to_value"] is None
    assert r["age"] == 0.0 and r["person_count"] == 0
    (again,) = impute_numeric(once).collect()
    assert tuple(again)[:3] == tuple(r)[:3]


def test_transform_runs_without_python(inputs):
    plan = transform_credit(*inputs)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_delivery_columns_are_carried(spark):
    credit = rows.snapshots(spark, [dict(zip5="1", zip9_code=1, received_at=datetime(2020, 1, 1))], delivery=True)
    demo = rows.demographics(spark, [("1", 1, 1, 1, 1, 1, 1)])
    out = transform_credit(credit.select(*schemas.SNAPSHOT_COLUMNS, "received_at"), demo,
                           rows.geography(spark, [("1", "S", "C")]))
    assert out.columns[-1] == "received_at" and out.columns[:63] == schemas.PROCESSED_COLUMNS
