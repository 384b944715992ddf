"""Approximate aggregates, sampling and models, checked against exact answers and held-out data."""

import math

import pytest
from pyspark.sql import functions as F

from zipfolio.plans import audits, snapshots
from zipfolio.plans.inputs import processed_current


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_within_bounds(spark, tables):
    exact = {(r["year"], r["month"], r["state"]): r["n"] for r in processed_current(spark, tables)
             .groupBy("year", "month", "state").agg(F.count_distinct("zip9_code").alias("n")).collect()}
    for r in audits.approx_distinct_zip9_by_state(spark, tables).collect():
        n = exact[(r["year"], r["month"], r["state"])]
        est = r["approx_distinct_zip9"]
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_within_rank_bounds(spark, tables):
    groups = {}
    for r in processed_current(spark, tables).select("year", "month", "state", "bankcard_limit").collect():
        groups.setdefault((r["year"], r["month"], r["state"]), []).append(r["bankcard_limit"])
    for r in audits.approx_metric_quantiles(spark, tables).collect():
        vals = sorted(groups[(r["year"], r["month"], r["state"])])
        n = len(vals)
        assert r["n_rows"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_profile_kinds_exact_below_ten(spark, tables):
    p = processed_current(spark, tables).drop("year", "month")
    got = {r["column_name"]: r for r in audits.approx_profile_filter_kinds(spark, tables).collect()}
    exact = p.agg(*[F.count_distinct(c).alias(c) for c in p.columns]).first()
    for c in p.columns:
        n = exact[c]
        assert (got[c]["kind"] == "categorical") == (n < 10)
        assert got[c]["approx_distinct"] == n if n < 10 else abs(got[c]["approx_distinct"] - n) <= 0.05 * n


def test_sample_is_reproducible_subset(spark, tables):
    a = snapshots.sample_snapshots(spark, tables, 0.01, seed=5)
    b = snapshots.sample_snapshots(spark, tables, 0.01, seed=5)
    ra, rb = sorted(map(str, a.collect())), sorted(map(str, b.collect()))
    assert ra == rb
    n = spark.read.parquet(f"{tables}/credit_snapshots.parquet").count()
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(len(ra) - 0.01 * n) <= 4 * sd
    whole = spark.read.parquet(f"{tables}/credit_snapshots.parquet")
    assert a.exceptAll(whole).count() == 0
