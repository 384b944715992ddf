"""Explorer profiles and filters against brute force over the collected rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests import rows
from zipfolio.operators import explore as ex
from zipfolio.operators.report import unpivot_first_row
from zipfolio.plans import explore as jobs
from zipfolio.plans import monthly
from zipfolio import schemas


@pytest.fixture(scope="module")
def report(spark, data_root):
    return monthly.monthly_report(spark, f"{data_root}/sf0.01").cache()


def test_filter_kinds_brute_force(report):
    data = report.collect()
    got = {r["column_name"]: (r["n_distinct"], r["kind"]) for r in ex.filter_kinds(report).collect()}
    for f in report.schema.fields:
        n = len({r[f.name] for r in data if r[f.name] is not None})
        kind = "categorical" if n < 10 else ("numeric" if f.dataType.typeName() in ("double", "long") else "text")
        assert got[f.name] == (n, kind)


def test_categorical_threshold(spark):
    df = spark.createDataFrame([(i % 9, i % 10) for i in range(50)], "nine int, ten int")
    got = {r["column_name"]: r["kind"] for r in ex.filter_kinds(df).collect()}
    assert got == {"nine": "categorical", "ten": "numeric"}


def test_ranges_brute_force(report):
    data = report.collect()
    got = {r["column_name"]: r for r in ex.numeric_ranges(report).collect()}
    assert list(got) == schemas.REPORT_METRICS
    for c in schemas.REPORT_METRICS:
        vals = [float(r[c]) for r in data if r[c] is not None]
        assert got[c]["min_value"] == min(vals) and got[c]["max_value"] == max(vals)
        assert math.isclose(got[c]["step"], (max(vals) - min(vals)) / 100)


def test_distinct_values_count_null(report):
    got = {r["value"]: r["n_rows"] for r in ex.distinct_values(report, "state").collect()}
    data = [r["state"] for r in report.collect()]
    assert got == {v: data.count(v) for v in set(data)}


def test_select_metric_rejects_other_names(report):
    with pytest.raises(ValueError):
        jobs.choose_metric(report, "covered_major_cities")
    with pytest.raises(ValueError):
        jobs.choose_metric(report, "no_such_column")
    assert jobs.choose_metric(report, "zip9_code_count").schema["value"].dataType.typeName() == "double"


def test_filters_on_invented_rows(spark):
    # invented rows: a null in every column, a non-ASCII city
    df = spark.createDataFrame(
        [("a", 1.0, dt.datetime(2019, 6, 1, 0, 0), "SØNDERMARK"), ("b", 5.0, dt.datetime(2019, 9, 30, 0, 0), "Newport"),
         ("c", 9.0, dt.datetime(2019, 9, 30, 0, 1), "Oslo"), (None, None, None, None)],
        "k string, x double, t timestamp_ntz, city string")
    keys = lambda d: sorted(r["k"] or "-" for r in d.collect())
    assert keys(ex.filter_categorical(df, "k", ["a", None])) == ["-", "a"]
    assert keys(ex.filter_categorical(df, "k", None)) == ["-", "a", "b", "c"]
    assert keys(ex.filter_numeric_range(df, "x", 1, 5)) == ["a", "b"]
    assert keys(ex.filter_numeric_range(df, "x")) == ["a", "b", "c"]
    assert keys(ex.filter_date_range(df, "t", "2019-06-01", "2019-09-30")) == ["a", "b"]
    assert keys(ex.filter_date_range(df, "t", "2019-06-01", None)) == ["-", "a", "b", "c"]
    assert keys(ex.filter_text(df, "city", "port|søn")) == ["a", "b"]
    assert keys(ex.filter_text(df, "city", "")) == ["-", "a", "b", "c"]


def test_coerce_datetimes(spark):
    df = spark.createDataFrame(
        [("10001", "2019-05-05 04:51:00", "2019-05-05", "2019-05-05 x"), ("40547", None, "2020-01-31", "2019-01-01")],
        "zip string, ts string, d string, bad string")
    out = ex.coerce_datetimes(df)
    types = {f.name: f.dataType.typeName() for f in out.schema.fields}
    assert types == {"zip": "string", "ts": "timestamp_ntz", "d": "timestamp_ntz", "bad": "string"}
    assert out.first()["ts"] == dt.datetime(2019, 5, 5, 4, 51)


def test_explore_profiles_on_remaining_rows(report):
    f = [ex.ColumnFilter("person_count_total", (50, 100000), "numeric"), ex.ColumnFilter("state", None, "categorical")]
    out = ex.explore(report, f)
    left = report.where(F.col("person_count_total").between(50, 100000))
    assert f[1].profile["n_distinct"] == left.where(F.col("state").isNotNull()).select("state").distinct().count()
    assert out.count() == left.count()
    assert ex.explore(report, []).count() == report.count()


def test_unpivot_first_row(report):
    got = [(r["variable"], r["value"]) for r in unpivot_first_row(report).collect()]
    top = report.orderBy(F.col("zip5").asc_nulls_first(), F.col("state").asc_nulls_first()).first()
    assert [v for v, _ in got] == schemas.REPORT_COLUMNS
    for (v, text), c in zip(got, schemas.REPORT_COLUMNS):
        assert text == (None if top[c] is None else str(top[c]))


def test_processed_column_profile_brute_force(spark, data_root):
    from zipfolio.plans.audits import processed_column_profile
    from zipfolio.plans.inputs import processed_as_delivered

    tables = f"{data_root}/odd"
    data = processed_as_delivered(spark, tables, 2019, 4).collect()
    got = {r["column_name"]: r for r in processed_column_profile(spark, tables).collect()}
    assert list(got) == schemas.PROCESSED_COLUMNS
    numeric = {f.name for f in processed_as_delivered(spark, tables, 2019, 4).schema.fields
               if f.dataType.typeName() in ("double", "integer", "long")}
    for c in schemas.PROCESSED_COLUMNS:
        vals = [r[c] for r in data]
        present = [v for v in vals if v is not None]
        r = got[c]
        assert (r["n_rows"], r["n_null"]) == (len(vals), len(vals) - len(present))
        nan = [v for v in present if isinstance(v, float) and math.isnan(v)]
        plain = [v for v in present if not (isinstance(v, float) and math.isnan(v))]
        assert r["n_distinct"] == len(set(plain)) + (1 if nan else 0)
        if c in numeric:
            assert r["n_zero"] == sum(1 for v in plain if v == 0)
            if present:
                assert r["min_value"] == min(plain)
                assert (math.isnan(r["max_value"]) if nan else r["max_value"] == max(plain))
        else:
            assert r["n_zero"] is None and r["min_value"] is None
