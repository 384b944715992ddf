"""Loading months into the processed store: statuses, save modes, report CSVs and read-back."""

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.compare import assert_same_rows, duck, rows_of_spark, shuffles
from zipfolio import schemas
from zipfolio.operators.enrich import pack_measures
from zipfolio.operators.snapshots import dedup_snapshots, for_period
from zipfolio.plans import ingest, monthly
from zipfolio.plans.inputs import current_rows
from zipfolio.plans.sql_parts import ALL_CURRENT
from zipfolio.sources import csv_files
from zipfolio.sources import store as st
from zipfolio.sources.tables import read_credit_snapshots, read_demographics, read_zip_geography


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def _processed_counts(tables):
    sql = f"SELECT year, month, count(*) FROM {ALL_CURRENT} GROUP BY year, month"
    return {(y, m): n for y, m, n in duck(tables).sql(sql).fetchall()}


def test_backfill_statuses_and_counts(spark, tables, tmp_path):
    root = str(tmp_path / "store")
    got = {r["month"]: (r["status"], r["rows_written"]) for r in ingest.backfill_year(spark, tables, store_root=root).collect()}
    counts = _processed_counts(tables)
    for m in range(1, 13):
        if (2019, m) in counts:
            assert got[m] == ("written", counts[(2019, m)])
        else:
            assert got[m] == ("missing", 0)
    # The store equals loading each month on its own, and every written month has one report.
    store = st.Store(root)
    for m in (4, 9):
        one = str(tmp_path / f"one-{m}")
        ingest.ingest_month(spark, tables, 2019, m, "errorifexists", one)
        a = rows_of_spark(st.read_processed_month(spark, store, 2019, m))
        b = rows_of_spark(st.read_processed_month(spark, st.Store(one), 2019, m))
        assert_same_rows(a, b)
    reports = st.read_report_csv_all(spark, store)
    assert {r["month"] for r in reports.select("month").distinct().collect()} == {m for (y, m) in counts if y == 2019}
    # Running again with ignore skips every stored month and writes nothing twice.
    again = {r["month"]: r["status"] for r in ingest.backfill_year(spark, tables, mode="ignore", store_root=root).collect()}
    assert all(again[m] == "skipped" for (y, m) in counts if y == 2019)
    assert st.read_processed(spark, store).where(F.col("year") == 2019).count() == sum(
        n for (y, m), n in counts.items() if y == 2019)


def test_save_modes_touch_one_month(spark, tables, tmp_path):
    got = {(r["mode"], r["month"]): (r["outcome"], r["rows_stored"])
           for r in ingest.save_month_with_mode(spark, tables, work_root=str(tmp_path)).collect()}
    counts = _processed_counts(tables)
    n4, n5, n6 = counts[(2019, 4)], counts[(2019, 5)], counts[(2019, 6)]
    for mode in st.SAVE_MODES:
        assert got[(mode, 4)] == ("untouched", n4)
        assert got[(mode, 6)] == ("written", n6)
    assert got[("errorifexists", 5)] == ("error", n5)
    assert got[("overwrite", 5)] == ("replaced", n5)
    assert got[("append", 5)] == ("appended", 2 * n5)
    assert got[("ignore", 5)] == ("ignored", n5)


def test_empty_overwrite_clears_the_month(spark, tables, tmp_path):
    store = st.Store(str(tmp_path))
    ingest.ingest_month(spark, tables, 2019, 4, "overwrite", store.root)
    empty = spark.createDataFrame([], schemas.PROCESSED_SCHEMA)
    assert st.write_month(empty, store, 2019, 4, "overwrite") == "replaced"
    assert st.read_processed_month(spark, store, 2019, 4).count() == 0


def test_errorifexists_fails_on_existing_month(spark, tables, tmp_path):
    ingest.ingest_month(spark, tables, 2019, 4, "errorifexists", str(tmp_path))
    with pytest.raises(FileExistsError):
        ingest.ingest_month(spark, tables, 2019, 4, "errorifexists", str(tmp_path))


def test_report_csv_round_trip(spark, tables, tmp_path):
    got = ingest.write_report_csv(spark, tables, store_root=str(tmp_path))
    assert got.columns == schemas.REPORT_COLUMNS + ["year", "month"]
    for m in (4, 5):
        want = rows_of_spark(monthly.monthly_report(spark, tables, 2019, m))
        part = rows_of_spark(got.where(F.col("month") == m).drop("year", "month"))
        assert_same_rows(part, want, tol=0)
    files = list((tmp_path / "reports" / "year=2019" / "month=5").glob("*.csv"))
    assert len(files) == 1
    lines = files[0].read_text().splitlines()
    assert lines[0].split(",")[:2] == ["zip5", "state"]
    zips = [line.split(",")[0] for line in lines[1:]]
    assert zips == sorted(zips, key=lambda z: (z != "", z))


def test_test_run_leaves_store_alone(spark, tables, tmp_path):
    real = st.Store(str(tmp_path / "real"))
    ingest.ingest_month(spark, tables, 2019, 4, "overwrite", real.root)
    before = st.read_processed_month(spark, real, 2019, 4).count()
    sample = ingest.test_run_month(spark, tables, n=50, test_root=str(tmp_path / "test"))
    assert sample.count() <= 50
    assert st.read_processed_month(spark, real, 2019, 4).count() == before


def test_list_periods_labels(spark, tables, tmp_path):
    got = {(r["year"], r["month"], r["label"]) for r in ingest.list_periods(spark, tables, str(tmp_path)).collect()}
    assert ("2019", "04") in {tuple(label.split("/")) for _, _, label in got}
    assert all(label == f"{y:04d}/{m:02d}" for y, m, label in got)


def test_csv_backfill_isolates_a_corrupt_month(spark, tables, tmp_path):
    from zipfolio.sources import csv_files
    from zipfolio.sources.tables import read_credit_snapshots, read_demographics, read_zip_geography
    from zipfolio.operators.snapshots import for_period

    credit = read_credit_snapshots(spark, tables)
    inbox = tmp_path / "inbox"
    for m in (4, 5, 6):
        rows = for_period(credit, 2019, m).select(*schemas.SNAPSHOT_COLUMNS)
        csv_files.write_csv(rows, str(inbox / f"zip9_coded_2019{m:02d}_pv.csv"))
    # Made-up corruption: one delivery of June gets a row with text in a numeric column.
    bad = ",".join(["12345", "not-a-number"] + ["1"] * 51)
    part = next((inbox / "zip9_coded_201906_pv.csv").glob("part-*.csv"))
    part.write_text(part.read_text() + bad + "\n")
    status = {r["month"]: (r["status"], r["rows_written"]) for r in ingest.backfill_csv(
        spark, str(inbox), read_demographics(spark, tables), read_zip_geography(spark, tables),
        str(tmp_path / "store"), 2019, (3, 4, 5, 6)).collect()}
    assert status[3] == ("missing", 0) and status[6] == ("failed", 0)
    assert status[4][0] == "written" and status[5][0] == "written"
    store = st.Store(str(tmp_path / "store"))
    assert st.read_processed_month(spark, store, 2019, 4).count() == status[4][1] > 0
    assert not st.month_exists(spark, store, 2019, 6)
    (failure,) = st.read_failures(spark, store).collect()
    assert (failure.year, failure.month) == (2019, 6) and failure.reason
    # A test run loads a few rows of each month into a store of its own.
    sampled = ingest.backfill_csv(spark, str(inbox), read_demographics(spark, tables), read_zip_geography(spark, tables),
                                  str(tmp_path / "sample"), 2019, (4, 5), test_rows=20).collect()
    assert [r.status for r in sampled] == ["written"] * 2 and all(0 < r.rows_written <= 25 for r in sampled)
    assert st.read_processed_month(spark, store, 2019, 4).count() == status[4][1]


@pytest.mark.parametrize("parts", [1, 3])
def test_csv_files_keep_every_text(spark, tmp_path, parts):
    from tests import rows

    texts = ["", None, "00501", " 501 ", "a\nb", "a\r\nb\r", 'say "hi"', '"', "\\", 'back\\"slash', "a,b", "É\t"]
    credit = rows.snapshots(spark, [dict(zip5=t, zip9_code=i, bankcard_limit=0.1 + i) for i, t in enumerate(texts)])
    path = str(tmp_path / "zip9_coded_201904_pv.csv")
    csv_files.write_csv(credit.repartition(parts), path)
    got = csv_files.read_credit_csv(spark, path, "FAILFAST").select(*credit.columns)
    assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(credit), key=str)


def test_overwriting_a_stored_month_without_rows_empties_it(spark, tables, tmp_path):
    root, none = str(tmp_path / "store"), read_demographics(spark, tables).where("false")
    ingest.backfill_year(spark, tables, months=(4, 5), store_root=root)
    april = current_rows(spark, tables, 2019, 4)
    (status,) = ingest.backfill_rows(april, none, read_zip_geography(spark, tables), st.Store(root), 2019, (4,)).collect()
    assert (status.status, status.rows_written) == ("written", 0)
    assert {r.month for r in st.stored_periods(spark, st.Store(root)).collect()} == {5}


def test_strict_geography_rejects_unknown_zips(spark):
    from tests import rows
    from zipfolio.operators.enrich import join_geography

    df = rows.snapshots(spark, [dict(zip5="00001", zip9_code=1), dict(zip5="99999", zip9_code=2)])
    geo = rows.geography(spark, [("00001", "AA", "Alpha")])
    assert join_geography(df, geo).count() == 2
    with pytest.raises(ValueError):
        join_geography(df, geo, strict=True)


def test_scan_report_first_load_gives_the_columns(spark, tables, tmp_path):
    got = ingest.scan_report(spark, tables, first_load=True, store_root=str(tmp_path))
    assert got.schema.simpleString() == schemas.REPORT_SCHEMA.simpleString()
    assert got.count() <= 1


def test_report_csv_keeps_every_text(spark, tmp_path):
    store = st.Store(str(tmp_path / "texts"))
    texts = ["", None, "12345\n", ' "quoted" ', "back\\slash", "a,b", "\\", '"', "É"]
    report = spark.createDataFrame([(t, "NY") for t in texts], "zip5 string, state string")
    for f in schemas.REPORT_SCHEMA.fields:
        if f.name not in report.columns:
            report = report.withColumn(f.name, F.lit("x\ny" if f.name == "covered_major_cities" else None).cast(f.dataType))
    st.write_report_csv(report, store, 2019, 4)
    got = st.read_report_csv(spark, store, 2019, 4).collect()
    assert sorted((r.zip5 for r in got), key=str) == sorted(texts, key=str)
    assert {r.covered_major_cities for r in got} == {"x\ny"}


def test_sample_does_not_depend_on_file_splits(spark, data_root):
    from zipfolio.plans.snapshots import sample_snapshots

    samples = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, sample_snapshots(spark, f"{data_root}/sf0.01", 0.05).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and samples[0]


def test_merging_restatements_twice_changes_one_month_once(spark, data_root, tmp_path):
    tables, store = f"{data_root}/sf0.001", st.Store(str(tmp_path / "store"))
    demo, geo = read_demographics(spark, tables), read_zip_geography(spark, tables)
    april = for_period(read_credit_snapshots(spark, tables), 2019, 4)
    first_at = april.select(F.min("received_at").cast("string")).first()[0]
    is_first = F.col("received_at") == F.lit(first_at).cast("timestamp_ntz")
    ingest.ingest_month_rows(dedup_snapshots(april.where(is_first)), demo, geo, store, 2019, 4)
    ingest.ingest_month(spark, tables, 2019, 5, "errorifexists", store.root)
    may = {f.name for f in (tmp_path / "store/processed/year=2019/month=5").iterdir()}
    for _ in range(2):
        ingest.merge_restatements(store, 2019, 4, april.where(~is_first), demo, geo)
        stored = pack_measures(st.read_processed_month(spark, store, 2019, 4))
        assert_same_rows(rows_of_spark(stored), duck(tables).sql(ingest.READ_PROCESSED_MONTH_SQL).fetchall())
        report = st.read_report_csv(spark, store, 2019, 4).select(*schemas.REPORT_COLUMNS)
        assert_same_rows(rows_of_spark(report), duck(tables).sql(ingest.INGEST_MONTH_SQL).fetchall())
    assert {f.name for f in (tmp_path / "store/processed/year=2019/month=5").iterdir()} == may
    # The merge recorded the month as complete, so a resumed backfill leaves it alone.
    resumed = ingest.resume_rows(current_rows(spark, tables, 2019), demo, geo, store, 2019, (4, 5)).collect()
    assert {(r["month"], r["status"]) for r in resumed} == {(4, "already_done"), (5, "already_done")}


def test_a_month_is_written_in_the_files_asked_for(spark, data_root, tmp_path):
    tables, root = f"{data_root}/sf0.001", tmp_path / "store"
    rows = current_rows(spark, tables, 2019).where("month = 4")
    ingest.ingest_month_rows(rows, read_demographics(spark, tables), read_zip_geography(spark, tables), st.Store(str(root)), 2019, 4,
                             num_files=3)
    assert len(list((root / "processed").glob("year=2019/month=4/*.parquet"))) == 3
    assert [p.name for p in (root / "processed").glob("*/month=*")] == ["month=4"]


def test_csv_backfill_shuffles_a_delivery_once_before_its_joins(spark, tmp_path, monkeypatch):
    # Made-up month of two areas, one of them delivered twice.
    areas = rows.snapshots(spark, [dict(zip5="00001", zip9_code=k, bankcard_limit=k) for k in (1, 2, 2)])
    csv_files.write_csv(areas, str(tmp_path / "zip9_coded_201904_pv.csv"), compression="gzip")
    planned, write = [], st.write_months
    monkeypatch.setattr(st, "write_months", lambda df, *a, **k: (planned.append(shuffles(df)), write(df, *a, **k)))
    demographics = rows.demographics(spark, [("00001", k, 40, 2, 3, 1, 0) for k in (1, 2)])
    (april,) = ingest.backfill_csv(spark, str(tmp_path), demographics, rows.geography(spark, [("00001", "NY", "Holtsville")]),
                                   str(tmp_path / "store"), 2019, [4]).collect()
    assert (april.status, april.rows_written) == ("written", 2)
    assert planned[0] <= 5  # identical rows once, then two sides each for demographics and geography
