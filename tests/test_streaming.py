"""Streaming ingestion: restart from the checkpoint, replayed batches, arrival counts."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, rows_of_spark
from zipfolio.operators.enrich import pack_measures
from zipfolio.plans import sql_parts as q
from zipfolio.sources import store as st
from zipfolio.sources.tables import read_credit_snapshots, read_demographics, read_zip_geography
from zipfolio.streaming import deliveries as dl


def test_restart_and_replay_reach_the_same_store(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    credit = read_credit_snapshots(spark, tables)
    cut = credit.select(F.percentile_approx("received_at", 0.5)).first()[0]
    landing = str(tmp_path / "landing")
    # First half of the deliveries arrives, the stream runs and stops.
    credit.where(F.col("received_at") <= cut).write.parquet(f"{landing}/part=1")
    store = st.Store(str(tmp_path / "store"))
    demo, geo = read_demographics(spark, tables), read_zip_geography(spark, tables)
    ckpt = str(tmp_path / "checkpoint")

    def run():
        stream = spark.readStream.schema(credit.schema).option("maxFilesPerTrigger", 2).parquet(f"{landing}/*")
        dl.start_ingest_stream(stream, store, ckpt, demo, geo).awaitTermination()

    run()
    first = st.read_processed(spark, store).count()
    assert first > 0
    # The rest arrives later (restatements of old months included); the stream restarts from its checkpoint.
    credit.where(F.col("received_at") > cut).write.parquet(f"{landing}/part=2")
    run()
    want = duck(tables).sql(q.packed(q.ALL_CURRENT, "year, month")).fetchall()
    assert_same_rows(rows_of_spark(pack_measures(st.read_processed(spark, store))), want)
    # A batch replayed after a failure replaces its own log entry instead of adding to it.
    logged = dl.read_raw_log(spark, store)
    batch0 = logged.where(F.col("batch") == 0).drop("batch", "year", "month")
    # The replayed batch comes from its source files, not from the log it overwrites.
    batch0 = spark.createDataFrame(batch0.collect(), batch0.schema)
    dl.upsert_batch(store, demo, geo)(batch0, 0)
    assert_same_rows(rows_of_spark(pack_measures(st.read_processed(spark, store))), want)
    reports = st.read_report_csv_all(spark, store)
    assert reports.count() == duck(tables).sql(f"SELECT count(*) FROM {q.MULTI_REPORT}").fetchall()[0][0]


def test_restating_one_area_rewrites_one_bucket(spark, data_root, tmp_path):
    tables, store = f"{data_root}/sf0.001", st.Store(str(tmp_path))
    demo, geo = read_demographics(spark, tables), read_zip_geography(spark, tables)
    credit = read_credit_snapshots(spark, tables)
    upsert = dl.upsert_batch(store, demo, geo)
    upsert(credit, 0)
    before = {p: p.read_bytes() for p in (tmp_path / "processed").rglob("*.parquet")}
    area = st.read_processed(spark, store).where("month = 6").first().zip9_code
    late = credit.where((F.col("zip9_code") == area) & (F.col("source_file") == "zip9_coded_201906_pv.csv")).limit(1)
    upsert(late.withColumns({"bankcard_limit": F.lit(7.0), "received_at": F.expr("timestamp_ntz'2030-01-01'")}), 1)
    after = {p: p.read_bytes() for p in (tmp_path / "processed").rglob("*.parquet")}
    assert len({p.parent for p in before.keys() ^ after.keys()}) == 1 and all(after[p] == before[p] for p in before.keys() & after.keys())
    stored = st.read_processed(spark, store).where((F.col("month") == 6) & (F.col("zip9_code") == area)).collect()
    assert {r.bankcard_limit for r in stored} == {7.0}
    # Only the bucket's folders of the log are read.
    raw = dl.read_raw_log(spark, store).where("year = 2019 and month = 6 and bucket = 1")
    assert "PartitionFilters: [isnotnull(year" in raw._jdf.queryExecution().toString()


def test_a_backlog_of_small_files_is_taken_in_few_batches(spark, data_root, tmp_path):
    tables, store = f"{data_root}/sf0.001", st.Store(str(tmp_path / "store"))
    credit, landing = read_credit_snapshots(spark, tables), str(tmp_path / "landing")
    credit.repartition(6).write.parquet(landing)
    stream = dl.read_delivery_stream(spark, landing, bytes_per_batch=1 << 30)
    dl.start_ingest_stream(stream, store, str(tmp_path / "checkpoint"), read_demographics(spark, tables),
                           read_zip_geography(spark, tables)).awaitTermination()
    assert [r.batch for r in dl.read_raw_log(spark, store).select("batch").distinct().collect()] == [0]
    # Each bucket is one file, however many tasks took part.
    folders = [p.parent for p in (tmp_path / "store" / "processed").rglob("*.parquet")]
    assert len(folders) == len(set(folders)) > 0
