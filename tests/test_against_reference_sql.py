"""Every job with reference SQL returns the same rows as DuckDB running that SQL over the same tables."""

import pytest

from tests.compare import assert_same_rows, duck, rows_of_spark
from zipfolio.plans import audits, explore, history, ingest, monthly, snapshots

JOBS = {
    "transform_month": monthly.transform_month,
    "monthly_report": monthly.monthly_report,
    "sort_report": monthly.sort_report,
    "preview_report": monthly.preview_report,
    "multi_month_report": monthly.multi_month_report,
    "state_report": monthly.state_report,
    "reconcile_tables": monthly.reconcile_tables,
    "restated_report_changes": monthly.restated_report_changes,
    "ingest_month": ingest.ingest_month,
    "scan_report": ingest.scan_report,
    "read_processed_month": ingest.read_processed_month,
    "write_processed_month": ingest.write_processed_month,
    "test_run_month": ingest.test_run_month,
    "list_periods": ingest.list_periods,
    "dedup_snapshots": snapshots.dedup_snapshots,
    "join_demographics": snapshots.join_demographics,
    "impute_numeric": snapshots.impute_numeric,
    "count_mortgages": snapshots.count_mortgages,
    "count_home_equity": snapshots.count_home_equity,
    "flag_loan_consistency": snapshots.flag_loan_consistency,
    "join_geography": snapshots.join_geography,
    "filter_keys": snapshots.filter_keys,
    "filter_date_range": snapshots.filter_date_range,
    "scan_periods": snapshots.scan_periods,
    "scan_demographics": snapshots.scan_demographics,
    "scan_zip_geography": snapshots.scan_zip_geography,
    "scan_credit_snapshots": snapshots.scan_credit_snapshots,
    "zip5_format_audit": snapshots.zip5_format_audit,
    "duplicate_key_audit": snapshots.duplicate_key_audit,
    "zip9_churn": snapshots.zip9_churn,
    "unmatched_demographics_audit": snapshots.unmatched_demographics_audit,
    "quarantine_summary": snapshots.quarantine_summary,
    "quarantine_snapshots": snapshots.quarantine_snapshots,
    "restatement_audit": snapshots.restatement_audit,
    "repair_quarantine": snapshots.repair_quarantine,
    "measure_drift": snapshots.measure_drift,
    "zip9_presence_history": snapshots.zip9_presence_history,
    "report_as_of_month": history.report_as_of_month,
    "zip_reassignments": history.zip_reassignments,
    "filter_text": explore.filter_text,
    "filter_numeric_range": explore.filter_numeric_range,
    "filter_categorical": explore.filter_categorical,
    "semi_join_region": explore.semi_join_region,
    "select_metric": explore.select_metric,
    "profile_distinct_values": explore.profile_distinct_values,
    "explore_report": explore.explore_report,
    "region_totals": audits.region_totals,
    "unknown_zip_audit": audits.unknown_zip_audit,
    "loan_consistency_summary": audits.loan_consistency_summary,
    "loan_slot_histogram": audits.loan_slot_histogram,
    "homebuyer_rate_by_state": audits.homebuyer_rate_by_state,
    "zero_weight_zips": audits.zero_weight_zips,
    "top_zips_by_metric": audits.top_zips_by_metric,
    "month_over_month_report": audits.month_over_month_report,
}
ORDERED = {"sort_report", "preview_report"}
MODULES = {"audits": audits, "explore": explore, "history": history, "ingest": ingest, "monthly": monthly, "snapshots": snapshots}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, name, dataset):
    tables = f"{data_root}/{dataset}"
    got = rows_of_spark(JOBS[name](spark, tables))
    module = JOBS[name].__module__.rsplit(".", 1)[-1]
    sql = getattr(MODULES[module], f"{name.upper()}_SQL")
    want = duck(tables).sql(sql).fetchall()
    # Averages are rounded to 3 decimals; summation order may move an exact half by one unit.  Distances are estimates.
    assert_same_rows(got, want, tol=0.01 if name == "measure_drift" else 1.01e-3 if "report" in name or name in (
        "ingest_month", "scan_report", "select_metric", "filter_numeric_range", "filter_categorical",
        "semi_join_region", "explore_report", "region_totals", "zero_weight_zips", "top_zips_by_metric",
        "month_over_month_report", "reconcile_tables", "restated_report_changes") else 1e-9, ordered=name in ORDERED)


def test_every_reference_statement_has_a_job():
    consts = {f"{n[:-4].lower()}" for m in MODULES.values() for n in dir(m) if n.endswith("_SQL")}
    assert consts == set(JOBS)


@pytest.mark.parametrize("name", ["restatement_audit", "filter_date_range", "scan_periods", "dedup_snapshots"])
def test_timestamps_do_not_depend_on_session_zone(spark, data_root, name):
    tables = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of_spark(JOBS[name](spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    module = JOBS[name].__module__.rsplit(".", 1)[-1]
    assert_same_rows(got, duck(tables).sql(getattr(MODULES[module], f"{name.upper()}_SQL")).fetchall())
