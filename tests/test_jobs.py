"""Stored jobs: dated reports, reruns, rejects, missing tables and keyed ingest."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from audience_engine.plans import ingest as I
from audience_engine.plans import result_sql
from audience_engine.plans import reports as P
from audience_engine.session import work_dir
from audience_engine.sources.tables import ADLOG_SCHEMA, SchemaMismatch, read_dated_report
from tests.conftest import duckdb_rows, rows_of


@pytest.mark.parametrize("name", ["daily_reports", "region_count_report", "ingest_ad_log"])
def test_job_matches_sql(spark, odd_dir, name):
    df = getattr(P if name != "ingest_ad_log" else I, name)(spark, odd_dir)
    assert rows_of(df) == duckdb_rows(odd_dir, result_sql(name))


def test_missing_log_writes_nothing(spark, tmp_path):
    out = work_dir(spark, "missing")
    assert P.run_daily_reports(spark, None, out, "2026-11-02") is None
    assert not os.path.exists(out.replace("file:", ""))
    assert P.daily_reports(spark, str(tmp_path)).count() == 0


def test_rerun_replaces_only_that_date(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/adlog.parquet")
    out = work_dir(spark, "dated")
    P.run_daily_reports(spark, log, out, "2026-11-02")
    P.run_daily_reports(spark, log, out, "2026-11-03")
    first = rows_of(read_dated_report(spark, os.path.join(out, "report_ads_region")))
    P.run_daily_reports(spark, log, out, "2026-11-03")
    assert rows_of(read_dated_report(spark, os.path.join(out, "report_ads_region"))) == first
    counts = read_dated_report(spark, os.path.join(out, "report_data_region"))
    assert {str(r[0]) for r in counts.select("report_date").distinct().collect()} == {"2026-11-02", "2026-11-03"}
    stored = counts.where(F.col("report_date") == "2026-11-02").agg(F.sum("count")).first()[0]
    rejected = read_dated_report(spark, os.path.join(out, "report_data_region_rejected"), "2026-11-02",
                                 schema=counts.schema)
    day = log.where(F.to_date("ts") == "2026-11-02").select("log_id").distinct().count()
    assert stored + (rejected.agg(F.sum("count")).first()[0] or 0) == day


def test_ingest_rejects_retyped_column(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/adlog.parquet").withColumn("client", F.col("client").cast("string"))
    out = work_dir(spark, "bad-ingest")
    with pytest.raises(SchemaMismatch):
        I.load_log(spark, log, out)
    assert I.read_log_table(spark, out) is None
    with pytest.raises(SchemaMismatch):
        I.load_log(spark, spark.read.parquet(f"{sf_small}/adlog.parquet").drop("ip"), out)


def test_ingest_in_parts_equals_whole(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/adlog.parquet")
    out = work_dir(spark, "parts")
    I.load_log(spark, log.where(F.col("log_id") % 3 == 0), out)
    I.load_log(spark, log, out)
    assert I.load_log(spark, log, out) == 0
    stored = I.read_log_table(spark, out).select(*ADLOG_SCHEMA.fieldNames())
    assert rows_of(stored) == rows_of(log.dropDuplicates(["log_id"]))


def test_daily_reports_over_keyed_log_table(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/adlog.parquet")
    table = work_dir(spark, "keyed-log")
    I.load_log(spark, log, table)
    keyed = I.read_log_table(spark, table)
    plan = P.records_on(keyed, "2026-11-04", ["region"], unique=True)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "Exchange" not in plan
    raw_out, keyed_out = work_dir(spark, "raw-daily"), work_dir(spark, "keyed-daily")
    P.run_daily_reports(spark, log, raw_out, "2026-11-04")
    P.run_daily_reports(spark, keyed, keyed_out, "2026-11-04", unique=True)
    def stored(out, name):
        try:
            return rows_of(read_dated_report(spark, os.path.join(out, name)))
        except Exception as exc:
            # A report with no rows for the day leaves only the commit marker.
            assert "UNABLE_TO_INFER_SCHEMA" in str(exc)
            return []

    assert stored(raw_out, "report_data_region")
    for name in ("report_data_region", "report_ads_region"):
        assert stored(raw_out, name) == stored(keyed_out, name)
