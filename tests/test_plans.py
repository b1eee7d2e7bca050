"""Physical plan shape: pruned scans, few shuffles, no Python in the row path."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from audience_engine.operators import reports as R
from audience_engine.plans import geo as G
from audience_engine.plans import profiles as PP
from audience_engine.plans import reports as P
from audience_engine.session import work_dir
from audience_engine.sources.tables import read_dated_report


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_report_reads_only_its_columns_and_shuffles_twice(spark, sf_small):
    plan = _plan(P.ads_region_report(spark, sf_small))
    assert plan.count("Exchange hashpartitioning") == 2
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "keywords" not in scan and "imei" not in scan and "sessionid" not in scan


def test_daily_filter_reaches_the_scan(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/adlog.parquet")
    plan = _plan(P.records_on(log, "2026-11-02", ["region"]))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_tagging_and_cells_run_without_python(spark, sf_small):
    for df in (PP.tag_records(spark, sf_small), G.assign_geo_cells(spark, sf_small)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_users_can_add_daily_reports(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/adlog.parquet")
    out = work_dir(spark, "custom-daily")
    channel = P.DailyReport("report_channel_counts", lambda recs: R.region_counts(recs, ("channelid", "adspacetype")),
                            keys=("channelid", "adspacetype"))
    paths = P.run_daily_reports(spark, log, out, "2026-11-05", [*P.default_daily_reports(), channel])
    assert set(paths) == {"report_data_region", "report_ads_region", "report_channel_counts"}
    stored = read_dated_report(spark, os.path.join(out, "report_channel_counts"), "2026-11-05")
    assert stored.where(F.col("channelid").isNull()).count() == 0


def test_scale_settings_bound_shuffle_partitions():
    from audience_engine.session import scale_settings
    big = scale_settings(100 * 2**40, total_cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "20000"
    small = scale_settings(10 * 2**20, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert small["spark.sql.files.maxPartitionBytes"] == str(256 * 2**20)
