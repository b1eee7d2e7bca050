"""Failures, late deliveries and odd values that stored results must survive."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from audience_engine.functions.areas import business_areas
from audience_engine.operators.skew import fits_broadcast, lookup_join
from audience_engine.plans import ingest, reports
from audience_engine.session import work_dir
from audience_engine.sources.tables import ADLOG_SCHEMA, KeyedTable, SchemaMismatch
from audience_engine.streaming import jobs as J
from audience_engine.streaming import profiles as SP
from tests.conftest import no_broadcast, rows_of
from tests.test_streaming_units import UTC, _log_rows


def test_table_is_written_again_after_a_failed_write(spark):
    table = KeyedTable(spark, work_dir(spark, "failing"), ["k"])
    table.replace(spark.createDataFrame([(1, "a")], "k long, v string"))
    broken = spark.range(4).select(F.col("id").alias("k"), F.when(F.col("id") == 3, F.raise_error(F.lit("made to fail")))
                                   .otherwise("x").cast("string").alias("v"))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(broken)
    assert table.read().count() == 1
    table.upsert(spark.createDataFrame([(2, "b")], "k long, v string"))
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b")]


def test_every_delivered_file_is_checked(spark):
    folder = os.path.join(work_dir(spark, "delivery"), "with space")
    rows = _log_rows(spark, [(1, dt.datetime(2026, 11, 2, tzinfo=UTC), "i", None, None, 1, "C")])
    rows.write.parquet(folder)
    table = work_dir(spark, "log")
    assert ingest.load_log(spark, spark.read.parquet(folder), table) == 1
    rows.drop("imei").write.mode("append").parquet(folder)
    other = work_dir(spark, "log")
    with pytest.raises(SchemaMismatch, match="imei"):
        ingest.load_log(spark, spark.read.schema(ADLOG_SCHEMA).parquet(folder), other)
    assert ingest.read_log_table(spark, other) is None
    with pytest.raises(Exception, match="imei"):
        J.start_log_ingest(spark, folder, other, work_dir(spark, "progress"), max_files_per_trigger=9).awaitTermination()
    assert ingest.read_log_table(spark, other) is None


def test_dated_reports_of_empty_days_and_own_columns(spark):
    out = work_dir(spark, "reports")
    log = _log_rows(spark, [(1, dt.datetime(2026, 11, 2, 3, tzinfo=UTC), "i", None, None, 1, "C")]).withColumn("appname", F.lit("app"))
    apps = reports.DailyReport("apps", lambda rows: rows.groupBy("appname").count(), ["appname"], ["appname"])
    paths = reports.run_daily_reports(spark, log, out, "2026-11-02", [*reports.default_daily_reports(), apps])
    assert [r["count"] for r in spark.read.parquet(paths["apps"]).collect()] == [1]
    rejected = paths["report_data_region"] + "_rejected"
    assert spark.read.parquet(rejected).count() == 1
    reports.run_daily_reports(spark, log.where("false"), out, "2026-11-02")
    assert spark.read.parquet(rejected).count() == 0
    reports.run_daily_reports(spark, log, out, "2026-11-03")
    assert spark.read.parquet(paths["report_data_region"]).count() == 0


def test_streams_count_records_in_any_order_of_arrival(spark):
    source, progress = work_dir(spark, "incoming"), work_dir(spark, "progress")
    counts = KeyedTable(spark, work_dir(spark, "counts"), ["day", "region", "city"])
    state = work_dir(spark, "people")
    days = [dt.datetime(2026, 11, d, 9, tzinfo=UTC) for d in (9, 2, 5)]
    for k, day in enumerate(days):
        rows = _log_rows(spark, [(k, day, f"i{k}", None, "x", 1, "C"), (9, days[0], "i9", None, "x", 1, "C")])
        rows.coalesce(1).write.mode("append").parquet(source)
        J.start_region_counts(spark, source, counts, progress).awaitTermination()
        SP.start_profile_refresh(spark, source, None, state, progress + "-people").awaitTermination()
    assert sorted((r["day"].day, r["count"]) for r in counts.read().collect()) == [(2, 1), (5, 1), (9, 2)]
    people = {r["mainId"]: r["tags"] for r in SP.profiles_of(SP.ProfileState(spark, state)).collect()}
    assert people == {i: "CNC:1,KWx:1" for i in ("i0", "i1", "i2", "i9")}


def test_text_after_a_response_makes_it_malformed(spark):
    body = '{"regeocode":{"addressComponent":{"businessAreas":[{"name":"x"},{"name":"y"}]}}}'
    df = spark.createDataFrame([(body,), (body + "xyz",), (body + "}",), ("{",), (None,)], "b string")
    assert [r[0] for r in df.select(business_areas("b")).collect()] == ["x,y", "", "", "", ""]


def test_join_takes_any_threshold_and_spreads_rows_without_key(spark):
    facts = spark.range(4000).select(F.when(F.col("id") % 4 == 0, F.col("id")).alias("k"), "id")
    lookup = spark.range(4000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    want = rows_of(facts.join(lookup, "k", "left"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64MB")
    try:
        assert fits_broadcast(lookup)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    with no_broadcast(spark):
        joined = lookup_join(facts, lookup, "k")
        assert joined.columns == ["k", "id", "v"] and rows_of(joined) == want
        parts = joined.where("k is null").groupBy(F.spark_partition_id()).count().collect()
        assert len(parts) > 1 or spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
