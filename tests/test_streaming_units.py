"""Streaming building blocks on small built inputs: replays and late records."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from audience_engine.plans.ingest import read_log_table
from audience_engine.session import work_dir
from audience_engine.sources.tables import ADLOG_SCHEMA, KeyedTable
from audience_engine.streaming import jobs as J
from audience_engine.streaming import profiles as SP

UTC = dt.timezone.utc


def _log_rows(spark, rows):
    """Ad-log rows from (log_id, ts, imei, mac, keywords, requestmode, city); other columns NULL."""
    base = spark.createDataFrame(rows, "log_id long, ts timestamp, imei string, mac string, keywords string, "
                                       "requestmode long, city string")
    cols = []
    for f in ADLOG_SCHEMA.fields:
        if f.name in base.columns:
            cols.append(F.col(f.name).cast(f.dataType))
        elif f.name == "recv_ts":
            cols.append(F.col("ts").alias("recv_ts"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return base.select(*cols)


def test_replayed_epoch_is_not_counted_twice(spark):
    t = dt.datetime(2026, 11, 2, 10, tzinfo=UTC)
    first = _log_rows(spark, [(1, t, "i1", "m1", "x", 1, "C"), (2, t, None, "m2", "y", 1, "C")])
    second = _log_rows(spark, [(3, t, "i2", "m1", "x", 1, "C"), (4, t, "i3", "m2", "z", 1, "C")])
    state = SP.ProfileState(spark, work_dir(spark, "profile-state"))
    SP.apply_batch(spark, state, 0, first, None)
    SP.apply_batch(spark, state, 1, second, None)
    once = sorted(SP.profiles_of(state).collect())
    SP.apply_batch(spark, state, 1, second, None)
    assert sorted(SP.profiles_of(state).collect()) == once
    # i1, i2 and m1 are one person (m1 links them); i3 and m2 another.
    got = dict((r["mainId"], r["tags"]) for r in once)
    assert got == {"i1": "CNC:2,KWx:2", "i3": "CNC:2,KWy:1,KWz:1"}


def test_running_counts_store_only_the_columns_they_need(spark):
    scratch = work_dir(spark, "by-day")
    src = os.path.join(scratch, "incoming")
    t = dt.datetime(2026, 11, 2, 10, tzinfo=UTC)
    table = KeyedTable(spark, os.path.join(scratch, "counts"), ["day", "region", "city"])
    for rows in ([(1, t, "i1", "m1", "x", 1, "C"), (1, t, "i1", "m1", "x", 1, "C")],
                 [(1, t, "i1", "m1", "x", 1, "C"), (2, t, "i2", "m2", "y", 1, "C")]):
        _log_rows(spark, rows).write.mode("append").parquet(src)
        J.start_region_counts(spark, src, table, os.path.join(scratch, "ckpt"), 100).awaitTermination()
    assert [(r["city"], r["count"]) for r in table.read().collect()] == [("C", 2)]
    assert set(read_log_table(spark, os.path.join(table.root, "_log")).columns) == {"log_id", "ts", "day", "region", "city"}


def test_hourly_counts_close_hours_and_drop_later_records(spark):
    scratch = work_dir(spark, "hourly")
    src = os.path.join(scratch, "incoming")
    def h(hour, minute=0):
        return dt.datetime(2026, 11, 2, hour, minute, tzinfo=UTC)

    waves = [
        [(1, h(9, 10), "a", None, None, 1, "C"), (2, h(9, 20), "b", None, None, 1, "C")],
        [(3, h(12, 30), "c", None, None, 1, "C")],
        [(4, h(9, 40), "d", None, None, 1, "C"), (5, h(15, 5), "e", None, None, 1, "C")],
    ]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for rows in waves:
        _log_rows(spark, rows).coalesce(1).write.mode("append").parquet(src)
        J.start_hourly_requests(spark, src, out, ckpt, lateness="2 hours").awaitTermination()
    got = {(r["hour_start"].hour, r["requests"]) for r in spark.read.parquet(out).collect()}
    # Hour 9 closed once the watermark passed 10:00, so the 9:40 record arriving later is dropped.
    assert (9, 2) in got
    assert all(hour != 9 or n == 2 for hour, n in got)
