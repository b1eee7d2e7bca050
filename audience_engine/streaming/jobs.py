"""Streaming versions of the ingest, report, tagging and dictionary jobs.

Every job reads the delivered log files in arrival order, keeps its
progress in a checkpoint folder and can be stopped and restarted at any
point.  Sinks are idempotent: a micro-batch that is replayed after a failure
finds its rows already stored and changes nothing, so the end result is the
same as one batch run over all files.  Event time plays no part in what is
kept: a record that arrives days late still counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience_engine.functions.dates import utc_day
from audience_engine.operators import geo as G
from audience_engine.operators import reports as R
from audience_engine.operators import tagging as TG
from audience_engine.plans.ingest import add_records, load_log, read_log_table
from audience_engine.sources.tables import KeyedTable, path_exists
from audience_engine.streaming.source import FILE_COLUMN, check_batch_files, log_stream

def _start(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
           output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode)
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# -- ingest -------------------------------------------------------------------

def start_log_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                     max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Load delivered files into the keyed log table (one row per log_id)."""
    def handle(batch: DataFrame, epoch: int) -> None:
        load_log(spark, check_batch_files(batch), table_dir)

    return _start(log_stream(spark, source_dir, max_files_per_trigger), checkpoint, handle,
                  available_now=available_now)


# -- running aggregates ---------------------------------------------------------

def _upsert_handler(table: KeyedTable):
    def handle(batch: DataFrame, epoch: int) -> None:
        table.upsert(batch)
    return handle


def _start_by_day(spark: SparkSession, source_dir: str, table: KeyedTable, checkpoint: str, max_files: int,
                  available_now: bool, measures: list[Column], columns: Sequence[str] = ()) -> StreamingQuery:
    """Keep measures per (day, region, city) current, whatever order records arrive in.

    The log table beside the result holds each record once, with only the
    ``columns`` that the measures need.  A batch adds its new records there and recomputes the days it touched, so a replayed batch
    changes nothing and no record is too late.
    """
    log_dir = os.path.join(table.root, "_log")

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = check_batch_files(batch).persist()
        days = [r["day"] for r in batch.select(utc_day("ts").alias("day")).distinct().collect()]
        if days:
            add_records(spark, batch, log_dir)
            touched = read_log_table(spark, log_dir).where(F.col("day").isin(days))
            table.upsert(touched.groupBy("day", "region", "city").agg(*measures))
        batch.unpersist()

    rows = log_stream(spark, source_dir, max_files).select("log_id", "ts", "region", "city", *columns, FILE_COLUMN)
    return _start(rows, checkpoint, handle, available_now=available_now)


def start_region_counts(spark: SparkSession, source_dir: str, table: KeyedTable, checkpoint: str,
                        max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Per (day, region, city) record counts, kept current as files arrive."""
    return _start_by_day(spark, source_dir, table, checkpoint, max_files_per_trigger, available_now,
                         [F.count(F.lit(1)).alias("count")])


def start_ads_kpi_by_day(spark: SparkSession, source_dir: str, table: KeyedTable, checkpoint: str,
                         max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """The eleven KPI measures per (day, region, city); rates are applied on read."""
    return _start_by_day(spark, source_dir, table, checkpoint, max_files_per_trigger, available_now,
                         list(R.kpi_measures()), R.KPI_COLUMNS)


def kpi_report(measures: DataFrame) -> DataFrame:
    """Rates and the group filter over stored running measures."""
    return R.with_rates(measures)


def start_unresolved_cells(spark: SparkSession, source_dir: str, area_dict: DataFrame, table: KeyedTable,
                           checkpoint: str, max_files_per_trigger: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Cells the dictionary cannot answer, with their smallest point.

    Repeated deliveries change neither the cells nor their smallest point, so
    this job needs no de-duplication state at all.
    """
    rows = log_stream(spark, source_dir, max_files_per_trigger).select("longitude", "latitude")
    cells = G.assign_geo_cells(rows).where(F.col(G.CELL).isNotNull())
    resolved = G.resolved_dictionary(area_dict).withColumn("_known", F.lit(True))
    unknown = cells.join(resolved, G.CELL, "left").where(F.col("_known").isNull())
    points = (unknown.groupBy(G.CELL).agg(F.min(F.struct("longitude", "latitude")).alias("p"))
                     .select(G.CELL, F.col("p.longitude").alias("longitude"), F.col("p.latitude").alias("latitude")))
    return _start(points, checkpoint, _upsert_handler(table), "update", available_now)


# -- per-batch jobs -------------------------------------------------------------

def append_new_rows(spark: SparkSession, rows: DataFrame, table_dir: str, key: str = "log_id",
                    partition: str = "day") -> int:
    """Append rows whose key is not stored yet; only the batch's partitions are read."""
    rows = rows.dropDuplicates([key]).persist()
    try:
        parts = [r[0] for r in rows.select(partition).distinct().collect()]
        fresh = rows
        if parts and path_exists(spark, table_dir):
            stored = spark.read.parquet(table_dir).where(F.col(partition).isin(parts)).select(partition, key)
            fresh = rows.join(stored, [partition, key], "left_anti")
        added = fresh.count()
        if added:
            fresh.write.mode("append").partitionBy(partition).parquet(table_dir)
        return added
    finally:
        rows.unpersist()


def start_tag_records(spark: SparkSession, source_dir: str, area_dict: DataFrame, table_dir: str,
                      checkpoint: str, max_files_per_trigger: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Tag records as they arrive and append each record once to the tagged table."""
    def handle(batch: DataFrame, epoch: int) -> None:
        checked = check_batch_files(batch).dropDuplicates(["log_id"])
        tagged = TG.tag_records(checked, area_dict).join(
            checked.select("log_id", utc_day("ts").alias("day")), "log_id")
        append_new_rows(spark, tagged, table_dir)

    return _start(log_stream(spark, source_dir, max_files_per_trigger), checkpoint, handle,
                  available_now=available_now)


def start_dictionary_refresh(spark: SparkSession, source_dir: str, table: KeyedTable, responses: DataFrame,
                             checkpoint: str, max_files_per_trigger: int = 1,
                             available_now: bool = True) -> StreamingQuery:
    """Resolve each batch's missing or failed cells once and upsert them into the dictionary."""
    def handle(batch: DataFrame, epoch: int) -> None:
        points = check_batch_files(batch).select("longitude", "latitude")
        current = table.read().select(F.col(G.CELL).alias("geo_hash"), "area")
        resolved, _ = G.refresh_area_dictionary(points, current, responses)
        resolved = resolved.persist()
        if resolved.limit(1).count():
            table.upsert(resolved)
        resolved.unpersist()

    return _start(log_stream(spark, source_dir, max_files_per_trigger), checkpoint, handle,
                  available_now=available_now)


def read_tagged(spark: SparkSession, table_dir: str) -> DataFrame:
    """The tagged-record table written by :func:`start_tag_records`."""
    return read_log_table(spark, table_dir).select("log_id", "mainId", "ids", "tags")


__all__ = [
    "append_new_rows", "kpi_report", "read_tagged", "start_ads_kpi_by_day",
    "start_dictionary_refresh", "start_log_ingest", "start_region_counts", "start_tag_records",
    "start_hourly_requests", "start_unresolved_cells",
]


def start_hourly_requests(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          lateness: str = "2 hours", max_files_per_trigger: int = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Hourly request counts per city by event time, closed after ``lateness``.

    An hour's row is written once the watermark passes its end; records whose
    hour is already closed are dropped, which is the point of this report:
    a fixed, final number per hour.  Append mode into Parquet files.
    """
    rows = (log_stream(spark, source_dir, max_files_per_trigger)
            .withWatermark("ts", lateness)
            .dropDuplicatesWithinWatermark(["log_id"]))
    hourly = (rows.groupBy(F.window("ts", "1 hour").alias("w"), "city")
                  .agg(F.count_if(F.col("requestmode") == 1).alias("requests"))
                  .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "city",
                          "requests"))
    writer = (hourly.writeStream.outputMode("append").format("parquet")
                    .option("checkpointLocation", checkpoint).option("path", out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
