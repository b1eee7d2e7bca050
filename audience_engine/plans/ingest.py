"""Loading delivered ad-log files into the keyed log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.dates import utc_day
from audience_engine.session import work_dir
from audience_engine.sources.tables import (
    ADLOG_SCHEMA, check_files, check_schema, path_exists, require_table,
)

DAY = "day"
FILES_PER_DAY = 4


def read_log_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The keyed log table at ``table_dir``, or ``None`` before the first load."""
    if not path_exists(spark, table_dir):
        return None
    return spark.read.parquet(table_dir)


def load_log(spark: SparkSession, delivered: DataFrame, table_dir: str) -> int:
    """Upsert delivered rows into the log table keyed by ``log_id``; returns rows added.

    The declared schema is checked before anything is written.
    """
    check_files(spark, delivered.inputFiles(), ADLOG_SCHEMA)
    return add_records(spark, check_schema(delivered, ADLOG_SCHEMA), table_dir)


def add_records(spark: SparkSession, records: DataFrame, table_dir: str) -> int:
    """Store the rows whose ``log_id`` isn't there yet, each record once; returns rows added.

    Rows have ``log_id``, ``ts`` and whatever else is to be kept.  The table is
    partitioned by event day; copies of a record share their event time, so
    a repeated delivery can only collide within its own day and the check
    against stored ids reads only the days present in the delivery.  Rows
    already stored are never rewritten, so reruns add nothing.
    """
    records = records.withColumn(DAY, utc_day("ts"))
    days = [r[DAY] for r in records.select(DAY).distinct().collect()]
    if not days:
        return 0
    # A few files for each day, not one from every task.  All copies of a
    # record meet in one of them, so whole rows are shuffled only once.
    place = F.pmod(F.hash("log_id"), F.lit(FILES_PER_DAY))
    keys = [DAY, "_place", "log_id"]
    fresh = records.withColumn("_place", place).repartition(DAY, "_place").dropDuplicates(keys)
    stored = read_log_table(spark, table_dir)
    if stored is not None:
        seen = stored.where(F.col(DAY).isin(days)).select(DAY, place.alias("_place"), "log_id")
        fresh = fresh.join(seen.repartition(DAY, "_place"), keys, "left_anti")
    added = Observation()
    (fresh.drop("_place").observe(added, F.count(F.lit(1)).alias("rows"))
          .write.mode("append").partitionBy(DAY).parquet(table_dir))
    return added.get["rows"]


def ingest_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered log into a fresh table keyed by log_id."""
    table_dir = work_dir(spark, "adlog_table")
    delivered = require_table(spark, data_dir, "adlog")
    load_log(spark, delivered, table_dir)
    return read_log_table(spark, table_dir).select(*ADLOG_SCHEMA.fieldNames())
