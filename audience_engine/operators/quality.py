"""Collector-quality reports: id columns, repeated deliveries, late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.dates import seconds_between, utc_day
from audience_engine.functions.ids import ID_COLUMNS
from audience_engine.functions.text import is_blank

LATE_AFTER_SECONDS = 3600


def device_id_quality(records: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Per id column: records, NULLs, blanks, distinct usable values, records of the top value.

    The records are unpivoted to (column, value) and counted per value with a
    partial aggregation, so even a placeholder on a third of all records is
    combined inside each task before the shuffle.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    per_value = (records.select(cells.alias("c"))
                        .groupBy(F.col("c.column").alias("column"), F.col("c.value").alias("value"))
                        .agg(F.count(F.lit(1)).alias("n")))
    blank = is_blank(F.col("value")) & F.col("value").isNotNull()
    usable = ~is_blank(F.col("value"))
    return (per_value.groupBy("column").agg(
                F.sum("n").alias("records"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blanks"),
                F.count_if(usable).alias("distinct_values"),
                F.coalesce(F.max(F.when(usable, F.col("n"))), F.lit(0)).alias("top_value_records"))
            .select("column", *[F.col(c).cast("long") for c in
                                ("records", "nulls", "blanks", "distinct_values", "top_value_records")]))


def delivery_duplicates_by_day(log: DataFrame) -> DataFrame:
    """Per UTC event day: delivered rows, distinct records and repeats."""
    per_record = (log.select(utc_day("ts").alias("day"), "log_id")
                     .groupBy("day", "log_id").agg(F.count(F.lit(1)).alias("copies")))
    return (per_record.groupBy("day")
                      .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"))
                      .select("day", "rows", "records", (F.col("rows") - F.col("records")).alias("repeats")))


def late_arrivals_by_day(records: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC event day: records, those arriving over an hour late, and the longest delay."""
    delay_micros = F.unix_micros("recv_ts") - F.unix_micros("ts")
    return (records.groupBy(utc_day("ts").alias("day"))
                   .agg(F.count(F.lit(1)).alias("records"),
                        F.count_if(delay_micros > F.lit(late_after_seconds * 1_000_000)).alias("late"),
                        F.max(seconds_between("ts", "recv_ts")).alias("max_delay_seconds")))
