"""Report jobs: regional counts and KPI reports, daily dated reports."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions import ids as I
from audience_engine.functions.dates import utc_day
from audience_engine.operators import reports as R
from audience_engine.operators.sketches import HLL_LG_K
from audience_engine.session import work_dir
from audience_engine.sources.tables import (
    check_keys, check_schema, log_records, read_dated_report, read_table, require_table, schema_from_ddl,
    split_null_keys, write_dated_report, write_report_days,
)


def _records(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    return log_records(require_table(spark, data_dir, "adlog"), columns)


def _records_by_day(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    return _records(spark, data_dir, ["ts", *columns]).withColumn("day", utc_day("ts"))


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (region, city)."""
    return R.region_counts(_records(spark, data_dir, R.REGION_DIMS))


def region_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (UTC event day, region, city)."""
    recs = _records_by_day(spark, data_dir, R.REGION_DIMS)
    return R.region_counts(recs, ("day", *R.REGION_DIMS))


def request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and city: original, valid and ad-serving request counts."""
    return R.request_funnel(_records(spark, data_dir, (*R.REGION_DIMS, *R.KPI_COLUMNS)))


def bid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and city: billable auctions entered and auctions won."""
    return R.bid_counts(_records(spark, data_dir, (*R.REGION_DIMS, *R.KPI_COLUMNS)))


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and city: effective impressions and clicks, and the billable ones."""
    return R.delivery_counts(_records(spark, data_dir, (*R.REGION_DIMS, *R.KPI_COLUMNS)))


def spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and city: won-auction spend and advertiser cost in thousands, floored per record."""
    return R.spend_totals(_records(spark, data_dir, (*R.REGION_DIMS, *R.KPI_COLUMNS)))


def kpi_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and city: auction success rate and billable click share, groups with a zero operand dropped."""
    return R.kpi_rates(_records(spark, data_dir, (*R.REGION_DIMS, *R.KPI_COLUMNS)))


def ads_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional KPI report: 11 measures and 2 rates per (region, city)."""
    return R.ads_region_report(_records(spark, data_dir, (*R.REGION_DIMS, *R.KPI_COLUMNS)))


def ads_region_report_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional KPI report computed per UTC event day."""
    recs = _records_by_day(spark, data_dir, (*R.REGION_DIMS, *R.KPI_COLUMNS))
    return R.ads_region_report(recs, ("day", *R.REGION_DIMS))


def ads_report_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI report grouped by channel and ad slot type."""
    dims = ("channelid", "adspacetype")
    return R.ads_region_report(_records(spark, data_dir, (*dims, *R.KPI_COLUMNS)), dims)


# -- stored, dated reports --------------------------------------------------

KPI_SCHEMA = ("region string, city string, orginal_req_cnt bigint, valid_req_cnt bigint, ad_req_cnt bigint, join_rtx_cnt bigint, "
              "success_rtx_cnt bigint, ad_show_cnt bigint, ad_click_cnt bigint, media_show_cnt bigint, media_click_cnt bigint, "
              "dsp_pay_money bigint, dsp_cost_money bigint, success_rtx_rate double, ad_click_rate double")


@dataclass(frozen=True)
class DailyReport:
    """A report the daily job computes and stores.

    ``build`` takes the day's records.  To be computed for many dates at once,
    it must also take the columns to group by: the date and ``keys``.
    ``columns`` are log columns it reads besides the usual.  A declared
    ``schema`` ("name type, ...") is checked before anything is stored, with
    the key: never NULL, never repeated.
    """
    name: str
    build: Callable[..., DataFrame]
    keys: Sequence[str] = R.REGION_DIMS
    columns: Sequence[str] = field(default_factory=tuple)
    schema: str | None = None


def default_daily_reports() -> list[DailyReport]:
    """The count report and the KPI report; callers may append their own."""
    return [
        DailyReport("report_data_region", R.region_counts, schema="region string, city string, count bigint"),
        DailyReport("report_ads_region", R.ads_region_report, schema=KPI_SCHEMA),
    ]


def _day_window(run_date: str) -> tuple[F.Column, F.Column]:
    start = dt.datetime.fromisoformat(run_date).replace(tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return (F.lit(start.isoformat()).cast("timestamp"), F.lit(end.isoformat()).cast("timestamp"))


def records_on(log: DataFrame, run_date: str, columns: Sequence[str], unique: bool = False) -> DataFrame:
    """Records whose event time falls on ``run_date`` (UTC).

    The range on ``ts`` reaches the Parquet scan as a pushed filter, so a
    daily run reads only the row groups of that day.  On the keyed log table
    (partitioned by ``day``, one row per ``log_id``) the day also prunes
    partitions, and ``unique=True`` skips the de-duplicating shuffle.
    """
    start, end = _day_window(run_date)
    day_rows = log.where((F.col("ts") >= start) & (F.col("ts") < end))
    if "day" in log.columns:
        day_rows = day_rows.where(F.col("day") == F.lit(run_date).cast("date"))
    if unique:
        return day_rows.select("log_id", *[c for c in columns if c != "log_id"])
    return log_records(day_rows, columns)


def store_report(result: DataFrame, keys: Sequence[str], path: str, run_date: str, schema: str | None = None) -> None:
    """Store a report for its date, with groups of NULL keys apart; it is computed once."""
    if schema is not None:
        result = check_schema(result, schema_from_ddl(schema))
    result = result.persist()
    stored, rejected = split_null_keys(result, keys)
    if schema is not None:
        check_keys(stored, keys)
    write_dated_report(stored, path, run_date)
    write_dated_report(rejected, path + "_rejected", run_date)
    result.unpersist()


def report_columns(log: DataFrame, reports: Sequence[DailyReport]) -> list[str]:
    """The log's columns that reports read."""
    return sorted({*R.REGION_DIMS, *R.KPI_COLUMNS, "channelid", "adspacetype"} & set(log.columns)
                  | {c for report in reports for c in report.columns})


def run_daily_reports(spark: SparkSession, log: DataFrame | None, out_dir: str, run_date: str,
                      reports: Sequence[DailyReport] | None = None,
                      unique: bool = False) -> dict[str, str] | None:
    """Compute and store each report for ``run_date`` as that date's partition.

    Groups with a NULL key go to ``<report>_rejected``.  Rerunning a date
    replaces only that date.  Returns the stored paths, or ``None`` (and
    writes nothing) when the log table is missing.  Pass the keyed log table
    with ``unique=True`` to read one partition without de-duplicating.
    """
    if log is None:
        return None
    reports = list(reports or default_daily_reports())
    needed = report_columns(log, reports)
    # All reports share one scan of the day.
    recs = records_on(log, run_date, needed, unique).persist()
    paths = {}
    for report in reports:
        paths[report.name] = os.path.join(out_dir, report.name)
        store_report(report.build(recs), report.keys, paths[report.name], run_date, report.schema)
    recs.unpersist()
    return paths


def run_reports_of_period(spark: SparkSession, log: DataFrame | None, out_dir: str, first: str | None = None,
                          last: str | None = None, reports: Sequence[DailyReport] | None = None) -> dict[str, str] | None:
    """Compute and store each report for every date from ``first`` to ``last`` that has records.

    The log is read once, however many dates there are: reports are grouped by
    date as well.  What is stored equals :func:`run_daily_reports` for each
    date alone; other dates stay as they are.  By default all dates of the log.
    """
    if log is None:
        return None
    reports = list(reports or default_daily_reports())
    if first is not None:
        log = log.where(F.col("ts") >= _day_window(first)[0])
    if last is not None:
        log = log.where(F.col("ts") < _day_window(last)[1])
    recs = log_records(log, ["ts", *report_columns(log, reports)]).withColumn("report_date", utc_day("ts")).drop("ts").persist()
    days = [str(r[0]) for r in recs.select("report_date").distinct().collect()]
    paths = {report.name: os.path.join(out_dir, report.name) for report in reports if days}
    for report in reports if days else ():
        keys = ["report_date", *report.keys]
        result = report.build(recs, keys)
        if report.schema is not None:
            result = check_schema(result, schema_from_ddl(f"report_date date, {report.schema}"))
        result = result.persist()
        stored, rejected = split_null_keys(result, keys)
        if report.schema is not None:
            check_keys(stored, keys)
        write_report_days(stored, paths[report.name], days)
        write_report_days(rejected, paths[report.name] + "_rejected", days)
        result.unpersist()
    recs.unpersist()
    return paths


def backfill_daily_reports(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Both daily reports for every date of the log, stored in one pass; per date and report, what was stored.

    ``stored`` and ``rejected`` count groups, ``records`` the date's records in stored groups.
    """
    log = read_table(spark, data_dir, "adlog")
    paths = run_reports_of_period(spark, log, out_dir or work_dir(spark, "backfill"), first, last)
    if not paths:
        return spark.createDataFrame([], "report_date date, report string, stored bigint, records bigint, rejected bigint")
    counts, kpis = (read_dated_report(spark, paths[r.name], schema=schema_from_ddl(f"{r.schema}, report_date date")) for r in default_daily_reports())
    refused = [read_dated_report(spark, paths[r.name] + "_rejected", schema=schema_from_ddl(f"{r.schema}, report_date date"))
               for r in default_daily_reports()]
    keys = ["report_date", *R.REGION_DIMS]
    groups = [counts.select(*keys, F.lit(paths_name).alias("report"), "count", F.lit(1).alias("stored"), F.lit(0).alias("rejected"))
              for paths_name, counts in (("report_data_region", counts), ("report_ads_region", kpis.join(counts, keys)))]
    groups += [rows.select(*keys, F.lit(r.name).alias("report"), F.lit(0).alias("count"), F.lit(0).alias("stored"), F.lit(1).alias("rejected"))
               for r, rows in zip(default_daily_reports(), refused)]
    # Every date has a group in one of the count report's tables, so both reports get a row.
    days = counts.select("report_date").union(refused[0].select("report_date")).distinct()
    every = days.select("report_date", F.explode(F.array(*[F.lit(r.name) for r in default_daily_reports()])).alias("report"))
    found = groups[0].unionByName(groups[1]).unionByName(groups[2]).unionByName(groups[3])
    totals = found.groupBy("report_date", "report").agg(*[F.sum(c).alias(c) for c in ("stored", "count", "rejected")])
    return every.join(totals, ["report_date", "report"], "left").select(
        "report_date", "report", *[F.coalesce(c, F.lit(0)).cast("long").alias(name)
                                   for c, name in (("stored", "stored"), ("count", "records"), ("rejected", "rejected"))])


DAILY_KPIS = ("day date, region string, city string, orginal_req_cnt bigint, valid_req_cnt bigint, ad_req_cnt bigint, join_rtx_cnt bigint, "
              "success_rtx_cnt bigint, ad_show_cnt bigint, ad_click_cnt bigint, media_show_cnt bigint, media_click_cnt bigint, "
              "dsp_pay_money bigint, dsp_cost_money bigint, devices binary")


def store_daily_kpis(log: DataFrame, path: str, first: str | None = None, last: str | None = None) -> None:
    """Store each date's KPI measures and a sketch of its devices; later runs replace their own dates only."""
    for day, side, bound in ((first, 0, F.col("ts").__ge__), (last, 1, F.col("ts").__lt__)):
        log = log if day is None else log.where(bound(_day_window(day)[side]))
    recs = log_records(log, ["ts", *R.REGION_DIMS, *R.KPI_COLUMNS, *I.ID_COLUMNS]).withColumn("day", utc_day("ts"))
    daily = recs.groupBy("day", *R.REGION_DIMS).agg(*R.kpi_measures(), F.hll_sketch_agg(I.main_id(), HLL_LG_K).alias("devices")).persist()
    days = [str(r[0]) for r in daily.select("day").distinct().collect()]
    write_report_days(daily, path, days, "day")
    daily.unpersist()


def period_report(spark: SparkSession, path: str, periods: Sequence[str] = ("week", "month")) -> DataFrame:
    """The KPI report per period, region and city from stored daily results, each device counted once a period."""
    daily = spark.read.schema(DAILY_KPIS).parquet(path)
    start = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in periods]))
    measures = [c.split()[0] for c in DAILY_KPIS.split(", ") if c.endswith("_cnt bigint") or c.endswith("_money bigint")]
    rolled = (daily.withColumn("p", start).groupBy("p.period", "p.period_start", *R.REGION_DIMS)
                   .agg(*[F.sum(c).alias(c) for c in measures], F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("double").alias("devices")))
    report = R.with_rates(rolled)
    return report.select(*[c for c in report.columns if c != "devices"], "devices")


def ads_period_report(spark: SparkSession, data_dir: str, daily_path: str | None = None) -> DataFrame:
    """The regional KPI report per week and month, rolled up from small daily results stored at ``daily_path``."""
    path = daily_path or work_dir(spark, "daily_kpis")
    store_daily_kpis(require_table(spark, data_dir, "adlog"), path)
    return period_report(spark, path)


def latest_event_day(log: DataFrame) -> str:
    """The UTC date of the newest event in the log (the default run date)."""
    row = log.agg(F.max("ts").alias("m")).select(utc_day("m").alias("d")).first()
    return str(row["d"])


def daily_reports(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Store both reports for one run date and return the stored count report."""
    log = read_table(spark, data_dir, "adlog")
    out = work_dir(spark, "daily_reports")
    if log is None:
        return spark.createDataFrame([], "report_date date, region string, city string, count bigint")
    run_date = run_date or latest_event_day(log)
    paths = run_daily_reports(spark, log, out, run_date)
    stored = read_dated_report(spark, paths["report_data_region"], run_date)
    return stored.select("report_date", "region", "city", "count")


def run_region_count_report(spark: SparkSession, log: DataFrame | None, out_dir: str,
                            run_date: str) -> str | None:
    """Count records per (region, city) over the whole log, stored as ``run_date``'s report."""
    if log is None:
        return None
    recs = log_records(log, R.REGION_DIMS)
    path = os.path.join(out_dir, "report_data_region")
    store_report(R.region_counts(recs), R.REGION_DIMS, path, run_date)
    return path


def region_count_report(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Standalone count report over the whole log, stored under its run date."""
    log = read_table(spark, data_dir, "adlog")
    if log is None:
        return spark.createDataFrame([], "report_date date, region string, city string, count bigint")
    run_date = run_date or latest_event_day(log)
    path = run_region_count_report(spark, log, work_dir(spark, "region_count_report"), run_date)
    return read_dated_report(spark, path, run_date).select("report_date", "region", "city", "count")


def daily_active_devices_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices (main ids) per UTC event day, region and city: daily reach.

    Counted exactly in two aggregations: distinct (day, region, city, device)
    first, each combined inside its task, then a count per group.
    """
    from audience_engine.functions.ids import ID_COLUMNS, main_id
    recs = _records_by_day(spark, data_dir, (*R.REGION_DIMS, *ID_COLUMNS))
    devices = (recs.select("day", *R.REGION_DIMS, main_id().alias("device"))
                   .where(F.col("device").isNotNull()).distinct())
    return devices.groupBy("day", *R.REGION_DIMS).agg(F.count(F.lit(1)).alias("devices"))


def channel_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won-auction spend and advertiser cost per UTC event day and channel, floored per record."""
    recs = _records_by_day(spark, data_dir, ("channelid", *R.KPI_COLUMNS))
    return R.spend_totals(recs, ("day", "channelid"))
