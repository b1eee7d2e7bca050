"""Jobs about ads and the people they reach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions import ids as I
from audience_engine.operators import audiences as A
from audience_engine.plans.reports import DailyReport, run_reports_of_period
from audience_engine.session import checkpoint_dir, work_dir
from audience_engine.sources.tables import log_records, read_dated_report, read_table, require_table, schema_from_ddl

AD_COLUMNS = ("requestmode", "iseffective", "adorderid")


def _records(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Distinct records without hidden ids."""
    checkpoint_dir(spark)
    return I.without_hidden_ids(log_records(require_table(spark, data_dir, "adlog"), (*columns, *I.ID_COLUMNS)))


def _stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records' ad columns and ids, stored once for jobs that read them several times."""
    return _records(spark, data_dir, AD_COLUMNS).checkpoint()


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad order: shows, clicks, and the people behind them, each counted once for all their devices."""
    return A.campaign_reach(_stored_records(spark, data_dir))


def area_interest_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business area and interest: how much more common the interest is among visitors than among everyone."""
    return A.area_interests(_records(spark, data_dir, ("longitude", "latitude", "keywords")),
                            require_table(spark, data_dir, "area_dict"))


def tag_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored audience tag: shows, clicks and lift among the people who hold it."""
    return A.tag_response(_stored_records(spark, data_dir), require_table(spark, data_dir, "profile_history"))


def lookalike_audience(spark: SparkSession, data_dir: str, orders: Sequence[int] | None = None) -> DataFrame:
    """Stored profiles without a click, scored by how much they resemble those who clicked an advertiser's ads."""
    return A.lookalikes(_stored_records(spark, data_dir), require_table(spark, data_dir, "profile_history"), orders)


def app_delivery(records: DataFrame, dims: Sequence[str] = ("appname",)) -> DataFrame:
    """Per publishing app: ads shown, clicks and distinct devices shown to."""
    return records.groupBy(*dims).agg(
        F.count_if(A.is_show()).alias("ad_show_cnt"), F.count_if(A.is_click()).alias("ad_click_cnt"),
        F.count_distinct(F.when(A.is_show(), I.main_id())).alias("devices"))


APP_REPORT = DailyReport("report_app_delivery", app_delivery, ("appname",), ("appname", *AD_COLUMNS, *I.ID_COLUMNS),
                         "appname string, ad_show_cnt bigint, ad_click_cnt bigint, devices bigint")


def app_delivery_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The app report of every date in the log, declared like a user's own and stored by the daily job."""
    schema = f"report_date date, {APP_REPORT.schema}"
    log = read_table(spark, data_dir, "adlog")
    paths = run_reports_of_period(spark, log, out_dir or work_dir(spark, "app_delivery"), reports=[APP_REPORT])
    if not paths:
        return spark.createDataFrame([], schema)
    stored = read_dated_report(spark, paths[APP_REPORT.name], schema=schema_from_ddl(schema))
    return stored.select("report_date", *[c.split()[0] for c in APP_REPORT.schema.split(", ")])
