"""Report jobs against their SQL statements, plus hand-worked threshold cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from audience_engine.operators import reports as R
from audience_engine.plans import result_sql
from audience_engine.plans import reports as P
from tests.conftest import duckdb_rows, rows_of

QUERIES = [
    "region_counts", "region_counts_by_day", "request_funnel", "bid_counts", "delivery_counts",
    "spend_totals", "kpi_rates", "ads_region_report", "ads_region_report_by_day",
    "ads_report_by_channel",
]


@pytest.mark.parametrize("name", ["ads_region_report", "region_counts"])
def test_report_on_odd_rows(spark, odd_dir, name):
    df = getattr(P, name)(spark, odd_dir)
    assert rows_of(df) == duckdb_rows(odd_dir, result_sql(name))


KPI_ROWS = [
    # city, requestmode, processnode, platform, isbilling, isbid, iswin, adorderid, winprice, adpayment
    ("A", 1, 3, 100000, 1, 1, 1, 20001, 1999.0, 999.0),
    ("A", 1, 1, 99999, 1, 1, 1, 20001, 5000.0, 5000.0),
    ("A", 2, 0, 100000, 1, 0, 1, 20001, 1999.0, 1000.0),
    ("A", 3, 0, 100000, 1, 1, 1, 20000, 9000.0, 9000.0),
    ("A", 3, 0, 100000, 0, 1, 1, 20001, 9000.0, 9000.0),
    ("B", 1, 2, 100000, 1, 1, 0, 0, 1000.0, 1000.0),
]


def test_kpi_thresholds_worked_by_hand(spark):
    schema = ("city string, requestmode long, processnode long, adplatformproviderid long, "
              "isbilling long, isbid long, iswin long, adorderid long, winprice double, adpayment double")
    df = (spark.createDataFrame(KPI_ROWS, schema)
          .withColumn("region", F.lit("R")).withColumn("iseffective", F.lit(1).cast("long"))
          .withColumn("adcreativeid", F.lit(200001).cast("long")))
    out = R.ads_region_report(df).collect()
    assert len(out) == 1
    row = out[0]
    assert row["city"] == "A"
    assert list(row)[2:] == [2, 1, 1, 2, 3, 1, 2, 1, 1, 2, 1, 1.5, 0.5]


def test_null_comparisons_do_not_count(spark):
    df = spark.createDataFrame(
        [("R", "C", None, 3, None, None), ("R", "C", 1, None, -1.0, None)],
        "region string, city string, requestmode long, processnode long, winprice double, adpayment double")
    for c in ("adplatformproviderid", "iseffective", "isbilling", "isbid", "iswin", "adorderid", "adcreativeid"):
        df = df.withColumn(c, F.lit(None).cast("long"))
    row = R.request_funnel(df).first()
    assert (row["orginal_req_cnt"], row["valid_req_cnt"], row["ad_req_cnt"]) == (0, 0, 0)
    spend = R.spend_totals(df).first()
    assert (spend["dsp_pay_money"], spend["dsp_cost_money"]) == (0, 0)


def test_single_aggregation_shuffle(spark, sf_small):
    plan = P.ads_region_report(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_channel_daily_spend_matches_sql(spark, odd_dir):
    assert rows_of(P.channel_daily_spend(spark, odd_dir)) == duckdb_rows(odd_dir, result_sql("channel_daily_spend"))
