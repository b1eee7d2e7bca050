"""Regional traffic, auction, delivery and spend reports.

Every report is one aggregation over de-duplicated log records: measures are
conditional counts and sums evaluated in a single pass, so the plan is one
scan, a partial aggregate per task and one small shuffle of group rows.
A predicate with a NULL operand is not true, so such a record does not count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGION_DIMS = ("region", "city")

# Log columns the KPI measures read.
KPI_COLUMNS = (
    "requestmode", "processnode", "adplatformproviderid", "iseffective", "isbilling", "isbid",
    "iswin", "adorderid", "adcreativeid", "winprice", "adpayment",
)


@dataclass(frozen=True)
class KpiThresholds:
    """Limits the report applies; the defaults are the report's definition."""
    bidding_platform_min: int = 100000   # adplatformproviderid at or above: bidding traffic
    paid_order_above: int = 20000        # adorderid must exceed this for spend
    paid_creative_above: int = 200000    # adcreativeid must exceed this for spend
    price_unit: int = 1000               # prices are per thousand impressions


def _c(name: str) -> Column:
    return F.col(name)


def _effective() -> Column:
    return _c("iseffective") == 1


def _billed(t: KpiThresholds) -> Column:
    return (_c("adplatformproviderid") >= t.bidding_platform_min) & _effective() & (_c("isbilling") == 1)


def funnel_measures() -> list[Column]:
    request = _c("requestmode") == 1
    return [
        F.count_if(request & (_c("processnode") >= 1)).alias("orginal_req_cnt"),
        F.count_if(request & (_c("processnode") >= 2)).alias("valid_req_cnt"),
        F.count_if(request & (_c("processnode") == 3)).alias("ad_req_cnt"),
    ]


def bid_measures(t: KpiThresholds = KpiThresholds()) -> list[Column]:
    billed = _billed(t)
    return [
        F.count_if(billed & (_c("isbid") == 1) & (_c("adorderid") != 0)).alias("join_rtx_cnt"),
        F.count_if(billed & (_c("iswin") == 1)).alias("success_rtx_cnt"),
    ]


def delivery_measures() -> list[Column]:
    show = (_c("requestmode") == 2) & _effective()
    click = (_c("requestmode") == 3) & _effective()
    return [
        F.count_if(show).alias("ad_show_cnt"),
        F.count_if(click).alias("ad_click_cnt"),
        F.count_if(show & (_c("isbilling") == 1)).alias("media_show_cnt"),
        F.count_if(click & (_c("isbilling") == 1)).alias("media_click_cnt"),
    ]


def spend_measures(t: KpiThresholds = KpiThresholds()) -> list[Column]:
    paid = (_billed(t) & (_c("iswin") == 1) & (_c("adorderid") > t.paid_order_above)
            & (_c("adcreativeid") > t.paid_creative_above))

    def floored_sum(price: str, name: str) -> Column:
        # Floor each record's price before summing; NULL prices add nothing.
        per_record = F.when(paid, F.floor(_c(price) / F.lit(t.price_unit)))
        return F.coalesce(F.sum(per_record), F.lit(0)).cast("long").alias(name)

    return [floored_sum("winprice", "dsp_pay_money"), floored_sum("adpayment", "dsp_cost_money")]


RATE_OPERANDS = ("join_rtx_cnt", "success_rtx_cnt", "ad_click_cnt", "media_click_cnt")


def with_rates(df: DataFrame) -> DataFrame:
    """Add the two rates, keeping only groups where all four operands are non-zero.

    success_rtx_rate can exceed 1 (wins do not require a bid flag); ad_click_rate
    is the billable share of clicks.
    """
    keep = F.lit(True)
    for name in RATE_OPERANDS:
        keep = keep & (_c(name) != 0)
    return (df.where(keep)
              .withColumn("success_rtx_rate", F.try_divide(_c("success_rtx_cnt"), _c("join_rtx_cnt")).cast("double"))
              .withColumn("ad_click_rate", F.try_divide(_c("media_click_cnt"), _c("ad_click_cnt")).cast("double")))


def _group(records: DataFrame, dims: Sequence[str], measures: list[Column]) -> DataFrame:
    return records.groupBy(*dims).agg(*measures)


def region_counts(records: DataFrame, dims: Sequence[str] = REGION_DIMS) -> DataFrame:
    """Records per group; NULL and "" are groups of their own."""
    return records.groupBy(*dims).agg(F.count(F.lit(1)).alias("count"))


def request_funnel(records: DataFrame, dims: Sequence[str] = REGION_DIMS) -> DataFrame:
    return _group(records, dims, funnel_measures())


def bid_counts(records: DataFrame, dims: Sequence[str] = REGION_DIMS,
               thresholds: KpiThresholds = KpiThresholds()) -> DataFrame:
    return _group(records, dims, bid_measures(thresholds))


def delivery_counts(records: DataFrame, dims: Sequence[str] = REGION_DIMS) -> DataFrame:
    return _group(records, dims, delivery_measures())


def spend_totals(records: DataFrame, dims: Sequence[str] = REGION_DIMS,
                 thresholds: KpiThresholds = KpiThresholds()) -> DataFrame:
    return _group(records, dims, spend_measures(thresholds))


def kpi_rates(records: DataFrame, dims: Sequence[str] = REGION_DIMS,
              thresholds: KpiThresholds = KpiThresholds()) -> DataFrame:
    bids = bid_measures(thresholds)
    clicks = delivery_measures()
    grouped = _group(records, dims, [bids[0], bids[1], clicks[1], clicks[3]])
    return with_rates(grouped)


def kpi_measures(thresholds: KpiThresholds = KpiThresholds()) -> list[Column]:
    """The eleven measures of the KPI report, in report order."""
    return funnel_measures() + bid_measures(thresholds) + delivery_measures() + spend_measures(thresholds)


def ads_region_report(records: DataFrame, dims: Sequence[str] = REGION_DIMS,
                      thresholds: KpiThresholds = KpiThresholds()) -> DataFrame:
    """The KPI report: eleven measures in one aggregation, then the two rates."""
    return with_rates(_group(records, dims, kpi_measures(thresholds)))
