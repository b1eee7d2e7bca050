-- Regional KPI report over de-duplicated records.
WITH r AS (SELECT DISTINCT ON (log_id) * FROM adlog),
g AS (
SELECT region, city,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS orginal_req_cnt,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_req_cnt,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_req_cnt,
  count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                     AND isbid = 1 AND adorderid <> 0) AS join_rtx_cnt,
  count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                     AND iswin = 1) AS success_rtx_cnt,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS ad_show_cnt,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS ad_click_cnt,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS media_show_cnt,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS media_click_cnt,
  CAST(coalesce(sum(floor(winprice / 1000)) FILTER (WHERE adplatformproviderid >= 100000
       AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid > 20000
       AND adcreativeid > 200000), 0) AS BIGINT) AS dsp_pay_money,
  CAST(coalesce(sum(floor(adpayment / 1000)) FILTER (WHERE adplatformproviderid >= 100000
       AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid > 20000
       AND adcreativeid > 200000), 0) AS BIGINT) AS dsp_cost_money
FROM r GROUP BY region, city)
SELECT region, city, orginal_req_cnt, valid_req_cnt, ad_req_cnt, join_rtx_cnt, success_rtx_cnt,
  ad_show_cnt, ad_click_cnt, media_show_cnt, media_click_cnt, dsp_pay_money, dsp_cost_money,
  success_rtx_cnt / join_rtx_cnt AS success_rtx_rate,
  media_click_cnt / ad_click_cnt AS ad_click_rate
FROM g
WHERE join_rtx_cnt <> 0 AND success_rtx_cnt <> 0 AND ad_click_cnt <> 0 AND media_click_cnt <> 0
