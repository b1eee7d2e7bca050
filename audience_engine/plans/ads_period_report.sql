-- Regional KPI report per week and month, with the distinct main ids of each group.
WITH one AS (SELECT DISTINCT ON (log_id) *, CAST(timezone('UTC', ts) AS DATE) AS day FROM adlog),
d AS (SELECT *, coalesce(CASE WHEN trim(imei, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(12288)) <> '' THEN imei END,
  CASE WHEN trim(imeimd5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(12288)) <> '' THEN imeimd5 END,
  CASE WHEN trim(imeisha1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(12288)) <> '' THEN imeisha1 END,
  CASE WHEN trim(mac, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(12288)) <> '' THEN mac END,
  CASE WHEN trim(macmd5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(12288)) <> '' THEN macmd5 END,
  CASE WHEN trim(macsha1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(12288)) <> '' THEN macsha1 END,
  CASE WHEN trim(openudid, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(12288)) <> '' THEN openudid END,
  CASE WHEN trim(openudidmd5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(12288)) <> '' THEN openudidmd5 END,
  CASE WHEN trim(openudidsha1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(12288)) <> '' THEN openudidsha1 END,
  CASE WHEN trim(idfa, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(12288)) <> '' THEN idfa END,
  CASE WHEN trim(idfamd5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(12288)) <> '' THEN idfamd5 END,
  CASE WHEN trim(idfasha1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(12288)) <> '' THEN idfasha1 END) AS device FROM one),
r AS (SELECT *, 'week' AS period, CAST(date_trunc('week', day) AS DATE) AS period_start FROM d
  UNION ALL SELECT *, 'month', CAST(date_trunc('month', day) AS DATE) FROM d),
g AS (
SELECT period, period_start, region, city,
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
       AND adcreativeid > 200000), 0) AS BIGINT) AS dsp_cost_money,
  CAST(count(DISTINCT device) AS DOUBLE) AS devices
FROM r GROUP BY period, period_start, region, city)
SELECT period, period_start, region, city, orginal_req_cnt, valid_req_cnt, ad_req_cnt, join_rtx_cnt, success_rtx_cnt,
  ad_show_cnt, ad_click_cnt, media_show_cnt, media_click_cnt, dsp_pay_money, dsp_cost_money,
  success_rtx_cnt / join_rtx_cnt AS success_rtx_rate,
  media_click_cnt / ad_click_cnt AS ad_click_rate, devices
FROM g
WHERE join_rtx_cnt <> 0 AND success_rtx_cnt <> 0 AND ad_click_cnt <> 0 AND media_click_cnt <> 0
