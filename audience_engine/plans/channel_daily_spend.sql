-- Won-auction spend and cost per UTC event day and channel, floored per record.
WITH r AS (SELECT DISTINCT ON (log_id) *, CAST(timezone('UTC', ts) AS DATE) AS day FROM adlog)
SELECT day, channelid,
  CAST(coalesce(sum(floor(winprice / 1000)) FILTER (WHERE adplatformproviderid >= 100000
       AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid > 20000
       AND adcreativeid > 200000), 0) AS BIGINT) AS dsp_pay_money,
  CAST(coalesce(sum(floor(adpayment / 1000)) FILTER (WHERE adplatformproviderid >= 100000
       AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid > 20000
       AND adcreativeid > 200000), 0) AS BIGINT) AS dsp_cost_money
FROM r GROUP BY day, channelid
