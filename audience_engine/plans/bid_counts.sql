-- Billable auctions entered and won per region and city.
WITH r AS (SELECT DISTINCT ON (log_id) * FROM adlog)
SELECT region, city,
  count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                     AND isbid = 1 AND adorderid <> 0) AS join_rtx_cnt,
  count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                     AND iswin = 1) AS success_rtx_cnt
FROM r GROUP BY region, city
