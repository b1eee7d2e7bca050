-- Effective and billable impressions and clicks per region and city.
WITH r AS (SELECT DISTINCT ON (log_id) * FROM adlog)
SELECT region, city,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS ad_show_cnt,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS ad_click_cnt,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS media_show_cnt,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS media_click_cnt
FROM r GROUP BY region, city
