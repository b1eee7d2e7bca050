-- Request funnel per region and city.
WITH r AS (SELECT DISTINCT ON (log_id) * FROM adlog)
SELECT region, city,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS orginal_req_cnt,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_req_cnt,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_req_cnt
FROM r GROUP BY region, city
