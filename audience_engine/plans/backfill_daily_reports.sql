-- Per UTC event day and daily report: groups stored, their records, and groups rejected for a NULL region or city.
WITH r AS (SELECT DISTINCT ON (log_id) *, CAST(timezone('UTC', ts) AS DATE) AS day FROM adlog),
b AS (SELECT *, adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AS billed FROM r),
g AS (
SELECT day, region IS NOT NULL AND city IS NOT NULL AS fits, count(*) AS records,
  count(*) FILTER (WHERE billed AND isbid = 1 AND adorderid <> 0) > 0 AND count(*) FILTER (WHERE billed AND iswin = 1) > 0
  AND count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) > 0 AS rated
FROM b GROUP BY day, region, city),
e AS (SELECT 'report_data_region' AS report, true AS there, * FROM g UNION ALL SELECT 'report_ads_region', rated, * FROM g)
SELECT day AS report_date, report, count(*) FILTER (WHERE there AND fits) AS stored,
  CAST(coalesce(sum(records) FILTER (WHERE there AND fits), 0) AS BIGINT) AS records,
  count(*) FILTER (WHERE there AND NOT fits) AS rejected
FROM e GROUP BY day, report
