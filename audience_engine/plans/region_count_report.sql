-- Stored count report over the whole log, dated by the newest event day; NULL groups are rejected.
WITH d AS (SELECT CAST(timezone('UTC', max(ts)) AS DATE) AS run_date FROM adlog),
r AS (SELECT DISTINCT ON (log_id) * FROM adlog)
SELECT run_date AS report_date, region, city, count(*) AS count
FROM r, d WHERE region IS NOT NULL AND city IS NOT NULL GROUP BY run_date, region, city
