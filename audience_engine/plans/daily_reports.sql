-- Stored count report for the newest event day: records of that UTC day per non-NULL region and city.
WITH d AS (SELECT CAST(timezone('UTC', max(ts)) AS DATE) AS run_date FROM adlog),
r AS (SELECT DISTINCT ON (log_id) * FROM adlog, d WHERE CAST(timezone('UTC', ts) AS DATE) = run_date)
SELECT run_date AS report_date, region, city, count(*) AS count
FROM r WHERE region IS NOT NULL AND city IS NOT NULL GROUP BY run_date, region, city
