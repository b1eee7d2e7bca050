-- Records per UTC event day, region and city.
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, region, city, count(DISTINCT log_id) AS count
FROM adlog GROUP BY 1, 2, 3
