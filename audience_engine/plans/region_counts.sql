-- Records per region and city.
SELECT region, city, count(DISTINCT log_id) AS count FROM adlog GROUP BY region, city
