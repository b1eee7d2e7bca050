-- Delivered rows, distinct records and repeated deliveries per UTC event day.
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS rows,
  count(DISTINCT log_id) AS records, count(*) - count(DISTINCT log_id) AS repeats
FROM adlog GROUP BY 1
