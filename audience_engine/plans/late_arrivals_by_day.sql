-- Records arriving over an hour late, and the longest delay, per UTC event day.
WITH r AS (SELECT DISTINCT ON (log_id) * FROM adlog)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS records,
  count(*) FILTER (WHERE epoch_us(recv_ts) - epoch_us(ts) > 3600000000) AS late,
  CAST(max(floor((epoch_us(recv_ts) - epoch_us(ts)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM r GROUP BY 1
