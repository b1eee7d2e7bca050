-- Records carrying each keyword tag per UTC event day.
WITH r AS (SELECT DISTINCT ON (log_id) * FROM adlog),
t AS (SELECT DISTINCT log_id, CAST(timezone('UTC', ts) AS DATE) AS day, 'KW' || k AS tag
      FROM (SELECT log_id, ts, unnest(string_split(keywords, ',')) AS k FROM r) WHERE k <> '')
SELECT day, tag, count(*) AS records FROM t GROUP BY day, tag
