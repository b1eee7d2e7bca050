-- The 100 keyword tags on the most records, ties at the cut included.
WITH r AS (SELECT DISTINCT ON (log_id) * FROM adlog),
t AS (SELECT DISTINCT log_id, 'KW' || k AS tag FROM (SELECT log_id, unnest(string_split(keywords, ',')) AS k FROM r)
      WHERE k <> ''),
c AS (SELECT tag, count(*) AS records FROM t GROUP BY tag),
k AS (SELECT tag, records, CAST(rank() OVER (ORDER BY records DESC) AS INTEGER) AS rank FROM c)
SELECT tag, records, rank FROM k WHERE records >= (SELECT min(records) FROM (SELECT records FROM c ORDER BY records DESC LIMIT 100))
