-- Weights decayed by 0.9 per whole day from each update to the day after the newest update.
WITH run AS (SELECT CAST(CAST(timezone('UTC', max(updated_at)) AS DATE) + 1 AS TIMESTAMP) AS d FROM profile_history),
p AS (SELECT main_id, tags,
        CAST(greatest(floor((epoch_us(d) - epoch_us(timezone('UTC', updated_at))) / 86400000000), 0) AS INTEGER) AS days
      FROM profile_history, run),
t AS (SELECT main_id, u.tag AS tag, sum(coalesce(u.weight, 0)) AS w FROM (SELECT main_id, unnest(tags) AS u FROM p) GROUP BY 1, 2)
SELECT p.main_id, p.days,
  coalesce((SELECT list({'tag': tag, 'weight': w * pow(0.9, p.days)} ORDER BY tag) FROM t
            WHERE t.main_id = p.main_id AND w * pow(0.9, p.days) >= 0.01), []) AS tags
FROM p
