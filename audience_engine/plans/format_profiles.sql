-- Stored profiles as "tag:weight" text with four decimals, sorted by tag.
WITH p AS (SELECT main_id, tags FROM profile_history),
t AS (SELECT main_id, u.tag AS tag, sum(coalesce(u.weight, 0)) AS w FROM (SELECT main_id, unnest(tags) AS u FROM p) GROUP BY 1, 2)
SELECT p.main_id AS mainId,
  coalesce((SELECT string_agg(tag || ':' || printf('%.4f', round(CAST(CAST(w AS VARCHAR) AS DECIMAL(38, 18)), 4)), ',' ORDER BY tag)
            FROM t WHERE t.main_id = p.main_id), '') AS tags
FROM p
