-- Weights times 0.9 (one period), repeated tags summed first, sorted by tag.
WITH p AS (SELECT main_id, tags FROM profile_history),
t AS (SELECT main_id, u.tag AS tag, sum(coalesce(u.weight, 0)) AS w FROM (SELECT main_id, unnest(tags) AS u FROM p) GROUP BY 1, 2)
SELECT p.main_id, coalesce((SELECT list({'tag': tag, 'weight': w * 0.9} ORDER BY tag) FROM t WHERE t.main_id = p.main_id
                            AND w * 0.9 >= 0), []) AS tags
FROM p
