-- Profiles listing each tag and the tag's total weight.
WITH t AS (SELECT main_id, unnest(tags) AS t FROM profile_history)
SELECT t.tag AS tag, count(DISTINCT main_id) AS profiles, CAST(sum(CAST(coalesce(t.weight, 0) AS DECIMAL(38, 10))) AS DOUBLE) AS total_weight FROM t GROUP BY t.tag
