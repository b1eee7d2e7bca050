-- Sorted distinct keyword tags of every record.
WITH r AS (SELECT DISTINCT ON (log_id) * FROM adlog)
SELECT log_id, list_sort(list_distinct(coalesce(list_transform(list_filter(string_split(keywords, ','), lambda t: t <> ''), lambda t: 'KW' || t), []))) AS tags FROM r
