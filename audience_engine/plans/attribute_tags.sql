-- Sorted distinct attribute tags of every record.
WITH r AS (SELECT DISTINCT ON (log_id) * FROM adlog)
SELECT log_id, list_sort(list_distinct(list_filter([CASE WHEN CAST(adspacetype AS VARCHAR) <> '' THEN 'AD' || CAST(adspacetype AS VARCHAR) END, CASE WHEN CAST(channelid AS VARCHAR) <> '' THEN 'CH' || CAST(channelid AS VARCHAR) END, CASE WHEN CAST(region AS VARCHAR) <> '' THEN 'PN' || CAST(region AS VARCHAR) END, CASE WHEN CAST(city AS VARCHAR) <> '' THEN 'CN' || CAST(city AS VARCHAR) END, CASE WHEN CAST(sex AS VARCHAR) <> '' THEN 'GD' || CAST(sex AS VARCHAR) END, CASE WHEN CAST(age AS VARCHAR) <> '' THEN 'AG' || CAST(age AS VARCHAR) END], lambda t: t IS NOT NULL))) AS tags FROM r
