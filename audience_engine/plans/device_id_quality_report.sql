-- Per id column: records, NULLs, blanks, distinct usable values and records of the top value.
WITH r AS (SELECT DISTINCT ON (log_id) * FROM adlog),
u AS (SELECT 'imei' AS "column", imei AS v FROM r
  UNION ALL SELECT 'imeimd5' AS "column", imeimd5 AS v FROM r
  UNION ALL SELECT 'imeisha1' AS "column", imeisha1 AS v FROM r
  UNION ALL SELECT 'mac' AS "column", mac AS v FROM r
  UNION ALL SELECT 'macmd5' AS "column", macmd5 AS v FROM r
  UNION ALL SELECT 'macsha1' AS "column", macsha1 AS v FROM r
  UNION ALL SELECT 'openudid' AS "column", openudid AS v FROM r
  UNION ALL SELECT 'openudidmd5' AS "column", openudidmd5 AS v FROM r
  UNION ALL SELECT 'openudidsha1' AS "column", openudidsha1 AS v FROM r
  UNION ALL SELECT 'idfa' AS "column", idfa AS v FROM r
  UNION ALL SELECT 'idfamd5' AS "column", idfamd5 AS v FROM r
  UNION ALL SELECT 'idfasha1' AS "column", idfasha1 AS v FROM r),
c AS (SELECT "column", v, count(*) AS n FROM u GROUP BY 1, 2),
ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288) AS s)
SELECT "column", sum(n) AS records,
  coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS nulls,
  coalesce(sum(n) FILTER (WHERE v IS NOT NULL AND trim(v, s) = ''), 0) AS blanks,
  count(*) FILTER (WHERE v IS NOT NULL AND trim(v, s) <> '') AS distinct_values,
  coalesce(max(n) FILTER (WHERE v IS NOT NULL AND trim(v, s) <> ''), 0) AS top_value_records
FROM c, ws GROUP BY "column"
