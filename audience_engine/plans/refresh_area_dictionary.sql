-- Dictionary after resolving only missing or failed log cells.
WITH pts AS (SELECT *, longitude AS lon, latitude AS lat FROM adlog),
ix AS (SELECT *, least(greatest(floor((lon + 180) / (360 / 1048576.0)), 0), 1048575) AS x0,
               least(greatest(floor((lat + 90) / (180 / 1048576.0)), 0), 1048575) AS y0 FROM pts),
ix2 AS (SELECT *,
   CAST(least(greatest(x0 - CASE WHEN lon < x0 * (360 / 1048576.0) - 180 THEN 1 ELSE 0 END
        + CASE WHEN lon >= (x0 + 1) * (360 / 1048576.0) - 180 THEN 1 ELSE 0 END, 0), 1048575) AS BIGINT) AS xi,
   CAST(least(greatest(y0 - CASE WHEN lat < y0 * (180 / 1048576.0) - 90 THEN 1 ELSE 0 END
        + CASE WHEN lat >= (y0 + 1) * (180 / 1048576.0) - 90 THEN 1 ELSE 0 END, 0), 1048575) AS BIGINT) AS yi
   FROM ix WHERE NOT (lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat))
   UNION ALL SELECT *, NULL, NULL FROM ix WHERE lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat)),
ix3 AS (SELECT *, CAST(list_sum([(((xi >> (19 - k)) & 1) << (39 - 2 * k)) | (((yi >> (19 - k)) & 1) << (38 - 2 * k))
        FOR k IN range(20)]) AS BIGINT) AS code FROM ix2),
cells AS (SELECT *,
  CASE WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) OR lon < -180 OR lon > 180
            OR lat < -90 OR lat > 90 THEN NULL
       ELSE list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz',
              CAST(((code >> (35 - 5 * i)) & 31) + 1 AS INTEGER), 1) FOR i IN range(8)], 'string_agg', '') END AS geoHash FROM ix3),
logcells AS (SELECT geoHash, min((lon, lat)) AS p FROM cells WHERE geoHash IS NOT NULL GROUP BY geoHash),
resp AS (SELECT geo_hash, fetched_at, http_status, body,
   (http_status = 200 AND body IS NOT NULL) AS ok, CASE WHEN body IS NULL OR NOT json_valid(body) THEN ''
       ELSE coalesce(array_to_string(list_filter(
         json_extract_string(body, '$.regeocode.addressComponent.businessAreas[*].name'),
         lambda n: n IS NOT NULL), ','), '') END AS area FROM geo_responses),
chosen AS (SELECT geo_hash, arg_max(area, (ok, fetched_at, body)) AS area, bool_or(ok) AS succeeded
   FROM resp GROUP BY geo_hash),
todo AS (SELECT geoHash FROM logcells
         WHERE geoHash NOT IN (SELECT geo_hash FROM area_dict WHERE area IS NOT NULL)),
fresh AS (SELECT t.geoHash, coalesce(c.area, '') AS area FROM todo t LEFT JOIN chosen c ON c.geo_hash = t.geoHash)
SELECT geo_hash AS geoHash, area FROM area_dict WHERE geo_hash NOT IN (SELECT geoHash FROM fresh)
UNION ALL SELECT geoHash, area FROM fresh
