-- Records, records with a cell and records with areas per region and city.
WITH pts AS (SELECT *, longitude AS lon, latitude AS lat FROM (SELECT DISTINCT ON (log_id) * FROM adlog)),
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
              CAST(((code >> (35 - 5 * i)) & 31) + 1 AS INTEGER), 1) FOR i IN range(8)], 'string_agg', '') END AS geoHash FROM ix3)
SELECT region, city, count(*) AS records, count(geoHash) AS with_cell,
  count(*) FILTER (WHERE area IS NOT NULL AND area <> '') AS with_area,
  count(*) FILTER (WHERE area IS NOT NULL AND area <> '') / count(*) AS match_rate
FROM cells LEFT JOIN area_dict ON geo_hash = geoHash GROUP BY region, city
