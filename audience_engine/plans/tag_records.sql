-- Main id, usable ids and full tag set of every record.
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
SELECT log_id, coalesce(CASE WHEN imei IS NOT NULL AND trim(imei, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN imei END, CASE WHEN imeimd5 IS NOT NULL AND trim(imeimd5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN imeimd5 END, CASE WHEN imeisha1 IS NOT NULL AND trim(imeisha1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN imeisha1 END, CASE WHEN mac IS NOT NULL AND trim(mac, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN mac END, CASE WHEN macmd5 IS NOT NULL AND trim(macmd5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN macmd5 END, CASE WHEN macsha1 IS NOT NULL AND trim(macsha1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN macsha1 END, CASE WHEN openudid IS NOT NULL AND trim(openudid, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN openudid END, CASE WHEN openudidmd5 IS NOT NULL AND trim(openudidmd5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN openudidmd5 END, CASE WHEN openudidsha1 IS NOT NULL AND trim(openudidsha1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN openudidsha1 END, CASE WHEN idfa IS NOT NULL AND trim(idfa, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN idfa END, CASE WHEN idfamd5 IS NOT NULL AND trim(idfamd5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN idfamd5 END, CASE WHEN idfasha1 IS NOT NULL AND trim(idfasha1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN idfasha1 END) AS mainId, list_filter([{'kind': 'imei', 'value': CASE WHEN imei IS NOT NULL AND trim(imei, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN imei END}, {'kind': 'imeimd5', 'value': CASE WHEN imeimd5 IS NOT NULL AND trim(imeimd5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN imeimd5 END}, {'kind': 'imeisha1', 'value': CASE WHEN imeisha1 IS NOT NULL AND trim(imeisha1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN imeisha1 END}, {'kind': 'mac', 'value': CASE WHEN mac IS NOT NULL AND trim(mac, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN mac END}, {'kind': 'macmd5', 'value': CASE WHEN macmd5 IS NOT NULL AND trim(macmd5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN macmd5 END}, {'kind': 'macsha1', 'value': CASE WHEN macsha1 IS NOT NULL AND trim(macsha1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN macsha1 END}, {'kind': 'openudid', 'value': CASE WHEN openudid IS NOT NULL AND trim(openudid, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN openudid END}, {'kind': 'openudidmd5', 'value': CASE WHEN openudidmd5 IS NOT NULL AND trim(openudidmd5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN openudidmd5 END}, {'kind': 'openudidsha1', 'value': CASE WHEN openudidsha1 IS NOT NULL AND trim(openudidsha1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN openudidsha1 END}, {'kind': 'idfa', 'value': CASE WHEN idfa IS NOT NULL AND trim(idfa, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN idfa END}, {'kind': 'idfamd5', 'value': CASE WHEN idfamd5 IS NOT NULL AND trim(idfamd5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN idfamd5 END}, {'kind': 'idfasha1', 'value': CASE WHEN idfasha1 IS NOT NULL AND trim(idfasha1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8287)||chr(12288)) <> '' THEN idfasha1 END}], lambda p: p.value IS NOT NULL) AS ids,
  list_sort(list_distinct(list_concat(list_filter([CASE WHEN CAST(adspacetype AS VARCHAR) <> '' THEN 'AD' || CAST(adspacetype AS VARCHAR) END, CASE WHEN CAST(channelid AS VARCHAR) <> '' THEN 'CH' || CAST(channelid AS VARCHAR) END, CASE WHEN CAST(region AS VARCHAR) <> '' THEN 'PN' || CAST(region AS VARCHAR) END, CASE WHEN CAST(city AS VARCHAR) <> '' THEN 'CN' || CAST(city AS VARCHAR) END, CASE WHEN CAST(sex AS VARCHAR) <> '' THEN 'GD' || CAST(sex AS VARCHAR) END, CASE WHEN CAST(age AS VARCHAR) <> '' THEN 'AG' || CAST(age AS VARCHAR) END], lambda t: t IS NOT NULL), coalesce(list_transform(list_filter(string_split(keywords, ','), lambda t: t <> ''), lambda t: 'KW' || t), []), coalesce(list_transform(list_filter(string_split(area, ','), lambda t: t <> ''), lambda t: 'A' || t), [])))) AS tags
FROM cells LEFT JOIN area_dict ON geo_hash = geoHash
