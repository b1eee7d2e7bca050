-- Business areas of every stored geocoder response.
SELECT geo_hash, fetched_at, http_status,
  CASE WHEN body IS NULL OR NOT json_valid(body) THEN ''
       ELSE coalesce(array_to_string(list_filter(
         json_extract_string(body, '$.regeocode.addressComponent.businessAreas[*].name'),
         lambda n: n IS NOT NULL), ','), '') END AS area
FROM geo_responses
