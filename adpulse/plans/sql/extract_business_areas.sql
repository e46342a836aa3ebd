-- Business area names from stored geocoding answers.
WITH parsed AS (
  SELECT geohash, body, json_valid(body) AS ok_json FROM geocode_responses
), status_ok AS (
  SELECT geohash, CASE WHEN ok_json AND json_extract_string(body, '$.status') IS NOT NULL
    AND coalesce(TRY_CAST(json_extract_string(body, '$.status') AS DOUBLE) <> 0, true)
    AND json_type(body, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
    THEN json_extract(body, '$.regeocode.addressComponent.businessAreas') END AS arr FROM parsed
), elems AS (
  SELECT geohash, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS idx, arr FROM status_ok WHERE arr IS NOT NULL
), names AS (
  SELECT geohash, idx, json_extract_string(arr, '$[' || idx || '].name') AS name FROM elems
  WHERE json_type(arr, '$[' || idx || ']') = 'OBJECT' AND json_type(arr, '$[' || idx || '].name') = 'VARCHAR'
), extracted AS (
  SELECT r.geohash, coalesce(list(n.name ORDER BY n.idx) FILTER (WHERE n.name IS NOT NULL AND coalesce(regexp_matches(n.name, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)), []::VARCHAR[]) AS areas
  FROM geocode_responses r LEFT JOIN names n ON r.geohash = n.geohash GROUP BY r.geohash
)
SELECT geohash, areas FROM extracted
