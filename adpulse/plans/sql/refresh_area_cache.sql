-- Area cache with used empty or absent cells filled from stored answers.
WITH boxed AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) ELSE 0.0 END, 0.0) AS longitude, coalesce(CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) ELSE 0.0 END, 0.0) AS latitude FROM ad_log
), located AS (
  SELECT * FROM boxed WHERE longitude BETWEEN 73 AND 135 AND latitude BETWEEN 3 AND 54
), cells AS (
  SELECT *, least(CAST(floor((longitude + 180) / 360 * 1048576) AS BIGINT), 1048575) AS gx,
    least(CAST(floor((latitude + 90) / 180 * 1048576) AS BIGINT), 1048575) AS gy FROM located
), coded AS (
  SELECT *, list_sum([(((gx >> (19 - i)) & 1) << (39 - 2 * i)) | (((gy >> (19 - i)) & 1) << (38 - 2 * i)) FOR i IN range(20)]) AS code FROM cells
), hashed AS (
  SELECT * EXCLUDE (gx, gy, code), list_reduce([substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> (35 - 5 * k)) & 31) + 1 AS INTEGER), 1) FOR k IN range(8)], lambda a, b: a || b) AS geohash FROM coded
), parsed AS (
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
), missing AS (
  SELECT DISTINCT h.geohash FROM hashed h LEFT JOIN area_cache c ON h.geohash = c.geohash
  WHERE c.areas IS NULL OR len(c.areas) = 0
), resolved AS (
  SELECT m.geohash, e.areas FROM missing m JOIN extracted e ON m.geohash = e.geohash
)
SELECT geohash, areas FROM area_cache WHERE geohash NOT IN (SELECT geohash FROM resolved)
UNION ALL SELECT geohash, areas FROM resolved
