-- Used cells the area cache lacks or holds empty, with their smallest point.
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
), used AS (
  SELECT geohash, min({'longitude': longitude, 'latitude': latitude}) AS p FROM hashed GROUP BY geohash
)
SELECT u.geohash, u.p.longitude AS longitude, u.p.latitude AS latitude
FROM used u LEFT JOIN area_cache c ON u.geohash = c.geohash
WHERE c.areas IS NULL OR len(c.areas) = 0
