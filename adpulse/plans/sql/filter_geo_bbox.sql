-- Events inside the national bounding box, with parsed coordinates.
WITH boxed AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) ELSE 0.0 END, 0.0) AS longitude, coalesce(CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) ELSE 0.0 END, 0.0) AS latitude FROM ad_log
), located AS (
  SELECT * FROM boxed WHERE longitude BETWEEN 73 AND 135 AND latitude BETWEEN 3 AND 54
)
SELECT sessionid, longitude, latitude FROM located
