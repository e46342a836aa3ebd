-- Every profile row with the connected component of its user.
WITH RECURSIVE listed AS (SELECT list_filter([
    CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM: ' || imei END,
    CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC: ' || mac END,
    CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD: ' || openudid END,
    CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AD: ' || androidid END,
    CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID: ' || idfa END,
    CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMM: ' || imeimd5 END,
    CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MCM: ' || macmd5 END,
    CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ODM: ' || openudidmd5 END,
    CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ADM: ' || androididmd5 END,
    CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDM: ' || idfamd5 END,
    CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMS: ' || imeisha1 END,
    CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MCS: ' || macsha1 END,
    CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ODS: ' || openudidsha1 END,
    CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ADS: ' || androididsha1 END,
    CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDS: ' || idfasha1 END], lambda x: x IS NOT NULL) AS ids FROM ad_log),
edges AS (SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM listed WHERE len(ids) > 0),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, r) AS (SELECT a, a FROM und UNION SELECT reach.id, und.b FROM reach JOIN und ON reach.r = und.a),
comp AS (SELECT id, min(r) AS component FROM reach GROUP BY id), catalog AS (SELECT line_no, string_split(line, chr(9)) AS f FROM app_catalog),
dict AS (SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name FROM catalog WHERE len(f) >= 5 GROUP BY f[5]), stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL), ev AS (
  SELECT l.*, coalesce(
    CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM: ' || imei END,
    CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC: ' || mac END,
    CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD: ' || openudid END,
    CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AD: ' || androidid END,
    CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID: ' || idfa END,
    CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMM: ' || imeimd5 END,
    CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MCM: ' || macmd5 END,
    CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ODM: ' || openudidmd5 END,
    CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ADM: ' || androididmd5 END,
    CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDM: ' || idfamd5 END,
    CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMS: ' || imeisha1 END,
    CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MCS: ' || macsha1 END,
    CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ODS: ' || openudidsha1 END,
    CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ADS: ' || androididsha1 END,
    CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDS: ' || idfasha1 END) AS user_id FROM ad_log l
), named AS (
  SELECT e.*, d.dict_name FROM ev e LEFT JOIN dict d ON e.appid = d.appid WHERE e.user_id IS NOT NULL
), boxed AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) ELSE 0.0 END, 0.0) AS longitude, coalesce(CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) ELSE 0.0 END, 0.0) AS latitude FROM named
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
), cell_areas AS (
  SELECT u.geohash, CASE WHEN len(c.areas) > 0 THEN c.areas ELSE e.areas END AS areas
  FROM (SELECT DISTINCT geohash FROM hashed) u LEFT JOIN area_cache c ON u.geohash = c.geohash
  LEFT JOIN extracted e ON u.geohash = e.geohash
), occurrences AS (
  SELECT user_id, 'LC' || printf('%02d', adspacetype) AS tag FROM named WHERE adspacetype >= 1
  UNION ALL SELECT user_id, 'LN' || adspacetypename FROM named WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT user_id, 'CN' || CAST(adplatformproviderid AS VARCHAR) FROM named
  UNION ALL SELECT user_id, 'APP' || CASE WHEN coalesce(regexp_matches(appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN appname WHEN coalesce(regexp_matches(appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN coalesce(dict_name, appid) END FROM named
    WHERE coalesce(regexp_matches(appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) OR coalesce(regexp_matches(appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT user_id, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END FROM named
  UNION ALL SELECT user_id, CASE WHEN networkmannername = 'Wifi' THEN 'D00020001' WHEN networkmannername = '4G' THEN 'D00020002' WHEN networkmannername = '3G' THEN 'D00020003' WHEN networkmannername = '2G' THEN 'D00020004' ELSE 'D00020005' END FROM named
  UNION ALL SELECT user_id, CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002' WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END FROM named
  UNION ALL SELECT user_id, 'ZP' || provincename FROM named WHERE coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT user_id, 'ZC' || cityname FROM named WHERE coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL SELECT user_id, 'K' || w FROM (SELECT user_id, unnest(string_split(keywords, '|')) AS w FROM named WHERE keywords IS NOT NULL)
    WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stop)
  UNION ALL SELECT user_id, tag FROM (SELECT h.user_id, unnest(a.areas) AS tag FROM hashed h JOIN cell_areas a ON h.geohash = a.geohash) WHERE coalesce(regexp_matches(tag, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
), profiles AS (
  SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM occurrences GROUP BY user_id, tag
)
SELECT p.user_id, p.tag, p.weight, c.component FROM profiles p JOIN comp c ON p.user_id = c.id
