-- APP tag: own non-blank name, else catalog name of a non-blank id, else the id.
WITH catalog AS (SELECT line_no, string_split(line, chr(9)) AS f FROM app_catalog),
dict AS (SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name FROM catalog WHERE len(f) >= 5 GROUP BY f[5])
SELECT l.sessionid, 'APP' || CASE WHEN coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN l.appname ELSE coalesce(d.dict_name, l.appid) END AS tag, 1 AS weight
FROM ad_log l LEFT JOIN dict d ON l.appid = d.appid
WHERE coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) OR coalesce(regexp_matches(l.appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
