-- App id to app name from catalog lines with at least five tab fields; the largest line number wins.
WITH parsed AS (
  SELECT line_no, string_split(line, chr(9)) AS f FROM app_catalog
)
SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM parsed
WHERE len(f) >= 5
GROUP BY f[5]
