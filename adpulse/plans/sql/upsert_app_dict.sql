-- Published app-name store with every catalog entry replacing or adding its id.
WITH catalog AS (SELECT line_no, string_split(line, chr(9)) AS f FROM app_catalog),
dict AS (SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name FROM catalog WHERE len(f) >= 5 GROUP BY f[5])
SELECT appid, appname FROM app_name_store WHERE appid NOT IN (SELECT appid FROM dict WHERE appid IS NOT NULL)
UNION ALL SELECT appid, dict_name FROM dict
