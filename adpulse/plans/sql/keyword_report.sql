-- Keyword pieces of 3 to 8 UTF-16 units that are not stop words, counted per day and report app name.
WITH parsed AS (
  SELECT line_no, string_split(line, chr(9)) AS f FROM app_catalog
), dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name FROM parsed WHERE len(f) >= 5 GROUP BY f[5]
), named AS (
  SELECT CAST(coalesce(try_strptime(left(requestdate, 10), '%Y-%m-%d'), try_strptime(left(requestdate, 10), '%Y/%m/%d')) AS DATE) AS day,
    CASE WHEN coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN l.appname
         ELSE coalesce(d.dict_name, 'unknow') END AS appname,
    keywords
  FROM ad_log l LEFT JOIN dict d ON l.appid = d.appid
), pieces AS (
  SELECT day, appname, unnest(string_split(keywords, '|')) AS keyword FROM named WHERE keywords IS NOT NULL
)
SELECT day, appname, keyword, count(*) AS occurrences FROM pieces
WHERE (length(keyword) + length(regexp_replace(keyword, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8
  AND keyword NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
GROUP BY day, appname, keyword
