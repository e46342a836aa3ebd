-- Nine measures per resolved app name (own non-blank name, else catalog name, else 'unknow').
WITH parsed AS (
  SELECT line_no, string_split(line, chr(9)) AS f FROM app_catalog
), dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name FROM parsed WHERE len(f) >= 5 GROUP BY f[5]
), named AS (
  SELECT l.*,
    CASE WHEN coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
         THEN l.appname
         WHEN d.dict_name IS NOT NULL THEN d.dict_name
         ELSE 'unknow' END AS resolved
  FROM ad_log l LEFT JOIN dict d ON l.appid = d.appid
)
SELECT resolved AS appname,
  CAST(count_if(requestmode = 1 AND processnode IN (1, 2, 3)) AS BIGINT) AS raw_requests,
  CAST(count_if(requestmode = 1 AND processnode IN (2, 3)) AS BIGINT) AS valid_requests,
  CAST(count_if(requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests,
  CAST(count_if(requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions,
  CAST(count_if(requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks,
  CAST(count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS bids,
  CAST(count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS wins,
  coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN winprice END), 0) / 1000.0 AS ad_spend,
  coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN adpayment END), 0) / 1000.0 AS ad_cost
FROM named
GROUP BY resolved
