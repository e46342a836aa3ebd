-- Nine request, delivery, bid and spend measures per province and city.
SELECT provincename, cityname,
  CAST(count_if(requestmode = 1 AND processnode IN (1, 2, 3)) AS BIGINT) AS raw_requests,
  CAST(count_if(requestmode = 1 AND processnode IN (2, 3)) AS BIGINT) AS valid_requests,
  CAST(count_if(requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests,
  CAST(count_if(requestmode = 2 AND iseffective = 1) AS BIGINT) AS impressions,
  CAST(count_if(requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks,
  CAST(count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS bids,
  CAST(count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS wins,
  coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN winprice END), 0) / 1000.0 AS ad_spend,
  coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN adpayment END), 0) / 1000.0 AS ad_cost
FROM ad_log
GROUP BY provincename, cityname
