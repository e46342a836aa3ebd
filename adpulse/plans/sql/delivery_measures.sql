-- Effective impression and click flags per log row.
SELECT sessionid,
  CAST(requestmode = 2 AND iseffective = 1 AS INTEGER) AS impressions,
  CAST(requestmode = 3 AND iseffective = 1 AS INTEGER) AS clicks
FROM ad_log
