-- Raw, valid and ad request flags per log row.
SELECT sessionid,
  CAST(requestmode = 1 AND processnode IN (1, 2, 3) AS INTEGER) AS raw_requests,
  CAST(requestmode = 1 AND processnode IN (2, 3) AS INTEGER) AS valid_requests,
  CAST(requestmode = 1 AND processnode = 3 AS INTEGER) AS ad_requests
FROM ad_log
