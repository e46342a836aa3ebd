-- Each click goes to the advertiser of the latest impression of its session that is not after it.
WITH events AS (
  SELECT advertisersid, sessionid, requestmode, row_number() OVER () AS n,
    CASE WHEN regexp_full_match(requestdate, '[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(requestdate, '/', '-'), '%Y-%m-%d %H:%M:%S') END AS t
  FROM ad_log WHERE iseffective = 1 AND requestmode IN (2, 3)
), credited AS (
  SELECT c.n, arg_min(i.advertisersid, (-epoch(i.t), i.advertisersid)) AS advertisersid
  FROM events c LEFT JOIN events i ON i.requestmode = 2 AND i.sessionid = c.sessionid AND i.t <= c.t
  WHERE c.requestmode = 3 GROUP BY c.n
), both_kinds AS (
  SELECT advertisersid, 1 AS i, 0 AS c FROM events WHERE requestmode = 2
  UNION ALL SELECT advertisersid, 0, 1 FROM credited
)
SELECT advertisersid, CAST(sum(i) AS BIGINT) AS impressions, CAST(sum(c) AS BIGINT) AS clicks,
  CASE WHEN sum(i) > 0 THEN sum(c) / sum(i) END AS click_rate
FROM both_kinds GROUP BY advertisersid
