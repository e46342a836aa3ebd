-- Each click message with the latest impression of its session that is not after it and arrived within a day of it.
WITH messages AS (
  SELECT value AS line, min(rec_ts) AS arrival FROM stream_records
  WHERE value IS NOT NULL AND length(value) - length(replace(value, ',', '')) + 1 >= 85 AND length(value) >= 85
  GROUP BY value
), fields AS (
  SELECT string_split(line, ',') AS f, arrival, row_number() OVER () AS n FROM messages
), typed AS (
  SELECT n, arrival, f[1] AS sessionid, f[12] AS requestdate,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[2] AS INTEGER), 0) ELSE 0 END AS advertisersid,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[9] AS INTEGER), 0) ELSE 0 END AS requestmode,
    CASE WHEN regexp_full_match(f[31], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[31] AS INTEGER), 0) ELSE 0 END AS iseffective
  FROM fields
), events AS (
  SELECT *, CASE WHEN regexp_full_match(requestdate, '[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN epoch(try_strptime(replace(requestdate, '/', '-'), '%Y-%m-%d %H:%M:%S'))::BIGINT END AS t
  FROM typed WHERE iseffective = 1
), best AS (
  SELECT c.n, arg_min({'a': i.advertisersid, 's': c.t - i.t}, (-i.t, i.advertisersid)) AS m
  FROM events c JOIN events i ON i.requestmode = 2 AND i.sessionid = c.sessionid AND i.t <= c.t
    AND i.arrival BETWEEN c.arrival - INTERVAL 24 HOUR AND c.arrival + INTERVAL 24 HOUR
  WHERE c.requestmode = 3 GROUP BY c.n
)
SELECT c.sessionid, c.requestdate AS click_time, m.a AS advertisersid, m.s AS seconds_to_click
FROM events c LEFT JOIN best USING (n) WHERE c.requestmode = 3
