-- Tag weights of all stored days per user, with the number of days and the last one.
WITH texts AS (
  SELECT user_id, day, tags || ',' AS t FROM profile_store WHERE tags IS NOT NULL
), pairs AS (
  SELECT user_id, day,
    unnest(regexp_extract_all(t, '((?:[^,]*,)+?)([0-9]{1,9}),', 1)) AS tag,
    unnest(regexp_extract_all(t, '((?:[^,]*,)+?)([0-9]{1,9}),', 2)) AS weight
  FROM texts
)
SELECT user_id, left(tag, length(tag) - 1) AS tag, CAST(sum(CAST(weight AS BIGINT)) AS BIGINT) AS weight,
  count(DISTINCT day) AS days, max(day) AS last_day
FROM pairs GROUP BY user_id, tag
