-- Counts per location as read back from key directories: NULL and '' read as ''.
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname, CAST(count(*) AS BIGINT) AS ct
FROM ad_log GROUP BY provincename, cityname
