-- Row count per province and city; NULL and '' are separate groups.
SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS ct
FROM ad_log
GROUP BY provincename, cityname
