-- CN tag of the ad platform provider id.
SELECT sessionid, 'CN' || CAST(adplatformproviderid AS VARCHAR) AS tag, 1 AS weight FROM ad_log
