-- LC tag of the ad slot type, two digits at least.
SELECT sessionid, 'LC' || printf('%02d', adspacetype) AS tag, 1 AS weight FROM ad_log WHERE adspacetype >= 1
