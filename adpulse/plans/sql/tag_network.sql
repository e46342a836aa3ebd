-- Network type code per row.
SELECT sessionid, CASE WHEN networkmannername = 'Wifi' THEN 'D00020001' WHEN networkmannername = '4G' THEN 'D00020002'
  WHEN networkmannername = '3G' THEN 'D00020003' WHEN networkmannername = '2G' THEN 'D00020004' ELSE 'D00020005' END AS tag, 1 AS weight FROM ad_log
