-- Mobile carrier code per row.
SELECT sessionid, CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002'
  WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END AS tag, 1 AS weight FROM ad_log
