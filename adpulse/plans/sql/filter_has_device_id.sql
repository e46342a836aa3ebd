-- Rows where some device ID column is not empty, with their ID columns.
SELECT sessionid, imei, mac, openudid, androidid, idfa, imeimd5, macmd5, openudidmd5, androididmd5, idfamd5, imeisha1, macsha1, openudidsha1, androididsha1, idfasha1
FROM ad_log
WHERE (imei IS NOT NULL AND imei <> '')
   OR (mac IS NOT NULL AND mac <> '')
   OR (openudid IS NOT NULL AND openudid <> '')
   OR (androidid IS NOT NULL AND androidid <> '')
   OR (idfa IS NOT NULL AND idfa <> '')
   OR (imeimd5 IS NOT NULL AND imeimd5 <> '')
   OR (macmd5 IS NOT NULL AND macmd5 <> '')
   OR (openudidmd5 IS NOT NULL AND openudidmd5 <> '')
   OR (androididmd5 IS NOT NULL AND androididmd5 <> '')
   OR (idfamd5 IS NOT NULL AND idfamd5 <> '')
   OR (imeisha1 IS NOT NULL AND imeisha1 <> '')
   OR (macsha1 IS NOT NULL AND macsha1 <> '')
   OR (openudidsha1 IS NOT NULL AND openudidsha1 <> '')
   OR (androididsha1 IS NOT NULL AND androididsha1 <> '')
   OR (idfasha1 IS NOT NULL AND idfasha1 <> '')
