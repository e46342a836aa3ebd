-- LN tag of a non-blank ad slot type name.
SELECT sessionid, 'LN' || adspacetypename AS tag, 1 AS weight FROM ad_log WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
