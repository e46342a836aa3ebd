-- The typed log as stored.
SELECT * FROM ad_log
