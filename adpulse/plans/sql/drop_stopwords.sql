-- Non-empty keyword pieces that are not stop words.
WITH stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL), pieces AS (SELECT sessionid, unnest(string_split(keywords, '|')) AS w FROM ad_log WHERE keywords IS NOT NULL)
SELECT sessionid, w AS word FROM pieces WHERE w <> '' AND w NOT IN (SELECT word FROM stop)
