-- K tags of keyword pieces of 3 to 8 UTF-16 units that are not stop words.
WITH stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL), pieces AS (SELECT sessionid, unnest(string_split(keywords, '|')) AS w FROM ad_log WHERE keywords IS NOT NULL)
SELECT sessionid, 'K' || w AS tag, 1 AS weight FROM pieces
WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stop)
