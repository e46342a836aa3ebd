-- Distinct exact stop words.
SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL
