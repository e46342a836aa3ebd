-- Rejected raw lines counted per source file and field count.
SELECT file_name, CAST(length(line) - length(replace(line, ',', '')) + 1 AS INTEGER) AS n_fields, CAST(count(*) AS BIGINT) AS lines
FROM log_lines
WHERE NOT (length(line) - length(replace(line, ',', '')) + 1 >= 85 AND length(line) >= 85)
GROUP BY ALL
