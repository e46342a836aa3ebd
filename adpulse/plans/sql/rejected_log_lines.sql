-- Raw lines that ingest drops, with their field counts.
SELECT line_id, file_name, line, CAST(length(line) - length(replace(line, ',', '')) + 1 AS INTEGER) AS n_fields
FROM log_lines WHERE NOT (length(line) - length(replace(line, ',', '')) + 1 >= 85 AND length(line) >= 85)
