-- Raw lines with at least 85 fields, except a line of exactly 84 commas.
WITH kept AS (
  SELECT line_id, file_name, line FROM log_lines
  WHERE length(line) - length(replace(line, ',', '')) + 1 >= 85 AND length(line) >= 85
)
SELECT line_id, file_name, line FROM kept
