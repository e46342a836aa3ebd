-- Every raw line with all of its comma-separated fields.
SELECT line_id, line AS value, string_split(line, ',') AS fields FROM log_lines
