SELECT line_id, line_text IS NOT NULL AS is_valid, line_text, length(line_text) AS characters
FROM (SELECT line_id, try(decode(raw_line)) AS line_text FROM session_lines)
