SELECT line_id, file_name, line_no, reason, octet_length(raw_line) AS line_bytes
FROM checked_lines WHERE reason IS NOT NULL
