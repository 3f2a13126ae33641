WITH texts AS (
    SELECT *, try(decode(raw_line)) AS line FROM session_lines WHERE line_no <> 1
), split AS (
    SELECT *, [
        nullif(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM texts
)
SELECT line_id, file_name, line_no, raw_line, f, CASE
    WHEN line IS NULL THEN 'encoding'
    WHEN NOT regexp_full_match(line || ',', '(("(?:[^"]|"")*"|[^",]*),){11}') THEN 'shape'
    WHEN f[2] IS NULL OR f[4] IS NULL THEN 'key'
    WHEN f[11] IS NULL OR list_bool_or([NOT regexp_full_match(n, '[0-9]{1,15}') FOR n IN f[9:11]]) THEN 'number'
    WHEN list_bool_or([try(json_type(c)) IS DISTINCT FROM 'OBJECT' FOR c IN [f[3], f[5], f[7], f[8]]]) THEN 'json'
END AS reason
FROM split
