-- One row per exported session and field; "cleaned" is the text with placeholders as null.
SELECT is_test, row_id, field, text, CASE
    WHEN text NOT IN ('not available in demo dataset', '(not set)', '(not provided)', '(none)') THEN text
END AS cleaned
FROM (
    SELECT * EXCLUDE (full_visitor_id)
    FROM extract_declared_fields
    JOIN (SELECT is_test, row_id, channel_grouping, visit_number::VARCHAR AS visit_number FROM flat_sessions)
    USING (is_test, row_id)
) UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (is_test, row_id))))
