SELECT
    is_test, row_id, full_visitor_id, visit_start_time,
    row_number() OVER (ORDER BY full_visitor_id, visit_start_time, is_test, row_id) - 1 AS sorted_position,
    row_number() OVER (ORDER BY is_test, row_id) - 1 AS input_position
FROM flat_sessions
