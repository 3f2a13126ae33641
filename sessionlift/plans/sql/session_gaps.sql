SELECT
    is_test, row_id, full_visitor_id,
    floor((visit_start_time - lag(visit_start_time) OVER visits) / 3600)::BIGINT AS prev_gap,
    floor((visit_start_time - lead(visit_start_time) OVER visits) / 3600)::BIGINT AS next_gap
FROM flat_sessions
WINDOW visits AS (PARTITION BY is_test, full_visitor_id ORDER BY visit_start_time, row_id)
