SELECT * FROM flat_sessions
WHERE NOT is_test
QUALIFY row_number() OVER (PARTITION BY full_visitor_id, visit_start_time ORDER BY row_id DESC) = 1
