SELECT
    is_test, row_id, visit_id IS DISTINCT FROM visit_start_time AS id_mismatch,
    nullif(count(visit_id) OVER (PARTITION BY visit_id), 0) AS visit_id_count,
    nullif(count(session_id) OVER (PARTITION BY session_id), 0) AS session_id_count
FROM records WHERE origin = 'export'
