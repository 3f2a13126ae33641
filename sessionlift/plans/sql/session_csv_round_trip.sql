SELECT false AS is_test, row_id, nullif(COLUMNS(* EXCLUDE (row_id))::VARCHAR, '') FROM sessions_train
UNION ALL
SELECT true, row_id, nullif(COLUMNS(* EXCLUDE (row_id))::VARCHAR, '') FROM sessions_test
