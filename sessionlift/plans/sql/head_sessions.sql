SELECT * FROM flat_sessions QUALIFY row_number() OVER (PARTITION BY is_test ORDER BY row_id) <= 10000
