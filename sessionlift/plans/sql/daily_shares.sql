SELECT is_test, row_id, visit_date, COLUMNS('^(daily|share)_') FROM session_features
