SELECT is_test, row_id, full_visitor_id, COLUMNS('^visitor_') FROM session_features
