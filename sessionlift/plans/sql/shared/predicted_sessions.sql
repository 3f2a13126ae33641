SELECT
    clean_sessions.*, fold, ln(1 + transaction_revenue) AS actual,
    CASE WHEN isfinite(prediction) THEN prediction END AS prediction,
    CASE WHEN isfinite(prediction) AND prediction > -1 THEN ln(1 + prediction) END AS predicted
FROM clean_sessions LEFT JOIN session_oof USING (row_id)
WHERE NOT is_test
