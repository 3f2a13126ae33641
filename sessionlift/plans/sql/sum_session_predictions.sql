SELECT
    full_visitor_id, count(*) AS sessions, count(prediction) AS scored,
    coalesce(sum(prediction), 0) AS predicted_revenue,
    ln(1 + greatest(predicted_revenue, 0)) AS predicted_log_revenue
FROM sessions_test LEFT JOIN (SELECT * FROM session_scores WHERE isfinite(prediction)) USING (row_id)
GROUP BY full_visitor_id
