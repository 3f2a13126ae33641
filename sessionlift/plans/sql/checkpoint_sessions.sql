SELECT
    is_test, row_id, (ntile(30) OVER (ORDER BY is_test, row_id) - 1)::INTEGER AS shard,
    full_visitor_id, visit_date, hits, transaction_revenue
FROM flat_sessions
