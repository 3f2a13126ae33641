SELECT
    row_id, full_visitor_id, transaction_revenue,
    avg(purchase) OVER () + 2 * stddev_pop(purchase) OVER () AS threshold
FROM (SELECT *, nullif(transaction_revenue, 0) AS purchase FROM clean_sessions WHERE NOT is_test)
QUALIFY threshold IS NULL OR transaction_revenue < threshold
