WITH revenue AS (
    SELECT full_visitor_id, ln(1 + sum(transaction_revenue)) AS actual FROM clean_sessions WHERE NOT is_test GROUP BY 1
), usable AS (
    SELECT * FROM visitor_oof WHERE isfinite(oof_pred) AND oof_pred > -1
)
SELECT revenue.*, a.oof_pred AS a, b.oof_pred AS b
FROM revenue
LEFT JOIN usable a ON a.full_visitor_id = revenue.full_visitor_id AND a.model_name = 'a'
LEFT JOIN usable b ON b.full_visitor_id = revenue.full_visitor_id AND b.model_name = 'b'
