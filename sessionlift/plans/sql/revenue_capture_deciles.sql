WITH visitors AS (
    SELECT full_visitor_id, sum(transaction_revenue) AS spent FROM clean_sessions WHERE NOT is_test GROUP BY ALL
), ranked AS (
    SELECT
        *,
        10 * (row_number() OVER (PARTITION BY model_name ORDER BY oof_pred DESC, full_visitor_id) - 1)
            // count(*) OVER (PARTITION BY model_name) + 1 AS decile
    FROM visitor_oof JOIN visitors USING (full_visitor_id)
    WHERE isfinite(oof_pred)
), deciles AS (
    SELECT
        model_name, decile, count(*) AS visitors, count(*) FILTER (spent > 0) AS buyers, sum(spent)::BIGINT AS revenue,
        min(oof_pred) AS lowest_prediction
    FROM ranked GROUP BY model_name, decile
)
SELECT
    *,
    sum(revenue) OVER (PARTITION BY model_name ORDER BY decile) / nullif(sum(revenue) OVER whole, 0) AS captured_share,
    revenue / visitors / nullif(sum(revenue) OVER whole / sum(visitors) OVER whole, 0) AS lift
FROM deciles
WINDOW whole AS (PARTITION BY model_name)
