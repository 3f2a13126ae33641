WITH pairs AS (
    SELECT 'session' AS predictor, actual, predicted FROM predicted_sessions
    UNION ALL
    SELECT 'session_sum', ln(1 + sum(transaction_revenue)), ln(1 + if(sum(prediction) < 0, 0, sum(prediction)))
    FROM predicted_sessions GROUP BY full_visitor_id
    UNION ALL
    SELECT 'visitor_a', actual, ln(1 + a) FROM predicted_visitors
    UNION ALL
    SELECT 'visitor_b', actual, ln(1 + b) FROM predicted_visitors
)
SELECT
    predictor, count(predicted) AS scored, sqrt(avg((actual - predicted) ** 2)) AS rmse,
    stddev_pop(actual) FILTER (predicted IS NOT NULL) AS baseline_rmse
FROM pairs
GROUP BY predictor
