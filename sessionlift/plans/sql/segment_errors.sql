SELECT
    dimension, segment, count(*) AS sessions, count(*) FILTER (transaction_revenue > 0) AS buyers,
    avg(actual) AS mean_actual, avg(predicted) AS mean_predicted, sqrt(avg((actual - predicted) ** 2)) AS rmse
FROM (
    SELECT * REPLACE (CASE
        WHEN visit_date NOT IN ('not available in demo dataset', '(not set)', '(not provided)', '(none)')
        THEN visit_date
    END AS visit_date)
    FROM predicted_sessions
)
UNPIVOT INCLUDE NULLS (segment FOR dimension IN (channel_grouping, device_category, country, visit_date))
WHERE predicted IS NOT NULL
GROUP BY dimension, segment
