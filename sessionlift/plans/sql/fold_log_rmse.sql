SELECT fold, count(*) AS sessions, count(predicted) AS scored, sqrt(avg((actual - predicted) ** 2)) AS rmse
FROM predicted_sessions WHERE fold IS NOT NULL
GROUP BY ROLLUP (fold)
