SELECT
    (SELECT count(*) FROM predicted_visitors) AS visitors, count(*) AS scored,
    sqrt(avg((actual - ln(1 + a)) ** 2)) AS rmse_a, sqrt(avg((actual - ln(1 + b)) ** 2)) AS rmse_b,
    sqrt(avg((actual - ln(1 + 0.5 * a + 0.5 * b)) ** 2)) AS rmse_blend
FROM predicted_visitors WHERE a IS NOT NULL AND b IS NOT NULL
