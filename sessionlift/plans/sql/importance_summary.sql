SELECT
    model_name, model_level, feature, count(*) AS folds, sum(gain) AS total_gain, avg(gain) AS mean_gain,
    sum(ln(1 + greatest(gain, 0))) AS total_log_gain, avg(ln(1 + greatest(gain, 0))) AS mean_log_gain
FROM fold_gains
GROUP BY ALL
