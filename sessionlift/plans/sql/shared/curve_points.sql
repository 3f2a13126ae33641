SELECT *
FROM (SELECT trial_id, fold, unnest(valid_rmse) AS rmse, generate_subscripts(valid_rmse, 1) AS step FROM trial_curves)
QUALIFY NOT bool_or(rmse IS NULL OR isnan(rmse)) OVER (PARTITION BY trial_id, fold ORDER BY step)
