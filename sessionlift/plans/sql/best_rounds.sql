SELECT trial_id, fold, best_round::INTEGER AS best_round, best_rmse, coalesce(step, 0)::INTEGER AS stop_round
FROM trial_curves LEFT JOIN stopped_curves USING (trial_id, fold)
