SELECT
    trial_id, search_name, (SELECT count(*) FROM trial_curves c WHERE c.trial_id = t.trial_id) AS folds,
    coalesce(rounds, 0)::INTEGER AS rounds, best_round::INTEGER AS best_round, best_rmse AS cv_rmse
FROM tuning_trials t LEFT JOIN (SELECT * FROM stopped_curves WHERE fold IS NULL) USING (trial_id)
