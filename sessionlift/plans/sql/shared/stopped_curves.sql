-- Early stopping on each fold's curve and, under a null fold, on each trial's mean curve.
WITH points AS (
    SELECT trial_id, fold, step, rmse FROM curve_points
    UNION ALL
    SELECT trial_id, NULL, step, list_sum(list(rmse ORDER BY fold)) / count(*)
    FROM curve_points p
    GROUP BY trial_id, step
    HAVING count(*) = (SELECT count(*) FROM trial_curves c WHERE c.trial_id = p.trial_id)
), marked AS (
    SELECT *, coalesce(rmse < min(rmse) OVER earlier, true) AS is_best
    FROM points
    WINDOW earlier AS (PARTITION BY trial_id, fold ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), waited AS (
    SELECT *, max(step) FILTER (is_best) OVER so_far AS best_round, min(rmse) OVER so_far AS best_rmse
    FROM marked
    WINDOW so_far AS (PARTITION BY trial_id, fold ORDER BY step)
), ends AS (
    SELECT *, max(step) OVER (PARTITION BY trial_id, fold) AS rounds FROM waited
    QUALIFY step - best_round = 200 OR step = rounds
)
SELECT * FROM ends QUALIFY row_number() OVER (PARTITION BY trial_id, fold ORDER BY step) = 1
