WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, model_level ORDER BY mean_gain DESC, feature) AS place
    FROM importance_summary
)
SELECT
    model_name, model_level, feature, fold, gain, mean_gain, place::INTEGER AS feature_rank,
    (row_number() OVER (PARTITION BY model_name, model_level ORDER BY gain DESC, feature, fold))::INTEGER
        AS list_position
FROM fold_gains JOIN ranked USING (model_name, model_level, feature)
WHERE place <= 40
