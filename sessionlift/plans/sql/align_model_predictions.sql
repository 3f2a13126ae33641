WITH scores AS (
    SELECT
        full_visitor_id, count(*) AS listed,
        max(predicted_log_revenue) FILTER (model_name = 'a' AND isfinite(predicted_log_revenue)) AS score_a,
        max(predicted_log_revenue) FILTER (model_name = 'b' AND isfinite(predicted_log_revenue)) AS score_b
    FROM visitor_scores WHERE model_name IN ('a', 'b')
    GROUP BY full_visitor_id
)
SELECT full_visitor_id, wanted IS NOT NULL AS in_template, score_a, score_b, coalesce(listed, 0) AS score_rows, CASE
    WHEN NOT in_template THEN 'extra'
    WHEN score_a IS NULL OR score_b IS NULL THEN 'missing'
    WHEN score_a < 0 OR score_b < 0 THEN 'negative'
    ELSE 'ok'
END AS status
FROM (SELECT full_visitor_id, true AS wanted FROM visitor_template) FULL JOIN scores USING (full_visitor_id)
