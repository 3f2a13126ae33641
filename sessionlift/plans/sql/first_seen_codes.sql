WITH firsts AS (
    SELECT * FROM raw_categories
    WHERE NOT is_test AND category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feature, category ORDER BY full_visitor_id, visit_start_time, row_id) = 1
)
SELECT
    feature, category,
    row_number() OVER (PARTITION BY feature ORDER BY full_visitor_id, visit_start_time, row_id) - 1 AS code,
    row_id AS first_row_id
FROM firsts
