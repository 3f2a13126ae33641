WITH numbers AS (
    SELECT is_test, COLUMNS(* EXCLUDE (
        is_test, row_id, full_visitor_id, visit_date, visit_id, visit_number, visit_start_time, visit_time, converted,
        transaction_revenue))::DOUBLE
    FROM session_features
),
shares AS (
    SELECT feature, is_test, value,
        count(value) FILTER (NOT is_test) OVER so_far / nullif(count(value) FILTER (NOT is_test) OVER whole, 0)
        - count(value) FILTER (is_test) OVER so_far / nullif(count(value) FILTER (is_test) OVER whole, 0) AS difference
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_test))))
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature,
    avg((value IS NULL)::INTEGER) FILTER (NOT is_test) AS train_missing,
    avg((value IS NULL)::INTEGER) FILTER (is_test) AS test_missing,
    avg(value) FILTER (NOT is_test) AS train_mean,
    avg(value) FILTER (is_test) AS test_mean,
    max(abs(difference)) AS distance
FROM shares GROUP BY feature
