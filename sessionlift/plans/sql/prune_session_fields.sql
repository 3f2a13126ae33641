WITH typed AS (
    SELECT *, CASE
        WHEN field = 'transaction_revenue' THEN 'label'
        WHEN field IN ('visit_number', 'bounces', 'hits', 'new_visits', 'pageviews', 'visits') THEN 'numeric'
        ELSE 'categorical'
    END AS role, CASE
        WHEN role <> 'numeric' THEN NULL
        WHEN field = 'visit_number' OR regexp_full_match(text, '[0-9]{1,15}') THEN coalesce(text::BIGINT, 0)
        ELSE 0
    END AS number
    FROM field_values WHERE field <> 'adwords_click_info'
), numbers AS (
    SELECT is_test, row_id, field, number FROM typed WHERE role = 'numeric'
), repeating AS (
    SELECT later.field
    FROM numbers later JOIN numbers earlier USING (is_test, row_id)
    WHERE earlier.field < later.field
    GROUP BY later.field, earlier.field
    HAVING abs(corr(later.number, earlier.number)) > 0.9 AND isfinite(corr(later.number, earlier.number))
)
SELECT field, role, CASE
    WHEN role = 'label' THEN 'keep'
    WHEN count(DISTINCT coalesce(number::VARCHAR, cleaned)) = 1 THEN 'constant'
    WHEN 2 * count(coalesce(number::VARCHAR, cleaned)) < count(*) THEN 'sparse'
    WHEN field IN (SELECT field FROM repeating) THEN 'correlated'
    ELSE 'keep'
END AS verdict
FROM typed
GROUP BY field, role
