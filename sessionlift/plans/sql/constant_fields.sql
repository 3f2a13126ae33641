SELECT
    field, count(filled) AS present, count(DISTINCT filled) = 1 AS is_constant,
    CASE WHEN is_constant THEN min(filled) END AS constant_value
FROM (
    SELECT field, coalesce(cleaned, MAP {'bounces': '0', 'new_visits': '0', 'is_true_direct': 'false'}[field]) AS filled
    FROM field_values WHERE field NOT IN ('visit_number', 'adwords_click_info')
)
GROUP BY field
