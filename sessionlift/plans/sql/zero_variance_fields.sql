WITH compared AS (
    SELECT *, CASE
        WHEN is_numeric THEN coalesce(TRY_CAST(replace(text, 'true', '1') AS DOUBLE), 0)::VARCHAR ELSE text
    END AS shown
    FROM field_values JOIN infer_numeric_fields USING (field)
    WHERE field <> 'transaction_revenue'
)
SELECT
    field, coalesce(bool_or(text[1] IN ('{', '[') AND json_valid(text)), false) AS nested,
    CASE WHEN NOT nested THEN count(DISTINCT [shown]) FILTER (NOT is_test) > 1 END AS varies_in_train,
    CASE WHEN NOT nested THEN count(DISTINCT [shown]) FILTER (is_test) > 1 END AS varies_in_test,
    nested OR NOT (varies_in_train AND varies_in_test) AS dropped
FROM compared
GROUP BY field
