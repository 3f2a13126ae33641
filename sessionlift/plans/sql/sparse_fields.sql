SELECT
    field, count(*) - count(cleaned) AS missing, missing / count(*) AS missing_share,
    missing_share > 0.5 AND field <> 'transaction_revenue' AS dropped
FROM field_values
GROUP BY field
