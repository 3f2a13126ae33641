WITH layout AS (
    SELECT *, row_number() OVER (ORDER BY feature, category NULLS LAST) - 1 AS slot, count(*) OVER () AS width
    FROM (SELECT feature, category FROM raw_categories UNION SELECT feature, NULL FROM raw_categories)
)
SELECT is_test, row_id, width, list(slot ORDER BY slot) AS ones
FROM raw_categories r JOIN layout l ON r.feature = l.feature AND r.category IS NOT DISTINCT FROM l.category
GROUP BY ALL
