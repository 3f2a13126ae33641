SELECT
    field, count(text) AS present,
    count(*) FILTER (NOT regexp_full_match(text, 'true|false|[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS unparsed,
    unparsed = 0 AS is_numeric
FROM field_values WHERE field <> 'visit_number'
GROUP BY field
