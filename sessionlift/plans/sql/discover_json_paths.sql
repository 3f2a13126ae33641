WITH RECURSIVE walked AS (
    SELECT is_test, row_id, cell, NULL::VARCHAR AS path, text::JSON AS node
    FROM (SELECT * FROM records WHERE origin = 'export')
    UNPIVOT (text FOR cell IN (device, geo_network, totals, traffic_source))
    WHERE json_valid(text)
    UNION ALL
    SELECT
        is_test, row_id, cell, concat_ws('.', path, key),
        node -> ('/' || replace(replace(key, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(node)) AS key FROM walked)
)
SELECT
    cell, path,
    count(DISTINCT row_id) FILTER (NOT is_test) AS train_rows, count(DISTINCT row_id) FILTER (is_test) AS test_rows
FROM walked
WHERE path IS NOT NULL AND json_type(node) IS DISTINCT FROM 'OBJECT'
GROUP BY ALL
