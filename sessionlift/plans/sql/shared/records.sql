SELECT 'export' AS origin, false AS is_test, * FROM sessions_train
UNION ALL BY NAME
SELECT 'export' AS origin, true AS is_test, * FROM sessions_test
UNION ALL BY NAME
SELECT 'feed' AS origin, * FROM session_feed
UNION ALL BY NAME
SELECT
    'line' AS origin, line_id, file_name, f[1] AS channel_grouping, f[2] AS visit_date, f[3] AS device,
    f[4] AS full_visitor_id, f[5] AS geo_network, f[7] AS totals, f[8] AS traffic_source,
    f[9]::BIGINT AS visit_id, f[10]::BIGINT AS visit_number, f[11]::BIGINT AS visit_start_time
FROM checked_lines WHERE reason IS NULL
