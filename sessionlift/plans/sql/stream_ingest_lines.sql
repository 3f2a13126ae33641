SELECT
    file_name, count(*) FILTER (reason IS NULL) AS accepted, count(reason) AS rejected,
    coalesce(sum(hits), 0)::BIGINT AS hits, coalesce(sum(transaction_revenue), 0)::BIGINT AS transaction_revenue
FROM checked_lines LEFT JOIN ingest_session_csv USING (line_id, file_name)
GROUP BY file_name
