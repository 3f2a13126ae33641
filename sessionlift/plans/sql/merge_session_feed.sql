SELECT
    full_visitor_id, visit_start_time, if(e.row_id IS NULL, 'inserted', 'updated') AS outcome, e.row_id, d.delivery_id,
    d.visit_date, d.channel_grouping, d.hits, d.pageviews, d.transaction_revenue
FROM delivered_versions d LEFT JOIN exported_versions e USING (full_visitor_id, visit_start_time)
UNION ALL
SELECT
    full_visitor_id, visit_start_time, 'kept', row_id, NULL,
    visit_date, channel_grouping, hits, pageviews, transaction_revenue
FROM exported_versions ANTI JOIN delivered_versions USING (full_visitor_id, visit_start_time)
