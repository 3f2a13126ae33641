SELECT
    full_visitor_id, visit_start_time, delivery_id, visit_date, channel_grouping, hits, pageviews, transaction_revenue
FROM delivered_versions
