SELECT
    full_visitor_id, count(*) AS sessions,
    coalesce(sum(hits), 0)::BIGINT AS hits_sum, max(hits) AS hits_max,
    min(hits) AS hits_min, avg(hits) AS hits_mean,
    coalesce(sum(pageviews), 0)::BIGINT AS pageviews_sum, max(pageviews) AS pageviews_max,
    min(pageviews) AS pageviews_min, avg(pageviews) AS pageviews_mean,
    coalesce(sum(transaction_revenue), 0)::BIGINT AS transaction_revenue_sum,
    bool_or(outcome <> 'kept') AS refreshed
FROM merge_session_feed
GROUP BY full_visitor_id
