SELECT
    full_visitor_id, visit_start_time, visit_date,
    coalesce(sum(hits) OVER same_day, 0)::BIGINT AS daily_hits,
    coalesce(hits, 0) / nullif(daily_hits, 0) AS share_hits,
    coalesce(sum(pageviews) OVER same_day, 0)::BIGINT AS daily_pageviews,
    coalesce(pageviews, 0) / nullif(daily_pageviews, 0) AS share_pageviews,
    visit_date IN (
        SELECT visit_date FROM delivered_versions
        UNION
        SELECT visit_date FROM exported_versions SEMI JOIN delivered_versions USING (full_visitor_id, visit_start_time)
    ) AS day_touched
FROM merge_session_feed
WINDOW same_day AS (PARTITION BY visit_date)
