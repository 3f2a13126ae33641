WITH categories AS (
    SELECT is_test, row_id, converted, visit_time,
        channel_grouping, browser, device_category, operating_system, city, continent, country, metro,
        network_domain, region, sub_continent, ad_content, campaign, keyword, medium, referral_path, source,
        is_mobile, is_true_direct,
        calendar_features.* EXCLUDE (is_test, row_id, visit_time), id_mismatch, visit_id_count,
        category_crosses.* EXCLUDE (is_test, row_id)
    FROM clean_sessions
    JOIN calendar_features USING (is_test, row_id)
    JOIN visit_id_checks USING (is_test, row_id)
    JOIN category_crosses USING (is_test, row_id)
), rates AS (
    SELECT is_test, row_id, visit_time, avg(CASE WHEN NOT is_test THEN converted END) OVER (
        PARTITION BY COLUMNS(* EXCLUDE (is_test, row_id, converted, visit_time))
    ) AS "te_\0"
    FROM categories
)
SELECT
    is_test, row_id, full_visitor_id, visit_date, visit_id, visit_number, visit_start_time, visit_time, converted,
    rates.* EXCLUDE (is_test, row_id, visit_time), bounces, hits, new_visits, pageviews, transaction_revenue,
    coalesce(floor((visit_start_time - lag(visit_start_time) OVER visits) / 3600)::BIGINT, -2562048) AS prev_gap,
    coalesce(floor((visit_start_time - lead(visit_start_time) OVER visits) / 3600)::BIGINT, -2562048) AS next_gap,
    avg(hits) OVER visitor AS visitor_mean_hits, avg(pageviews) OVER visitor AS visitor_mean_pageviews,
    max(visit_number) OVER visitor AS visitor_max_visit_number,
    (sum(hits) OVER same_day)::BIGINT AS daily_hits,
    hits / nullif(daily_hits, 0) AS share_hits,
    (sum(pageviews) OVER same_day)::BIGINT AS daily_pageviews,
    pageviews / nullif(daily_pageviews, 0) AS share_pageviews,
    (sum(visit_number) OVER same_day)::BIGINT AS daily_visit_number,
    visit_number / nullif(daily_visit_number, 0) AS share_visit_number
FROM clean_sessions JOIN rates USING (is_test, row_id)
WINDOW
    visitor AS (PARTITION BY full_visitor_id),
    visits AS (PARTITION BY full_visitor_id ORDER BY visit_date, is_test, row_id),
    same_day AS (PARTITION BY visit_date)
