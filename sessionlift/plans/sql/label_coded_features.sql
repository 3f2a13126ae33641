WITH spelled AS (
    SELECT * REPLACE (
        CASE WHEN is_mobile THEN 'True' WHEN NOT is_mobile THEN 'False' END AS is_mobile,
        CASE WHEN is_true_direct THEN 'True' WHEN NOT is_true_direct THEN 'False' END AS is_true_direct
    )
    FROM flat_sessions
)
SELECT
    is_test, row_id, full_visitor_id, bounces, hits, new_visits, pageviews,
    coalesce(transaction_revenue, 0) AS transaction_revenue, hour, day, weekday,
    coalesce(floor((visit_start_time - lag(visit_start_time) OVER visits) / 3600)::BIGINT, -2562048) AS prev_gap,
    coalesce(floor((visit_start_time - lead(visit_start_time) OVER visits) / 3600)::BIGINT, -2562048) AS next_gap,
    coalesce(sum(pageviews) OVER (PARTITION BY visit_date), 0)::BIGINT AS daily_pageviews,
    pageviews / nullif(daily_pageviews, 0) AS share_pageviews,
    dense_rank() OVER (ORDER BY coalesce(channel_grouping, 'nan')) - 1 AS code_channel_grouping,
    dense_rank() OVER (ORDER BY coalesce(browser, 'nan')) - 1 AS code_browser,
    dense_rank() OVER (ORDER BY coalesce(device_category, 'nan')) - 1 AS code_device_category,
    dense_rank() OVER (ORDER BY coalesce(operating_system, 'nan')) - 1 AS code_operating_system,
    dense_rank() OVER (ORDER BY coalesce(city, 'nan')) - 1 AS code_city,
    dense_rank() OVER (ORDER BY coalesce(continent, 'nan')) - 1 AS code_continent,
    dense_rank() OVER (ORDER BY coalesce(country, 'nan')) - 1 AS code_country,
    dense_rank() OVER (ORDER BY coalesce(metro, 'nan')) - 1 AS code_metro,
    dense_rank() OVER (ORDER BY coalesce(network_domain, 'nan')) - 1 AS code_network_domain,
    dense_rank() OVER (ORDER BY coalesce(region, 'nan')) - 1 AS code_region,
    dense_rank() OVER (ORDER BY coalesce(sub_continent, 'nan')) - 1 AS code_sub_continent,
    dense_rank() OVER (ORDER BY coalesce(ad_content, 'nan')) - 1 AS code_ad_content,
    dense_rank() OVER (ORDER BY coalesce(campaign, 'nan')) - 1 AS code_campaign,
    dense_rank() OVER (ORDER BY coalesce(keyword, 'nan')) - 1 AS code_keyword,
    dense_rank() OVER (ORDER BY coalesce(medium, 'nan')) - 1 AS code_medium,
    dense_rank() OVER (ORDER BY coalesce(referral_path, 'nan')) - 1 AS code_referral_path,
    dense_rank() OVER (ORDER BY coalesce(source, 'nan')) - 1 AS code_source,
    dense_rank() OVER (ORDER BY coalesce(is_mobile, 'nan')) - 1 AS code_is_mobile,
    dense_rank() OVER (ORDER BY coalesce(is_true_direct, 'nan')) - 1 AS code_is_true_direct
FROM spelled JOIN calendar_features USING (is_test, row_id)
WINDOW visits AS (PARTITION BY full_visitor_id ORDER BY visit_start_time, is_test, row_id)
