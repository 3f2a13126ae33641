SELECT row_id, full_visitor_id,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY channel_grouping) AS te_channel_grouping,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY browser) AS te_browser,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY device_category) AS te_device_category,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY operating_system) AS te_operating_system,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY city) AS te_city,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY continent) AS te_continent,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY country) AS te_country,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY metro) AS te_metro,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY network_domain) AS te_network_domain,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY region) AS te_region,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY sub_continent) AS te_sub_continent,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY ad_content) AS te_ad_content,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY campaign) AS te_campaign,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY keyword) AS te_keyword,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY medium) AS te_medium,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY referral_path) AS te_referral_path,
    avg(converted) FILTER (NOT is_test) OVER (PARTITION BY source) AS te_source
FROM clean_sessions
QUALIFY is_test
