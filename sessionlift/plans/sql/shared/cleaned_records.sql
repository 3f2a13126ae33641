SELECT * EXCLUDE (placeholders) REPLACE (
    CASE WHEN NOT list_contains(placeholders, channel_grouping) THEN channel_grouping END AS channel_grouping,
    CASE WHEN NOT list_contains(placeholders, browser) THEN browser END AS browser,
    CASE WHEN NOT list_contains(placeholders, device_category) THEN device_category END AS device_category,
    CASE WHEN NOT list_contains(placeholders, operating_system) THEN operating_system END AS operating_system,
    CASE WHEN NOT list_contains(placeholders, city) THEN city END AS city,
    CASE WHEN NOT list_contains(placeholders, continent) THEN continent END AS continent,
    CASE WHEN NOT list_contains(placeholders, country) THEN country END AS country,
    CASE WHEN NOT list_contains(placeholders, metro) THEN metro END AS metro,
    CASE WHEN NOT list_contains(placeholders, network_domain) THEN network_domain END AS network_domain,
    CASE WHEN NOT list_contains(placeholders, region) THEN region END AS region,
    CASE WHEN NOT list_contains(placeholders, sub_continent) THEN sub_continent END AS sub_continent,
    CASE WHEN NOT list_contains(placeholders, ad_content) THEN ad_content END AS ad_content,
    CASE WHEN NOT list_contains(placeholders, campaign) THEN campaign END AS campaign,
    CASE WHEN NOT list_contains(placeholders, keyword) THEN keyword END AS keyword,
    CASE WHEN NOT list_contains(placeholders, medium) THEN medium END AS medium,
    CASE WHEN NOT list_contains(placeholders, referral_path) THEN referral_path END AS referral_path,
    CASE WHEN NOT list_contains(placeholders, source) THEN source END AS source
), (transaction_revenue IS NOT NULL)::INTEGER AS converted
FROM (
    SELECT *, ['not available in demo dataset', '(not set)', '(not provided)', '(none)'] AS placeholders
    FROM typed_records
)
