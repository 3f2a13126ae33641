SELECT row_id,
    coalesce(max(code) FILTER (feature = 'channel_grouping'), -1) AS code_channel_grouping,
    coalesce(max(code) FILTER (feature = 'browser'), -1) AS code_browser,
    coalesce(max(code) FILTER (feature = 'device_category'), -1) AS code_device_category,
    coalesce(max(code) FILTER (feature = 'operating_system'), -1) AS code_operating_system,
    coalesce(max(code) FILTER (feature = 'city'), -1) AS code_city,
    coalesce(max(code) FILTER (feature = 'continent'), -1) AS code_continent,
    coalesce(max(code) FILTER (feature = 'country'), -1) AS code_country,
    coalesce(max(code) FILTER (feature = 'metro'), -1) AS code_metro,
    coalesce(max(code) FILTER (feature = 'network_domain'), -1) AS code_network_domain,
    coalesce(max(code) FILTER (feature = 'region'), -1) AS code_region,
    coalesce(max(code) FILTER (feature = 'sub_continent'), -1) AS code_sub_continent,
    coalesce(max(code) FILTER (feature = 'ad_content'), -1) AS code_ad_content,
    coalesce(max(code) FILTER (feature = 'campaign'), -1) AS code_campaign,
    coalesce(max(code) FILTER (feature = 'keyword'), -1) AS code_keyword,
    coalesce(max(code) FILTER (feature = 'medium'), -1) AS code_medium,
    coalesce(max(code) FILTER (feature = 'referral_path'), -1) AS code_referral_path,
    coalesce(max(code) FILTER (feature = 'source'), -1) AS code_source
FROM raw_categories LEFT JOIN first_seen_codes USING (feature, category)
WHERE is_test
GROUP BY row_id
