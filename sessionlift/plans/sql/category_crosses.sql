SELECT is_test, row_id,
    source || '_' || country AS source_x_country,
    campaign || '_' || medium AS campaign_x_medium,
    browser || '_' || device_category AS browser_x_device_category,
    browser || '_' || operating_system AS browser_x_operating_system,
    device_category || '_' || channel_grouping AS device_category_x_channel_grouping,
    browser || '_' || channel_grouping AS browser_x_channel_grouping,
    operating_system || '_' || channel_grouping AS operating_system_x_channel_grouping,
    city || '_' || browser AS city_x_browser,
    city || '_' || device_category AS city_x_device_category,
    city || '_' || operating_system AS city_x_operating_system,
    city || '_' || source AS city_x_source,
    continent || '_' || browser AS continent_x_browser,
    continent || '_' || device_category AS continent_x_device_category,
    continent || '_' || operating_system AS continent_x_operating_system,
    continent || '_' || source AS continent_x_source,
    country || '_' || browser AS country_x_browser,
    country || '_' || device_category AS country_x_device_category,
    country || '_' || operating_system AS country_x_operating_system,
    country || '_' || source AS country_x_source,
    metro || '_' || browser AS metro_x_browser,
    metro || '_' || device_category AS metro_x_device_category,
    metro || '_' || operating_system AS metro_x_operating_system,
    metro || '_' || source AS metro_x_source,
    network_domain || '_' || browser AS network_domain_x_browser,
    network_domain || '_' || device_category AS network_domain_x_device_category,
    network_domain || '_' || operating_system AS network_domain_x_operating_system,
    network_domain || '_' || source AS network_domain_x_source,
    region || '_' || browser AS region_x_browser,
    region || '_' || device_category AS region_x_device_category,
    region || '_' || operating_system AS region_x_operating_system,
    region || '_' || source AS region_x_source,
    sub_continent || '_' || browser AS sub_continent_x_browser,
    sub_continent || '_' || device_category AS sub_continent_x_device_category,
    sub_continent || '_' || operating_system AS sub_continent_x_operating_system,
    sub_continent || '_' || source AS sub_continent_x_source,
    coalesce(ad_content, 'nan') || '_' || source || '_' || country AS ad_content_x_source_x_country,
    medium || '_' || source || '_' || country AS medium_x_source_x_country
FROM clean_sessions
