SELECT
    * EXCLUDE (device, geo_network, totals, traffic_source, hit_log),
    device ->> 'browser' AS browser,
    device ->> 'deviceCategory' AS device_category,
    device ->> 'isMobile' AS is_mobile,
    device ->> 'operatingSystem' AS operating_system,
    geo_network ->> 'city' AS city,
    geo_network ->> 'continent' AS continent,
    geo_network ->> 'country' AS country,
    geo_network ->> 'metro' AS metro,
    geo_network ->> 'networkDomain' AS network_domain,
    geo_network ->> 'region' AS region,
    geo_network ->> 'subContinent' AS sub_continent,
    totals ->> 'bounces' AS bounces,
    totals ->> 'hits' AS hits,
    totals ->> 'newVisits' AS new_visits,
    totals ->> 'pageviews' AS pageviews,
    totals ->> 'transactionRevenue' AS transaction_revenue,
    traffic_source ->> 'adContent' AS ad_content,
    traffic_source ->> 'campaign' AS campaign,
    traffic_source ->> 'isTrueDirect' AS is_true_direct,
    traffic_source ->> 'keyword' AS keyword,
    traffic_source ->> 'medium' AS medium,
    traffic_source ->> 'referralPath' AS referral_path,
    traffic_source ->> 'source' AS source,
    device ->> 'browserSize' AS browser_size,
    device ->> 'browserVersion' AS browser_version,
    device ->> 'flashVersion' AS flash_version,
    device ->> 'language' AS language,
    device ->> 'mobileDeviceBranding' AS mobile_device_branding,
    device ->> 'mobileDeviceInfo' AS mobile_device_info,
    device ->> 'mobileDeviceMarketingName' AS mobile_device_marketing_name,
    device ->> 'mobileDeviceModel' AS mobile_device_model,
    device ->> 'mobileInputSelector' AS mobile_input_selector,
    device ->> 'operatingSystemVersion' AS operating_system_version,
    device ->> 'screenColors' AS screen_colors,
    device ->> 'screenResolution' AS screen_resolution,
    geo_network ->> 'cityId' AS city_id,
    geo_network ->> 'latitude' AS latitude,
    geo_network ->> 'longitude' AS longitude,
    geo_network ->> 'networkLocation' AS network_location,
    totals ->> 'visits' AS visits,
    traffic_source ->> 'adwordsClickInfo' AS adwords_click_info,
    traffic_source ->> 'campaignCode' AS campaign_code
FROM (
    SELECT * REPLACE (
        CASE WHEN json_valid(device) THEN device END AS device,
        CASE WHEN json_valid(geo_network) THEN geo_network END AS geo_network,
        CASE WHEN json_valid(totals) THEN totals END AS totals,
        CASE WHEN json_valid(traffic_source) THEN traffic_source END AS traffic_source
    )
    FROM records
)
