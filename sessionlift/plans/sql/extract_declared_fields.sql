SELECT is_test, row_id, full_visitor_id,
    browser, device_category, is_mobile, operating_system, city, continent, country, metro, network_domain, region,
    sub_continent, bounces, hits, new_visits, pageviews, transaction_revenue, ad_content, campaign, is_true_direct,
    keyword, medium, referral_path, source, browser_size, browser_version, flash_version, language,
    mobile_device_branding, mobile_device_info, mobile_device_marketing_name, mobile_device_model,
    mobile_input_selector, operating_system_version, screen_colors, screen_resolution, city_id, latitude, longitude,
    network_location, visits, adwords_click_info, campaign_code
FROM record_texts WHERE origin = 'export'
