SELECT is_test, row_id, full_visitor_id, visit_start_time, feature, category
FROM flat_sessions UNPIVOT INCLUDE NULLS (category FOR feature IN (
    channel_grouping, browser, device_category, operating_system, city, continent, country, metro, network_domain,
    region, sub_continent, ad_content, campaign, keyword, medium, referral_path, source
))
