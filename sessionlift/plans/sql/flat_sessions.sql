SELECT is_test, row_id,
    channel_grouping, visit_date, full_visitor_id, visit_id, visit_number, visit_start_time, browser,
    device_category, is_mobile, operating_system, city, continent, country, metro, network_domain, region,
    sub_continent, bounces, hits, new_visits, pageviews, transaction_revenue, ad_content, campaign, is_true_direct,
    keyword, medium, referral_path, source
FROM typed_records WHERE origin = 'export'
