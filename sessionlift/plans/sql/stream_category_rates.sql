SELECT feature, category, count(*) AS sessions, sum(converted)::BIGINT AS conversions, conversions / sessions AS rate
FROM (SELECT DISTINCT * FROM cleaned_records WHERE delivery_id IN (SELECT delivery_id FROM delivered_versions))
UNPIVOT INCLUDE NULLS (category FOR feature IN (
    channel_grouping, browser, device_category, operating_system, city, continent, country, metro, network_domain,
    region, sub_continent, ad_content, campaign, keyword, medium, referral_path, source
))
GROUP BY feature, category
