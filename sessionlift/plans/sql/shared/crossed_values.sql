SELECT *
FROM (
    SELECT category_crosses.*, converted,
        channel_grouping, browser, device_category, operating_system, city, continent, country, metro,
        network_domain, region, sub_continent, ad_content, campaign, keyword, medium, referral_path, source
    FROM clean_sessions JOIN category_crosses USING (is_test, row_id)
) UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE (is_test, row_id, converted))))
