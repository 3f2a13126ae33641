SELECT feature, category, count(*) AS sessions, sum(converted)::BIGINT AS conversions, conversions / sessions AS rate
FROM crossed_values WHERE NOT is_test
GROUP BY feature, category
