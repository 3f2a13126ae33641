SELECT
    visit_date, count(*) AS sessions, count(DISTINCT full_visitor_id) AS visitors,
    sum(hits)::BIGINT AS hits, sum(pageviews)::BIGINT AS pageviews, sum(visit_number)::BIGINT AS visit_number
FROM clean_sessions
GROUP BY visit_date
