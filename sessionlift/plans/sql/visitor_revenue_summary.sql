WITH sessions AS (
    SELECT
        *, avg(converted) FILTER (NOT is_test) OVER (PARTITION BY browser) AS browser_rate,
        hits / nullif(sum(hits) OVER (PARTITION BY visit_date), 0) AS share,
        coalesce(floor((visit_start_time - lag(visit_start_time) OVER visits) / 3600)::BIGINT, -2562048) AS gap
    FROM clean_sessions
    WINDOW visits AS (PARTITION BY full_visitor_id ORDER BY visit_date, is_test, row_id)
)
SELECT
    is_test, full_visitor_id, count(*) AS sessions, sum(transaction_revenue)::BIGINT AS revenue,
    ln(1 + revenue) AS log_revenue, avg(browser_rate) AS mean_browser_rate, coalesce(sum(share), 0) AS hits_share,
    max(gap) AS longest_gap
FROM sessions
GROUP BY is_test, full_visitor_id
