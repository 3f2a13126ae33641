WITH days AS (
    SELECT is_test, visit_date, count(*) AS daily_sessions, count(DISTINCT full_visitor_id) AS daily_visitors
    FROM flat_sessions GROUP BY ALL
), trend AS (
    SELECT *, CASE WHEN count(*) OVER recent >= 7 THEN avg(daily_sessions) OVER recent END AS rolling_mean
    FROM days
    WINDOW recent AS (PARTITION BY is_test ORDER BY visit_date ROWS 27 PRECEDING)
)
SELECT
    is_test, row_id, visit_date, daily_sessions, daily_visitors, rolling_mean,
    daily_sessions / rolling_mean AS trend_ratio
FROM flat_sessions JOIN trend USING (is_test, visit_date)
