WITH parts AS (
    SELECT
        is_test, row_id, make_timestamp(visit_start_time * 1000000) AS visit_time, hour(visit_time)::INTEGER AS hour,
        day(visit_time)::INTEGER AS day, (isodow(visit_time) - 1)::INTEGER AS weekday,
        month(visit_time)::INTEGER AS month, week(visit_time)::INTEGER AS week
    FROM flat_sessions
), firsts AS (
    SELECT *,
        min((is_test, row_id)) OVER (PARTITION BY hour, day) AS hour_x_day,
        min((is_test, row_id)) OVER (PARTITION BY hour, weekday) AS hour_x_weekday,
        min((is_test, row_id)) OVER (PARTITION BY hour, month) AS hour_x_month,
        min((is_test, row_id)) OVER (PARTITION BY hour, week) AS hour_x_week,
        min((is_test, row_id)) OVER (PARTITION BY day, weekday) AS day_x_weekday,
        min((is_test, row_id)) OVER (PARTITION BY day, month) AS day_x_month,
        min((is_test, row_id)) OVER (PARTITION BY day, week) AS day_x_week,
        min((is_test, row_id)) OVER (PARTITION BY weekday, month) AS weekday_x_month
    FROM parts
)
SELECT * REPLACE (
    (dense_rank() OVER (ORDER BY hour_x_day) - 1)::INTEGER AS hour_x_day,
    (dense_rank() OVER (ORDER BY hour_x_weekday) - 1)::INTEGER AS hour_x_weekday,
    (dense_rank() OVER (ORDER BY hour_x_month) - 1)::INTEGER AS hour_x_month,
    (dense_rank() OVER (ORDER BY hour_x_week) - 1)::INTEGER AS hour_x_week,
    (dense_rank() OVER (ORDER BY day_x_weekday) - 1)::INTEGER AS day_x_weekday,
    (dense_rank() OVER (ORDER BY day_x_month) - 1)::INTEGER AS day_x_month,
    (dense_rank() OVER (ORDER BY day_x_week) - 1)::INTEGER AS day_x_week,
    (dense_rank() OVER (ORDER BY weekday_x_month) - 1)::INTEGER AS weekday_x_month
)
FROM firsts
