SELECT
    full_visitor_id, visit_start_time,
    floor((visit_start_time - lag(visit_start_time) OVER visits) / 3600)::BIGINT AS prev_gap,
    floor((visit_start_time - lead(visit_start_time) OVER visits) / 3600)::BIGINT AS next_gap
FROM delivered_versions
WINDOW visits AS (PARTITION BY full_visitor_id ORDER BY visit_start_time)
