SELECT * REPLACE (
    CASE WHEN regexp_full_match(bounces, '[0-9]{1,15}') THEN bounces::BIGINT END AS bounces,
    CASE WHEN regexp_full_match(hits, '[0-9]{1,15}') THEN hits::BIGINT END AS hits,
    CASE WHEN regexp_full_match(new_visits, '[0-9]{1,15}') THEN new_visits::BIGINT END AS new_visits,
    CASE WHEN regexp_full_match(pageviews, '[0-9]{1,15}') THEN pageviews::BIGINT END AS pageviews,
    CASE WHEN regexp_full_match(transaction_revenue, '[0-9]{1,15}') THEN transaction_revenue::BIGINT END
        AS transaction_revenue,
    CASE is_mobile WHEN 'true' THEN true WHEN 'false' THEN false END AS is_mobile,
    CASE is_true_direct WHEN 'true' THEN true WHEN 'false' THEN false END AS is_true_direct
)
FROM record_texts
