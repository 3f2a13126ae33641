SELECT
    feature, count(*) FILTER (train > 0) AS train_values, count(*) FILTER (test > 0) AS test_values,
    count(*) FILTER (train = 0) AS unseen_values, coalesce(sum(test) FILTER (train = 0), 0)::BIGINT AS unseen_rows
FROM (
    SELECT feature, count(*) FILTER (NOT is_test) AS train, count(*) FILTER (is_test) AS test
    FROM crossed_values GROUP BY feature, category
)
GROUP BY feature
