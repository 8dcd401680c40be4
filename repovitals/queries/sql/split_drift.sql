-- uses: feature_values
WITH known AS (
    SELECT feature, split, nullif(value, 'NaN'::DOUBLE) AS v FROM feature_values WHERE in_model
),
shares AS (
    SELECT
        *,
        count(v) FILTER (split = 'train') OVER up_to
            / nullif(count(v) FILTER (split = 'train') OVER whole, 0) AS train_share,
        count(v) FILTER (split = 'test') OVER up_to
            / nullif(count(v) FILTER (split = 'test') OVER whole, 0) AS test_share
    FROM known
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY v)
)
SELECT
    feature,
    count(v) FILTER (split = 'train') AS n_train,
    count(v) FILTER (split = 'test') AS n_test,
    count(*) FILTER (split = 'train' AND v IS NULL) AS train_missing,
    count(*) FILTER (split = 'test' AND v IS NULL) AS test_missing,
    max(abs(train_share - test_share)) AS distance
FROM shares
GROUP BY feature
