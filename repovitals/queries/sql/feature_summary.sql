-- uses: feature_values
SELECT
    split,
    feature,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (isnan(value)) AS n_nan,
    count(*) FILTER (isinf(value)) AS n_infinite,
    count(finite) AS n_finite,
    min(finite) AS min_value,
    max(finite) AS max_value,
    avg(finite) AS mean_value,
    stddev_samp(finite) AS std_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM feature_values)
GROUP BY split, feature
