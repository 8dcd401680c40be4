-- For lists in which every column has a value.
-- uses: export_cells
WITH counts AS (
    SELECT replace(table_name, '_repos', '') AS split, column_name, value, count(*) AS n
    FROM export_cells
    WHERE table_name IN ('train_repos', 'test_repos') AND value IS NOT NULL
    GROUP BY ALL
)
SELECT
    split,
    column_name,
    sum(n)::BIGINT AS n_values,
    count(*) AS n_unique,
    first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count
FROM counts
GROUP BY split, column_name
