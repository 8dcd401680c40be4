-- Every commit with its time and lists decoded; null where they are null or unreadable.
-- uses: list_tokens
WITH lists AS (
    SELECT cell, [token.value FOR token IN tokens] AS entries
    FROM list_tokens
    WHERE regexp_full_match(shape, '\[(§(,§)*,?)?\]')
)
SELECT
    c.*,
    CASE WHEN regexp_full_match(author_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_cast(author_date AS TIMESTAMP) END AS author_time,
    p.entries AS parents,
    r.entries AS names
FROM commits c
LEFT JOIN lists p ON p.cell = c.parent
LEFT JOIN lists r ON r.cell = c.repo_names
