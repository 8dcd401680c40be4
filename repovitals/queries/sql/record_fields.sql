-- The fields of every well-formed record list in the metadata. Each list also has a row without
-- an entry, and each entry a row without a field.
-- uses: list_tokens
WITH lists AS (
    SELECT repo_id, source, list_prepend(NULL, tokens) AS tokens
    FROM (UNPIVOT repo_meta ON stars, files INTO NAME source VALUE cell)
    JOIN list_tokens USING (cell)
    WHERE regexp_full_match(
        regexp_replace(regexp_replace(
            shape, '§:(§|#|None|True|False)', '¶', 'g'), '\{(¶(,¶)*,?)?\}', '¤', 'g'),
        '\[(¤(,¤)*,?)?\]')
),
flat AS (
    SELECT repo_id, source, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM lists
)
SELECT
    repo_id,
    source,
    (nullif(count(*) FILTER (token.kind = '{') OVER so_far, 0) - 1)::INTEGER AS entry_no,
    CASE WHEN lag(token.kind) OVER so_far = ':' THEN lag(token.value, 2) OVER so_far END AS field,
    token.kind AS kind,
    token.value AS value
FROM flat
WINDOW so_far AS (PARTITION BY repo_id, source ORDER BY place)
