-- Each distinct list cell, with its shape (strings become §, integers #) and its decoded tokens.
WITH cells AS (
    SELECT parent AS cell FROM commits
    UNION SELECT repo_names FROM commits
    UNION SELECT stars FROM repo_meta
    UNION SELECT files FROM repo_meta
),
quoted AS (
    SELECT cell, $$'(?:[^'\\\r\n]|\\.)*'|"(?:[^"\\\r\n]|\\.)*"$$ AS string FROM cells
)
SELECT
    cell,
    regexp_replace(regexp_replace(regexp_replace(
        cell, string, '§', 'g'), '-?\d+', '#', 'g'), '\s', '', 'g') AS shape,
    [
        {
            'kind': if(token[1] IN ('''', '"'), '§', regexp_replace(token, '-?\d+', '#')),
            'value': CASE WHEN token[1] IN ('''', '"') THEN coalesce(array_to_string([
                CASE
                    WHEN piece[1] != '\' THEN piece
                    WHEN piece[2] IN ('x', 'u', 'U') THEN chr(('0x' || piece[3:])::INTEGER)
                    WHEN piece[2] IN ('''', '"', '\') THEN piece[2]
                    WHEN piece[2] IN ('a', 'b', 't', 'n', 'v', 'f', 'r')
                        THEN chr(6 + strpos('abtnvfr', piece[2])::INTEGER)
                    ELSE piece
                END
                FOR piece IN regexp_extract_all(token[2:-2], '\\x..|\\u.{4}|\\U.{8}|\\.|[^\\]+')
            ], ''), '') ELSE nullif(token, 'None') END
        }
        FOR token IN regexp_extract_all(cell, string || '|-?\d+|None|True|False|[{:]')
    ] AS tokens
FROM quoted
