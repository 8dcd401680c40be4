-- Each document cut between lines into prefix, middle and suffix, with the middle moved to the end.
WITH drawn AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
        len(lines) AS n,
        [('0x' || substr(sha256('7:' || doc_id), start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS h,
        list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts
    FROM documents
),
pieces AS (
    SELECT
        doc_id, whole, n,
        coalesce(array_to_string(lines[1:cuts[1]], ''), '') AS prefix,
        coalesce(array_to_string(lines[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(lines[cuts[2] + 1:n], ''), '') AS suffix,
        CASE
            WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN h[4] % 100 < 50 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
)
SELECT
    doc_id, n, form,
    if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM pieces
